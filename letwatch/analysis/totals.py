"""Reconciliation totals for checking that warehouse tables are consistent per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.operators.listings import snapshot_quarter


def snapshot_totals(
    facts: DataFrame,
    checks: DataFrame,
    history: DataFrame,
    changes: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Return each table's row counts and sums per fact snapshot, filling missing totals with 0."""
    row_count = F.count("*")
    price_change_sum = F.sum(F.col("new_price") - F.col("previous_price"))
    registered_count = F.count_if("in_registry")
    agg_specs = [
        (
            checks,
            "snapshot_date",
            {"checked_rows": row_count, "registered_rows": registered_count},
        ),
        (history, "valid_from", {"versions_opened": row_count}),
        (history, "valid_to", {"versions_closed": row_count}),
        (
            changes,
            "changed_at",
            {"price_change_rows": row_count, "price_change_sum": price_change_sum},
        ),
    ]
    totals = facts.groupBy("snapshot_date").agg(row_count.alias("fact_rows"))
    for table, date_column, measures in agg_specs:
        grouped = table.groupBy(F.col(date_column).alias("snapshot_date"))
        agg_exprs = (measure.alias(name) for name, measure in measures.items())
        totals = totals.join(grouped.agg(*agg_exprs), "snapshot_date", "left")
    mart_totals = mart.groupBy("quarter_start").agg(
        F.sum("active_listings").alias("mart_listings")
    )
    return (
        totals.select("*", snapshot_quarter())
        .join(mart_totals, "quarter_start", "left")
        .drop("quarter_start")
        .fillna(0)
        .withColumn("price_change_sum", F.col("price_change_sum").cast("decimal(38,2)"))
    )
