"""Row ranking for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_measure(
    rows: DataFrame, measure: str, tiebreaker: str, top_n: int | None = None
) -> DataFrame:
    """Prepend a 1-based `position` column, ordered by `measure` descending with nulls last.

    With `top_n`, each task emits only its top N rows. Without it, all rows move to a single
    partition, which is only suitable for reports no larger than one row per district.
    """
    sort_cols = [F.desc_nulls_last(measure), F.asc(tiebreaker)]
    if top_n is not None:
        rows = rows.orderBy(*sort_cols).limit(top_n)
    return rows.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*"
    )
