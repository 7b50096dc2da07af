"""Data quality check types.

Each check provides its `violations` for troubleshooting and a count of `failures` for the quality
report. Nulls pass every check except `Required` and `Key`.

Every check is evaluated on grouped row counts. This lets checks on the same table share a scan, and
partial aggregation shuffles each value at most once per task, even when the data is skewed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.operators.timeline import is_latest_date, filter_by_date


class TableProvider(Protocol):
    """Any object that looks up a DataFrame by table name, such as a dict or a warehouse."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one table. Failures with `severity` 'warn' are only reported."""

    kind: ClassVar[str]
    table: str
    severity: str = field(default="error", kw_only=True)

    @property
    def column_name(self) -> str:
        """The name of the checked column, or '' for a multi-column check."""
        return getattr(self, "column", "")

    @abstractmethod
    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        """Return the grouping expressions for the row counts, keyed by alias."""

    @abstractmethod
    def failures(self, tables: TableProvider) -> Column:
        """Return the failure count as an aggregate over the grouped counts. Null means zero."""

    @abstractmethod
    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the violations, aggregated by invalid value."""

    def _counts(self, tables: TableProvider) -> DataFrame:
        return count_rows(tables[self.table], self.counted_by(tables))


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that validates rows independently. Each invalid row counts as one failure."""

    column: str

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for invalid rows."""

    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        return {self._verdict: self.fails()}

    def failures(self, tables: TableProvider) -> Column:
        return _count_rows_where(F.col(self._verdict))

    @property
    def _verdict(self) -> str:
        """The name of the failure flag column, unique among the checks in the same pass."""
        return f"{self.column}_fails_{id(self)}"


@dataclass(frozen=True)
class Required(RowCheck):
    """Check that the column contains no nulls."""

    kind = "required"

    def fails(self) -> Column:
        return F.col(self.column).isNull()

    def violations(self, tables: TableProvider) -> DataFrame:
        return null_counts(tables[self.table], [self.column]).filter(
            F.col("null_rows") > 0
        )


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that values are within inclusive bounds. Violations are grouped by `per`."""

    kind = "range"
    low: float = float("-inf")
    high: float = float("inf")
    per: tuple[str, ...] = ()

    def fails(self) -> Column:
        return ~F.col(self.column).between(self.low, self.high)

    def violations(self, tables: TableProvider) -> DataFrame:
        value = F.col(self.column).cast("double")
        return (
            tables[self.table]
            .filter(self.fails())
            .groupBy(
                *self.per,
                F.when(value < self.low, "below").otherwise("above").alias("side"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.min(value).alias("least_value"),
                F.max(value).alias("greatest_value"),
            )
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that the column contains only `values`. Each distinct invalid value is one failure."""

    kind = "accepted"
    column: str
    values: tuple[str, ...]

    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        return _columns_by_name(self.column)

    def failures(self, tables: TableProvider) -> Column:
        return F.count_distinct(F.when(self._is_other(), F.col(self.column)))

    def violations(self, tables: TableProvider) -> DataFrame:
        return (
            self._counts(tables).filter(self._is_other()).toDF("bad_value", "row_count")
        )

    def _is_other(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(Check):
    """Check a foreign key against the same column in `parent`. Each orphan row is one failure."""

    kind = "relationship"
    column: str
    parent: str

    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        return _columns_by_name(self.column)

    def failures(self, tables: TableProvider) -> Column:
        return _count_rows_where(self._is_orphan(tables))

    def violations(self, tables: TableProvider) -> DataFrame:
        orphans = (
            self._counts(tables)
            .dropna()
            .join(tables[self.parent], self.column, "left_anti")
        )
        return orphans.toDF("orphan_value", "row_count")

    def _is_orphan(self, tables: TableProvider) -> Column:
        foreign_key = F.col(self.column)
        has_parent = foreign_key.isin(tables[self.parent].select(self.column))
        # Negating the subquery (NOT IN) would turn its hash join into a nested loop join.
        return F.when(has_parent, False).otherwise(foreign_key.isNotNull())


@dataclass(frozen=True)
class Coverage(Relationship):
    """Check that at most `tolerated_share` of the rows in the latest snapshot are orphans."""

    kind = "coverage"
    tolerated_share: float

    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        return _columns_by_name("snapshot_date", self.column)

    def failures(self, tables: TableProvider) -> Column:
        is_latest = is_latest_date(tables[self.table])
        orphan_share = F.try_divide(
            _count_rows_where(is_latest & self._is_orphan(tables)),
            _count_rows_where(is_latest),
        )
        return F.when(orphan_share > self.tolerated_share, 1)

    def violations(self, tables: TableProvider) -> DataFrame:
        return self.measure(tables).filter(~F.col("passed"))

    def measure(self, tables: TableProvider) -> DataFrame:
        """Return one row of coverage metrics for the latest snapshot, whether or not it passes."""
        return (
            count_rows(filter_by_date(tables[self.table]), self.counted_by(tables))
            .groupBy("snapshot_date")
            .agg(
                F.sum("row_count").alias("total_rows"),
                _count_rows_where(self._is_orphan(tables)).alias("unmapped_rows"),
            )
            .withColumn("unmapped_share", F.col("unmapped_rows") / F.col("total_rows"))
            .withColumn("passed", F.col("unmapped_share") <= self.tolerated_share)
        )


@dataclass(frozen=True)
class DuplicateCheck(Check):
    """A check that requires grouping by exactly its key. Each invalid key counts as one failure."""

    @abstractmethod
    def offends(self, tables: TableProvider) -> Column:
        """Return a predicate on the key and its `row_count` that is true for invalid keys."""

    def failures(self, tables: TableProvider) -> Column:
        return F.count_if(self.offends(tables))

    def violations(self, tables: TableProvider) -> DataFrame:
        key_columns = (
            [self.column_name] if self.column_name else list(self.counted_by(tables))
        )
        invalid_keys = self._counts(tables).filter(self.offends(tables))
        return invalid_keys.select(
            _concat_as_string(key_columns).alias("key_value"), "row_count"
        )


@dataclass(frozen=True)
class Unique(DuplicateCheck):
    """Check that non-null values are unique, across the table or only in its latest snapshot."""

    kind = "unique"
    column: str
    newest_snapshot_only: bool = False

    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        return _columns_by_name(
            self.column, *(["snapshot_date"] if self.newest_snapshot_only else [])
        )

    def offends(self, tables: TableProvider) -> Column:
        is_duplicate = F.col(self.column).isNotNull() & (F.col("row_count") > 1)
        return (
            is_duplicate & is_latest_date(tables[self.table])
            if self.newest_snapshot_only
            else is_duplicate
        )


@dataclass(frozen=True)
class Grain(DuplicateCheck):
    """Check that the combination of columns is unique, treating null as ''."""

    kind = "grain"
    columns: tuple[str, ...]

    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        # Only keys with string columns can collide when concatenated; group the others directly.
        dtypes = dict(tables[self.table].dtypes)
        has_strings = any(dtypes[name] == "string" for name in self.columns)
        return (
            {"key_text": _concat_as_string(self.columns)}
            if has_strings
            else _columns_by_name(*self.columns)
        )

    def offends(self, tables: TableProvider) -> Column:
        return F.col("row_count") > 1


@dataclass(frozen=True)
class Key(DuplicateCheck):
    """Check that the columns form a primary key: all non-null and unique in combination."""

    kind = "key"
    columns: tuple[str, ...]

    def counted_by(self, tables: TableProvider) -> dict[str, Column]:
        return _columns_by_name(*self.columns)

    def offends(self, tables: TableProvider) -> Column:
        return reduce(or_, map(F.isnull, self.columns), F.col("row_count") > 1)


def count_rows(rows: DataFrame, group_by: Mapping[str, Column]) -> DataFrame:
    """Group by the named expressions and return the `row_count` of each group."""
    grouped = rows.groupBy(*(expr.alias(name) for name, expr in group_by.items()))
    return grouped.agg(F.count("*").alias("row_count"))


def null_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total row count and null count for each column, computed in a single scan."""
    null_count_exprs = [
        F.count_if(F.col(name).isNull()).alias(name) for name in columns
    ]
    return (
        rows.agg(F.count("*").alias("checked_rows"), *null_count_exprs)
        .unpivot("checked_rows", list(columns), "column_name", "null_rows")
        .select("column_name", "checked_rows", "null_rows")
    )


def _columns_by_name(*columns: str) -> dict[str, Column]:
    return {name: F.col(name) for name in columns}


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def _concat_as_string(columns: Sequence[str]) -> Column:
    return F.array_join(
        F.array(*(F.col(name).cast("string") for name in columns)), "|", ""
    )
