"""Exact, skew-tolerant window functions over series of any length.

A window partitioned by country sorts each country in a single task, which becomes a straggler as soon as one
country holds a large part of the table. ``OrderedSeries`` counts the rows per key and splits such series into
consecutive segments. Windows then run per segment, and values that depend on other segments are resolved in
one of two ways:

* a bounded frame (rolling mean, next row) copies the overlap rows it needs across each segment boundary;
* an unbounded frame (row number, last non-null value) is completed from one summary row per segment.

Both auxiliary tables have a fixed number of rows per segment, and ``skew.MAX_SPLITS`` bounds the segment count, so
they stay small however large the input. Split series are materialized at each step, so the auxiliary tables do not
recompute earlier steps. All other series use a regular window. Results do not depend on the segment boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, struct

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.operators.skew import (
    MAX_SPLITS,
    get_hot_key_threshold,
    lookup_join,
    get_hot_key_split_size,
)
from regimewatch.schema import SEED
from regimewatch.sources.storage import materialize

SAMPLES_PER_SEGMENT = 16
# A range partition holds one core's share of the rows, clamped to these bounds.
MIN_RANGE_ROWS = 5_000
MAX_RANGE_ROWS = 500_000

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class _WindowScan(NamedTuple):
    """SQL expressions for the four steps of an unbounded window calculation."""

    within: str
    """The window expression over one segment's rows."""
    summary: str
    """The aggregate that summarizes a whole segment."""
    across: str
    """The window expression over a series' segment summaries, referenced as ``{summary}``."""
    combine: str
    """The expression that computes the final value from ``{within}`` and ``{across}``."""


@dataclass(frozen=True)
class OrderedSeries:
    """Rows grouped into one series per value of ``keys``, each ordered ascending by the ``order`` columns.

    Create instances with ``OrderedSeries.of``. The plain constructor skips the skew check and is meant for
    series of bounded length, such as one row per calendar month.
    """

    rows: DataFrame
    """The rows of the series that are not split."""
    keys: Sequence[str]
    order: Sequence[str]
    cut_rows: DataFrame | None = None
    n_ranges: int | None = None
    """The number of range partitions created by ``in_key_order``."""
    counts: DataFrame | None = None
    """Each series' row ``count`` at the time of the skew check, if retained."""
    cuts: DataFrame | None = None
    """The segment boundaries (``_cuts``) of each split series."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keep_counts: bool = False,
    ) -> OrderedSeries:
        """Count the rows per series and split the long ones. Without keys, the whole table is one series.

        ``order`` must be unique within a series. ``keep_counts`` materializes the row counts, so that
        ``in_key_order`` does not have to scan the rows to count them again.
        """
        counts = materialize(df.groupBy(*keys).count()) if keep_counts else None
        segment_size = get_hot_key_split_size(df, keys, counts)
        if segment_size is None:
            return cls(df, keys, order, counts=counts)
        boundaries, max_boundaries = _sample_range_boundaries(
            df, keys, order, segment_size
        )
        segmented = _assign_segments(df, keys, order, boundaries, max_boundaries)
        unsplit_df = segmented.where("_last_segment = 0")
        split_df = segmented.where("_last_segment > 0")
        return cls(unsplit_df, keys, order, split_df, counts=counts, cuts=boundaries)

    @property
    def is_cut(self) -> bool:
        """Whether any series was long enough to be split into segments."""
        return self.cut_rows is not None

    def to_frame(self) -> DataFrame:
        """Return all rows as one DataFrame, including every column added so far."""
        df = (
            self.rows.unionByName(self.cut_rows).drop("_segment", "_last_segment")
            if self.is_cut
            else self.rows
        )
        return df.drop("_range", "_span") if self.n_ranges else df

    def in_key_order(self) -> OrderedSeries:
        """Range-partition the series by ascending key. All windows and ``sorted_parts`` reuse this one shuffle."""
        key = struct(*self.keys).alias("_key")
        sizes = self._sizes(key)
        n_rows, n_split = sizes.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(sum(is_cut), 0)"
        ).collect()[0]
        range_size = _target_range_size(sizes.sparkSession, n_rows)
        # Pad each split series by one range on both sides, so it never shares a range with another series.
        padded = with_sql(sizes, {"room": f"count + is_cut * {2 * range_size}"})
        end_offsets = (
            OrderedSeries.of(padded, [], ["_key"])
            .with_sums("room", running="through")
            .to_frame()
        )
        first_range = f"(through - count - is_cut * {range_size}) DIV {range_size}"
        span = f"is_cut * (count DIV {range_size}) + 1"
        ranges = materialize(
            end_offsets.select(
                "_key", *alias_columns(_range=f"int({first_range})", _span=span)
            )
        )
        assigned = self.transform(
            lambda df: lookup_join(df.select("*", key), ranges, ["_key"]).drop("_key")
        )
        n_ranges = n_rows // range_size + 2 * n_split + 1
        partitioned = assigned.rows.repartitionById(n_ranges, "_range")
        return replace(
            assigned,
            rows=partitioned,
            keys=["_range", "_span", *self.keys],
            n_ranges=n_ranges,
        )

    def sorted_parts(self, *columns: str) -> list[DataFrame]:
        """Return DataFrames whose partitions, read in partition ID order, are sorted by ``keys`` and then ``order``.

        Requires ``in_key_order``, and the rows must not be materialized or shuffled in between.
        Each partition ID has rows in at most one of the DataFrames.
        """
        if self.n_ranges is None:
            raise ValueError("The series were not dealt in key order.")
        parts = [self.rows]
        if self.is_cut:
            partition_id = F.expr(
                "int(_range + _segment * _span DIV (_last_segment + 1))"
            )
            parts.append(self.cut_rows.repartitionById(self.n_ranges, partition_id))
        return [
            part.sortWithinPartitions(*self._partition, *self.order).select(*columns)
            for part in parts
        ]

    def transform(self, func: Callable[..., DataFrame], *args) -> OrderedSeries:
        """Apply a row-wise filter or projection, preserving the segments."""
        split_df = func(self.cut_rows, *args) if self.is_cut else None
        return replace(self, rows=func(self.rows, *args), cut_rows=split_df)

    def keep(self, *columns: str) -> OrderedSeries:
        """Select the given columns, along with the key and order columns."""
        return self.transform(
            lambda df: df.select(*self._partition, *self.order, *columns)
        )

    def where(self, condition: str) -> OrderedSeries:
        """Filter rows by a condition. Subsequent windows see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def over(self, preceding: int | None = None) -> str:
        """Build the ``OVER`` clause for ``with_windows``, optionally framed to the current and ``preceding`` rows."""
        return self._within(
            ""
            if preceding is None
            else f"ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW"
        )

    def with_windows(
        self, expressions: Mapping[str, str], before: int = 0, after: int = 0
    ) -> OrderedSeries:
        """Add window expressions that look at most ``before`` rows back and ``after`` rows ahead."""
        if not self.is_cut:
            return self.transform(with_sql, expressions)
        base_df = materialize(self.cut_rows).withColumn("_borrowed", lit(False))
        padded = base_df.unionByName(
            self._borrowed_rows(base_df, before, after).withColumn(
                "_borrowed", lit(True)
            )
        )
        split_df = (
            with_sql(padded, expressions).where("NOT _borrowed").drop("_borrowed")
        )
        return replace(self, rows=with_sql(self.rows, expressions), cut_rows=split_df)

    def with_position(self, name: str) -> OrderedSeries:
        """Add a 1-based row number within each series."""
        return self._with_scans(
            {name: self._sum_scan(f"bigint(row_number() {self._within()})", "count(*)")}
        )

    def with_sums(
        self, column: str, running: str, total: str | None = None
    ) -> OrderedSeries:
        """Add the running sum of the integer ``column`` and, if ``total`` is given, its sum over the whole series."""
        sum_expr = f"sum({column})"
        scans = {
            running: self._sum_scan(
                f"{sum_expr} {self._within(_RUNNING_FRAME)}", sum_expr
            )
        }
        if total:
            scans[total] = _WindowScan(
                within=f"{sum_expr} {self._within(_UNBOUNDED_FRAME)}",
                summary=sum_expr,
                across=f"sum({{summary}}) {self._across(_UNBOUNDED_FRAME)}",
                combine="coalesce({across}, {within})",
            )
        return self._with_scans(scans)

    def with_nearest(
        self, backward: Mapping[str, str], forward: Mapping[str, str] | None = None
    ) -> OrderedSeries:
        """Add the nearest non-null value of each expression, searching backward or forward from the current row inclusive."""
        scans = {}
        for name, expr in backward.items():
            scans[name] = _WindowScan(
                within=f"last({expr}, true) {self._within(_RUNNING_FRAME)}",
                summary=f"max_by({expr}, {self._place_if_known(expr)})",
                across=f"last({{summary}}, true) {self._across(_PRECEDING_FRAME)}",
                combine="coalesce({within}, {across})",
            )
        # lead ... IGNORE NULLS runs in linear time, whereas an UNBOUNDED FOLLOWING frame is quadratic.
        for name, expr in (forward or {}).items():
            scans[name] = _WindowScan(
                within=f"coalesce({expr}, lead({expr}) IGNORE NULLS {self._within()})",
                summary=f"min_by({expr}, {self._place_if_known(expr)})",
                across=f"lead({{summary}}) IGNORE NULLS {self._across()}",
                combine="coalesce({within}, {across})",
            )
        return self._with_scans(scans)

    def numbered_overall(self, name: str) -> DataFrame:
        """Return the rows with a 1-based row number across all series in key order, without a global sort."""
        partition_cols = self._partition
        df = self.rows.unionByName(self.cut_rows) if self.is_cut else self.rows
        sizes = materialize(
            df.groupBy(*partition_cols)
            .count()
            .select(struct(*partition_cols).alias("part"), "count")
        )
        end_offsets = (
            OrderedSeries.of(sizes, [], ["part"])
            .with_sums("count", running="through")
            .to_frame()
        )
        with_offsets = df.join(
            end_offsets.selectExpr("part.*", "through - count AS _offset"),
            partition_cols,
        )
        numbered = with_sql(
            with_offsets, {name: f"_offset + row_number() {self._within()}"}
        )
        return numbered.drop("_offset", "_segment", "_last_segment")

    @property
    def _partition(self) -> list[str]:
        return (
            [*self.keys, "_last_segment", "_segment"]
            if self.is_cut
            else list(self.keys)
        )

    def _sizes(self, key: Column) -> DataFrame:
        """Return a materialized table of each series' ``_key``, ``is_cut`` flag and row ``count``."""
        if self.counts is None:
            flagged = self.rows.select(key, lit(0).alias("is_cut"))
            if self.is_cut:
                flagged = flagged.union(self.cut_rows.select(key, lit(1)))
            return materialize(flagged.groupBy("_key", "is_cut").count())
        if not self.is_cut:
            return self.counts.select(key, lit(0).alias("is_cut"), "count")
        flagged = self.counts.join(broadcast(self.cuts), list(self.keys), "left")
        return materialize(
            flagged.select(
                key, *alias_columns(is_cut="int(_cuts IS NOT NULL)"), "count"
            )
        )

    def _within(self, frame: str = "") -> str:
        return _over_clause(self._partition, self.order, frame)

    def _across(self, frame: str = "") -> str:
        return _over_clause(self.keys, ["_segment"], frame)

    def _place_if_known(self, expr: str) -> str:
        return f"CASE WHEN {expr} IS NOT NULL THEN struct({', '.join(self.order)}) END"

    def _sum_scan(self, within: str, summary: str) -> _WindowScan:
        return _WindowScan(
            within,
            summary,
            f"sum({{summary}}) {self._across(_PRECEDING_FRAME)}",
            "{within} + coalesce({across}, 0)",
        )

    def _with_scans(self, scans: Mapping[str, _WindowScan]) -> OrderedSeries:
        within = {name: scan.within for name, scan in scans.items()}
        unsplit_df = with_sql(self.rows, within)
        if not self.is_cut:
            return replace(self, rows=unsplit_df)

        aggregates = alias_columns(
            **{f"_summary_{name}": scan.summary for name, scan in scans.items()}
        )
        across = {
            f"_across_{name}": scan.across.format(summary=f"_summary_{name}")
            for name, scan in scans.items()
        }
        combined = {
            name: scan.combine.format(within=name, across=f"_across_{name}")
            for name, scan in scans.items()
        }
        materialized = materialize(self.cut_rows)
        summaries = materialized.groupBy(*self._partition).agg(*aggregates)
        per_segment = summaries.select(*self._partition, *alias_columns(**across))
        split_df = with_sql(materialized, within).join(
            broadcast(per_segment), self._partition, "left"
        )
        return replace(
            self, rows=unsplit_df, cut_rows=with_sql(split_df, combined).drop(*across)
        )

    def _borrowed_rows(self, split_df: DataFrame, before: int, after: int) -> DataFrame:
        """Replicate the rows near each boundary to all other segments whose window frames include them.

        A row is needed by all segments up to the one containing the ``before``-th row after it, and back to
        the one containing the ``after``-th row before it. This also handles short and empty segments.
        """
        near_boundary = f"lead(true, {before}) {self._within()} IS NULL OR lag(true, {after}) {self._within()} IS NULL"
        boundary_rows = with_sql(split_df, {"_near_cut": near_boundary}).where(
            "_near_cut"
        )
        series_window = _over_clause(self.keys, self.order)
        first_segment = f"coalesce(lag(_segment, {after}) {series_window}, 0)"
        last_segment = (
            f"coalesce(lead(_segment, {before}) {series_window}, _last_segment)"
        )
        with_targets = with_sql(
            boundary_rows,
            {
                "_borrowers": f"array_remove(sequence({first_segment}, {last_segment}), _segment)"
            },
        )
        return materialize(
            with_targets.withColumn("_segment", explode("_borrowers")).drop(
                "_near_cut", "_borrowers"
            )
        )


def with_rank(df: DataFrame, name: str, highest: str, tie_break: str) -> DataFrame:
    """Add a 1-based rank to a table of any size, by the numeric column ``highest`` descending, then ``tie_break``."""
    series = OrderedSeries.of(
        df.withColumn("_falling", -col(highest)), [], ["_falling", tie_break]
    )
    return series.with_position(name).to_frame().drop("_falling")


def sort_with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Sort globally by ``keys`` and then ``order``, and add a 1-based row number within each series.

    Designed for wide rows, which are shuffled once and never materialized, however long a series is. Range boundaries
    and counts come from a projection of the key and order columns, so ``df`` is read twice and must be deterministic.
    """
    spark = df.sparkSession
    sort_cols = [*keys, *order]
    key = struct(*keys).alias("_key")
    sort_keys_df = materialize(df.select(*sort_cols))
    n_rows = sort_keys_df.count()
    range_size = max(
        min(_target_range_size(spark, n_rows), get_hot_key_threshold(spark, n_rows)),
        n_rows // MAX_SPLITS + 1,
    )
    boundaries, n_boundaries = _sample_range_boundaries(
        sort_keys_df, [], sort_cols, range_size
    )

    counts = (
        _assign_segments(sort_keys_df, [], sort_cols, boundaries, n_boundaries)
        .groupBy(key, "_segment")
        .count()
    )
    offsets = counts.selectExpr(
        "_key",
        "_segment",
        f"sum(count) {_over_clause(['_key'], ['_segment'], _PRECEDING_FRAME)} AS _earlier",
    )
    # Only the first series in a range can start in an earlier range, so at most one row per range remains.
    nonzero_offsets = materialize(offsets.where("_earlier > 0"))

    partitioned = _assign_segments(
        df, [], sort_cols, boundaries, n_boundaries
    ).repartitionById(n_boundaries + 1, "_segment")
    partitioned = partitioned.select("*", key).join(
        broadcast(nonzero_offsets), ["_key", "_segment"], "left"
    )
    numbered = with_sql(
        partitioned,
        {
            name: f"coalesce(_earlier, 0) + row_number() {_over_clause(['_segment', *keys], order)}"
        },
    )
    return numbered.sortWithinPartitions("_segment", *sort_cols).select(
        *df.columns, name
    )


def build_country_series(
    df: DataFrame, tie_break: str, keep_counts: bool = False
) -> OrderedSeries:
    """Build one series per country from the rows with a date, ordered by date and then ``tie_break``."""
    return OrderedSeries.of(
        df.where("obs_date IS NOT NULL"),
        ["country"],
        ["obs_date", tie_break],
        keep_counts,
    )


def _over_clause(
    partition_cols: Sequence[str], order: Sequence[str], frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(order)} {frame})"


def _target_range_size(spark: SparkSession, n_rows: int) -> int:
    rows_per_core = n_rows // spark.sparkContext.defaultParallelism + 1
    return min(max(rows_per_core, MIN_RANGE_ROWS), MAX_RANGE_ROWS)


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], segment_size: int
) -> tuple[DataFrame, int]:
    """Return each series' ``_cuts``, sampled about every ``segment_size`` rows, and the maximum number per series."""
    sort_key = f"struct({', '.join(order)})"
    step = min(SAMPLES_PER_SEGMENT, segment_size)
    sample = df.select(*keys, *order).sample(step / segment_size, seed=SEED)
    numbered = sample.selectExpr(
        *keys,
        f"{sort_key} AS _cut",
        f"row_number() {_over_clause(keys, order)} AS _drawn",
    )
    boundary_rows = numbered.where(f"_drawn % {step} = 0")
    boundaries = materialize(
        boundary_rows.groupBy(*keys).agg(
            *alias_columns(_cuts="sort_array(collect_list(_cut))")
        )
    )
    return (
        boundaries,
        boundaries.selectExpr("coalesce(max(array_size(_cuts)), 0)").collect()[0][0],
    )


def _assign_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add ``_segment`` and ``_last_segment``, finding each row's segment by binary search over ``boundaries``."""
    sort_key = f"struct({', '.join(order)})"
    df = (
        df.join(broadcast(boundaries), list(keys), "left")
        if keys
        else df.withColumn("_cuts", boundaries.scalar())
    )
    df = with_sql(
        df, {"_segment": "0", "_last_segment": "coalesce(array_size(_cuts), 0)"}
    )
    for stride in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = f"get(_cuts, _segment + {stride - 1}) <= {sort_key}"
        df = with_sql(
            df, {"_segment": f"_segment + if({reached_boundary}, {stride}, 0)"}
        )
    return df.drop("_cuts")
