"""Time series state for streaming jobs, laid out so that a micro-batch reads only the months it affects."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.literals import create_local_df
from regimewatch.sources.storage import (
    is_complete,
    list_names,
    materialize,
    get_overwrite_writer,
)

_NUM_BUCKETS = 1024
_ROWS_PER_PAGE = 2000
# Maximum number of ranges in the filter pushed down to Parquet. Above this limit, the closest ranges are merged.
_MAX_RANGES = 32


@dataclass(frozen=True)
class HistoryTable(KeyedTable):
    """An upsert-only table (no deletes) of time series, each identified by the string columns in ``series``.

    Data is partitioned by year and sorted by ``_cell``, which combines the month with a hash bucket of the series key.
    Reads use partition pruning to skip years and Parquet statistics to skip cells within them. A snapshot rewrites
    only the year partitions that changed.
    """

    series: Sequence[str] = ("country",)
    date: str = "obs_date"

    def months_of(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows stored before commit ``before`` that match any row of ``df`` on series and month."""
        commits = self._commits(before)
        if not commits:
            return self.read(before)
        months_df = materialize(self._months(df))
        cell_ids = np.sort(
            months_df.selectExpr(self._cell("_month"))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )

        def filter_to_months(stored_df: DataFrame) -> DataFrame:
            candidates_df = with_sql(
                stored_df.where(_build_cell_filter(cell_ids)),
                {"_month": f"trunc({self.date}, 'month')"},
            )
            return lookup_join(candidates_df, months_df, months_df.columns, "left_semi")

        return materialize(self._read(commits, filter_to_months).select(*self._columns))

    def leading_up_to(self, df: DataFrame, lead_in: int, number: int) -> DataFrame:
        """Return each series' stored rows from its earliest month in ``df`` onward, plus a lookback.

        The lookback covers at least ``lead_in`` earlier rows, where they exist. These can be arbitrarily old, so a
        small ``calendar`` table indexes the months of each series. This method also updates that index, so it must
        be called with the rows of every commit.
        """
        schema = ", ".join(
            [*(f"{name} string" for name in self.series), "months array<date>"]
        )
        month_index = KeyedTable(
            self.spark, f"{self.path}/calendar", schema, self.series
        )
        batch_months_df = materialize(
            self._months(df)
            .groupBy(*self.series)
            .agg(*alias_columns(added="collect_list(_month)"))
        )
        joined_df = batch_months_df.join(
            month_index.read(number, matching=batch_months_df.drop("added")),
            list(self.series),
            "left",
        )
        month_index.commit(
            with_sql(
                joined_df,
                {"months": "sort_array(array_union(added, coalesce(months, added)))"},
            ),
            number,
        )
        n_earlier_expr = "size(filter(months, month -> month < earliest))"
        required_months_expr = f"explode(slice(months, greatest({n_earlier_expr} - {lead_in}, 0) + 1, size(months))) AS {self.date}"
        return self.months_of(
            with_sql(joined_df, {"earliest": "array_min(added)"}).selectExpr(
                *self.series, required_months_expr
            ),
            number,
        )

    @property
    def _stored_schema(self) -> str:
        return (
            f"{self.schema}, _removed boolean, _cell bigint, commit bigint, _year int"
        )

    def _months(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *self.series, f"trunc({self.date}, 'month') AS _month"
        ).distinct()

    def _cell(self, date_col: str) -> str:
        bucket_expr = f"pmod(xxhash64({', '.join(self.series)}), {_NUM_BUCKETS})"
        return f"(year({date_col}) * 12L + month({date_col}) - 1) * {_NUM_BUCKETS} + {bucket_expr}"

    def _write(self, rows: DataFrame, folder: str) -> None:
        bucketed_df = with_sql(
            rows, {"_year": f"year({self.date})", "_cell": self._cell(self.date)}
        )
        sorted_df = bucketed_df.hint("rebalance", col("_year")).sortWithinPartitions(
            "_year", "_cell"
        )
        get_overwrite_writer(sorted_df).option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        ).partitionBy("_year").parquet(folder)

    def _scan_snapshots(self, snapshots: list[int]) -> DataFrame:
        """Read each year partition from the latest complete snapshot that contains it."""
        root = f"{self.path}/snapshots"
        folders = (f"{root}/commit={number}" for number in snapshots)
        complete_folders = (
            folder for folder in folders if is_complete(self.spark, folder)
        )
        path_by_year = {
            year: f"{folder}/_year={year}"
            for folder in complete_folders
            for year in self._years(folder)
        }
        if not path_by_year:
            return create_local_df(self.spark, [], self._stored_schema)
        return (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", root)
            .parquet(*path_by_year.values())
        )

    def _snapshot_rows(self, commits: list[int]) -> DataFrame:
        last_snapshot = max(self._commits(commits[-1], "snapshots"), default=-1)
        changed_years = {
            year
            for n in commits
            if n > last_snapshot
            for year in self._years(f"{self.path}/changes/commit={n}")
        }
        return self._read(
            commits, lambda df: df.where(col("_year").isin(list(changed_years)))
        )

    def _years(self, folder: str) -> list[int]:
        names = list_names(self.spark, folder)
        return [
            int(name.removeprefix("_year="))
            for name in names
            if name.startswith("_year=")
        ]


def _build_cell_filter(cell_ids: np.ndarray) -> str:
    """Build a pushdown predicate that matches all of the sorted ``cell_ids``, and possibly other cells."""
    if not len(cell_ids):
        return "false"
    gaps = np.diff(cell_ids)
    widest_gap_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
    cell_groups = np.split(
        cell_ids, widest_gap_indices[gaps[widest_gap_indices] > 1] + 1
    )
    range_predicate = " OR ".join(
        f"_cell BETWEEN {group[0]} AND {group[-1]}" for group in cell_groups
    )
    return f"_year IN ({', '.join(map(str, np.unique(cell_ids // (12 * _NUM_BUCKETS))))}) AND ({range_predicate})"
