"""A merge-on-read Parquet table with upserts and deletes, for clusters without a table format that supports ``MERGE``.

Each commit writes only the changed rows to a new ``commit=N`` folder, which becomes visible once Spark marks it
as complete. A job that fails midway therefore leaves the previous version readable, and a replayed micro-batch
simply overwrites its own folder. Concurrent writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from regimewatch.functions.columns import alias_columns
from regimewatch.operators.skew import fits_broadcast, lookup_join
from regimewatch.sources.literals import create_local_df
from regimewatch.sources.storage import (
    is_complete,
    list_names,
    materialize,
    get_overwrite_writer,
)

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A table in which a commit replaces all rows of each key it contains. Without ``keys``, it is append-only."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    snapshot_every: int | None = 50
    """Number of commits between full snapshots. Folders older than the latest snapshot are no longer read."""
    has_large_keys: bool = False
    """Whether a single key may hold a large share of the rows, so that merging commits needs a skew-aware join."""

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were before commit ``before``.

        ``matching`` holds values of some key columns and is applied as a filter on the scans. File statistics are
        used to skip files outside the range of those values, and only matching rows are merged.
        """
        commits = self._commits(before)
        row_filter = (
            _build_key_filter(matching) if commits and matching is not None else None
        )
        return self._read(commits, row_filter).select(*self._columns)

    def read_part(self, row_filter: RowFilter) -> DataFrame:
        """Return the current rows that pass ``row_filter``, which is applied directly to the scans."""
        return self._read(self._commits(), row_filter).select(*self._columns)

    def read_dealt(
        self, row_filter: RowFilter, repartition_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows of ``read_part``, repartitioned on a subset of the key columns by ``repartition_fn``.

        The shuffle co-locates all versions of a key, so each commit is scanned once and merged without a join.
        Rows that pass ``row_filter`` must have non-null keys.
        """
        commits = self._commits()
        if len(commits) < 2:
            return repartition_fn(self.read_part(row_filter))
        snapshots = self._commits(commits[-1] + 1, "snapshots")
        scans = [self._scan_snapshots(snapshots)] if snapshots else []
        if delta_commits := [
            number for number in commits if number > max(snapshots, default=-1)
        ]:
            scans.append(self._scan("changes", delta_commits))
        versions_df = repartition_fn(row_filter(reduce(DataFrame.unionByName, scans)))
        versions_df = versions_df.withColumn(
            "_newest", F.max("commit").over(Window.partitionBy(*self.keys))
        )
        return versions_df.where("commit = _newest AND NOT _removed").select(
            *self._columns
        )

    def read_with_commit(self) -> DataFrame:
        """Return the current rows with a ``commit`` column identifying the commit or snapshot that wrote each one."""
        return self._read(self._commits()).select(*self._columns, "commit")

    def read_commit(self, number: int) -> DataFrame:
        """Return the rows written by a single commit, excluding deletes."""
        return (
            self._scan("changes", [number]).where("NOT _removed").select(*self._columns)
        )

    def touched_by(self, number: int, *columns: str) -> RowFilter:
        """Build a filter on the values of ``columns`` written by a commit, computed once for reuse across tables."""
        return _build_key_filter(self.read_commit(number).select(*columns))

    def commit(
        self, rows: DataFrame, number: int | None = None, delete_where: str = "false"
    ) -> int:
        """Atomically upsert ``rows``, deleting the keys of those matching ``delete_where``. Return the commit number.

        Streaming jobs pass their batch ID as ``number``, which makes the commit idempotent.
        """
        previous_commits = self._commits(number)
        if number is None:
            number = max(previous_commits, default=-1) + 1
        if (
            self.snapshot_every
            and previous_commits
            and number % self.snapshot_every == 0
        ):
            self._write_snapshot(previous_commits)
        changes_df = rows.selectExpr(
            *self._columns, f"({delete_where}) IS TRUE AS _removed"
        )
        self._write(changes_df, f"{self.path}/changes/commit={number}")
        return number

    def exists(self) -> bool:
        """Return whether the table has at least one complete commit."""
        return bool(self._commits())

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, _removed boolean, commit bigint"

    def _commits(self, before: int | None = None, folder: str = "changes") -> list[int]:
        """List the complete commits in ascending order.

        A failed commit is overwritten by the next one, so only the last can be incomplete.
        """
        names = list_names(self.spark, f"{self.path}/{folder}")
        commits = sorted(
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        )
        commits = [number for number in commits if before is None or number < before]
        while commits and not is_complete(
            self.spark, f"{self.path}/{folder}/commit={commits[-1]}"
        ):
            commits.pop()
        return commits

    def _read(
        self, commits: list[int], row_filter: RowFilter | None = None
    ) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], self._stored_schema)
        row_filter = row_filter or (lambda rows: rows)
        join_fn = lookup_join if self.has_large_keys else DataFrame.join
        snapshots = self._commits(commits[-1] + 1, "snapshots")
        base_commit = snapshots[-1] if snapshots else commits[0]
        rows = row_filter(
            self._scan_snapshots(snapshots)
            if snapshots
            else self._scan("changes", [base_commit])
        )
        if delta_commits := [number for number in commits if number > base_commit]:
            changes_df = row_filter(self._scan("changes", delta_commits))
            if self.keys:
                latest_commits_df = changes_df.groupBy(*self.keys).agg(
                    *alias_columns(commit="max(commit)")
                )
                rows = join_fn(rows, latest_commits_df, list(self.keys), "left_anti")
                if len(delta_commits) > 1:
                    changes_df = join_fn(
                        changes_df,
                        latest_commits_df,
                        [*self.keys, "commit"],
                        "left_semi",
                    )
            rows = rows.unionByName(changes_df)
        return rows.where("NOT _removed")

    def _scan(self, folder: str, commits: list[int]) -> DataFrame:
        root = f"{self.path}/{folder}"
        reader = self.spark.read.schema(self._stored_schema).option("basePath", root)
        return reader.parquet(*(f"{root}/commit={number}" for number in commits))

    def _scan_snapshots(self, snapshots: list[int]) -> DataFrame:
        return self._scan("snapshots", snapshots[-1:])

    def _snapshot_rows(self, commits: list[int]) -> DataFrame:
        return self._read(commits)

    def _write(self, rows: DataFrame, folder: str) -> None:
        get_overwrite_writer(rows).parquet(folder)

    def _write_snapshot(self, commits: list[int]) -> None:
        snapshot_path = f"{self.path}/snapshots/commit={commits[-1]}"
        if not is_complete(self.spark, snapshot_path):
            self._write(self._snapshot_rows(commits).drop("commit"), snapshot_path)


def _build_key_filter(matching: DataFrame) -> RowFilter:
    keys_df = materialize(matching.distinct())
    key_ranges = keys_df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in keys_df.columns)
    ).collect()[0]
    in_range = reduce(
        and_,
        (
            col(name).between(*bounds)
            for name, bounds in zip(keys_df.columns, key_ranges)
        ),
    )
    lookup_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
    return lambda rows: rows.where(in_range).join(
        lookup_df, keys_df.columns, "left_semi"
    )
