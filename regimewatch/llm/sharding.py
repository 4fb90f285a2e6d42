"""Corpus sharding that minimizes the largest shard while keeping each group of identical texts in one shard.

Groups are ordered by hash. A capacity is feasible if greedy packing in that order needs at most the requested number
of shards, and the minimum feasible capacity is found by binary search (Pinar and Aykanat, 2004).

The full set of groups is never collected to the driver. The search uses total sizes per hash range, and Spark refines
a range only if it may contain a shard boundary. The result is exact, and driver memory scales with the number of
shards rather than the number of rows.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.llm.rows import (
    column,
    pack_input_columns,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.sources.storage import materialize

RECORD_OVERHEAD_BYTES = 16
# Rows are numbered per hash bucket (lane) within each shard. The broadcast offsets table has at most this many rows,
# or one per shard if that is more.
MAX_LANES = 2**18
_MIN_LANES_PER_SHARD, _ROWS_PER_LANE = 64, 200_000
# Approximate number of initial ranges per shard, and the extra hash bits used each time a range is refined.
_RANGES_PER_SHARD, _ZOOM_BITS = 32, 10


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``size``, ``shard`` and ``slot`` to the ``keep`` columns (default: all), overwriting same-named columns.

    A row's size is its text length in UTF-8 bytes plus 16. ``slot`` is a contiguous, zero-based row index within each
    shard, in hash order. An oversized group gets its own shard, and the remaining shards stay balanced. Shards are
    empty only if there are fewer groups than shards.

    Null and empty texts have size 16 and form one group. Texts are never split. Rows with null or duplicate ids each
    get a distinct slot; the order of rows with identical id and text is undefined.
    Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = text_or_empty(text_col)
    packed_df = pack_input_columns(
        docs,
        keep,
        group=xxhash64(text),
        draw=xxhash64(column(id_col), xxhash64(text), column(text_col).isNull()),
        size=octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES,
    )
    sizes_df = materialize(packed_df.select("group", "draw", "size"))
    n_lanes = max(
        min(
            max(sizes_df.count() // _ROWS_PER_LANE, _MIN_LANES_PER_SHARD),
            MAX_LANES // n_shards,
        ),
        1,
    )
    partition_exprs = {
        "shard": _shard_lookup_sql(find_minimax_boundaries(sizes_df, n_shards)),
        "lane": f"pmod(draw, {n_lanes})",
    }
    lane_counts_df = (
        with_sql(sizes_df, partition_exprs).groupBy("shard", "lane").count()
    )
    offsets_df = lane_counts_df.selectExpr(
        "shard",
        "lane",
        "sum(count) OVER (PARTITION BY shard ORDER BY lane) - count AS offset",
    )
    assigned_df = with_sql(packed_df, partition_exprs).join(
        broadcast(offsets_df), ["shard", "lane"]
    )
    slot_sql = "offset + row_number() OVER (PARTITION BY shard, lane ORDER BY draw) - 1"
    return unpack_input_columns(
        with_sql(assigned_df, {"slot": slot_sql}), "size", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with file names sorting in slot order.

    Fails if ``path`` exists, to avoid overwriting data or mixing stale shards with new ones.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(sizes_df: DataFrame, n_shards: int) -> list[int]:
    """Return the starting ``group`` of each shard after the first, given a bigint ``group`` and positive ``size``."""
    range_index = _GroupRangeIndex(sizes_df, n_shards)
    if not range_index.ranges:
        return []
    low, high = 1, range_index.before[-1]
    while low < high:
        capacity = (low + high) // 2
        if range_index.fits(capacity):
            high = capacity
        else:
            low = capacity + 1
    return range_index.cuts(high)


class _GroupRange(NamedTuple):
    """An inclusive range of group hashes. If ``first`` equals ``last``, it is a single group and cannot be split."""

    first: int
    last: int
    size: int

    @property
    def is_group(self) -> bool:
        return self.first == self.last


class _GroupRangeIndex:
    """Sorted group hash ranges with prefix sums of their sizes, refined on demand."""

    def __init__(self, sizes_df: DataFrame, n_shards: int):
        self.sized, self.n_shards = sizes_df, n_shards
        self._set(
            self._summed(
                f"shiftright(group, {64 - (n_shards * _RANGES_PER_SHARD).bit_length()})"
            )
        )

    def fits(self, capacity: int) -> bool:
        """Return whether greedy packing fits in ``n_shards``, refining ranges only while the result is inconclusive."""
        while True:
            lower_ends, lower_boundary_ranges = self._fill(
                capacity, divide_ranges=False
            )
            if lower_ends[-1] == self.before[-1]:
                return True
            upper_ends, upper_boundary_ranges = self._fill(capacity, divide_ranges=True)
            if upper_ends[-1] < self.before[-1]:
                return False
            self._refine(lower_boundary_ranges | upper_boundary_ranges)

    def cuts(self, capacity: int) -> list[int]:
        """Return greedy shard boundaries for a feasible capacity, halving the largest shards to fill unused ones."""
        self.fits(capacity)
        ends = [0, *self._fill(capacity, divide_ranges=False)[0]]
        while len(ends) <= self.n_shards:
            shards = [
                (end - start, self._at(start), self._at(end))
                for start, end in pairwise(ends)
            ]
            splittable = [
                (size, lo, hi)
                for size, lo, hi in shards
                if hi - lo > 1 or not self.ranges[lo].is_group
            ]
            if not splittable:
                break
            size, start_idx, end_idx = max(splittable)
            if end_idx - start_idx == 1:
                self._refine({lo for _, lo, hi in splittable if hi - lo == 1})
            else:
                ends = sorted(
                    [
                        *ends,
                        self.before[
                            max(
                                self._at(self.before[start_idx] + size // 2),
                                start_idx + 1,
                            )
                        ],
                    ]
                )
        return [self.ranges[self._at(end)].first for end in ends[1:-1]]

    def _fill(self, capacity: int, divide_ranges: bool) -> tuple[list[int], set[int]]:
        """Pack shards greedily, returning their end offsets in bytes and the indices of multi-group boundary ranges.

        Keeping those ranges intact gives a lower bound on the exact greedy end offsets, and ``divide_ranges`` gives
        an upper bound. A shard that starts at a group larger than the capacity contains only that group.
        """
        ends, boundary_ranges, start = [], set(), 0
        while len(ends) < self.n_shards and start < self.before[-1]:
            end = min(start + capacity, self.before[-1])
            start_idx = self._at(start)
            end_idx = self._at(end)
            if end_idx < len(self.ranges):
                is_single_group = self.ranges[end_idx].is_group
                boundary_ranges |= set() if is_single_group else {end_idx}
                if end_idx == start_idx and (is_single_group or divide_ranges):
                    end = self.before[end_idx + 1]
                elif is_single_group or not divide_ranges:
                    end = self.before[end_idx]
            ends.append(start := end)
        return ends, boundary_ranges

    def _at(self, byte_offset: int) -> int:
        return bisect_right(self.before, byte_offset) - 1

    def _refine(self, range_indices: set[int]) -> None:
        """Split the given ranges into finer ones in a single pass. Each is uniquely identified by its hash prefix."""
        prefixes_by_shift = defaultdict(list)
        for first, last, _ in (self.ranges[i] for i in range_indices):
            suffix_bits = (first ^ last).bit_length()
            prefixes_by_shift[suffix_bits].append(f"{first >> suffix_bits}L")
        when_clauses = (
            f"WHEN shiftright(group, {shift}) IN ({', '.join(prefixes)}) THEN group & {-1 << max(shift - _ZOOM_BITS, 0)}L"
            for shift, prefixes in prefixes_by_shift.items()
        )
        unchanged_ranges = (
            group_range
            for i, group_range in enumerate(self.ranges)
            if i not in range_indices
        )
        self._set(
            [*unchanged_ranges, *self._summed(f"CASE {' '.join(when_clauses)} END")]
        )

    def _summed(self, range_key_sql: str) -> list[_GroupRange]:
        grouped = (
            self.sized.selectExpr("group", "size", f"{range_key_sql} AS part")
            .where("part IS NOT NULL")
            .groupBy("part")
        )
        range_table = (
            grouped.agg(
                *alias_columns(first="min(group)", last="max(group)", size="sum(size)")
            )
            .drop("part")
            .toArrow()
        )
        return list(
            map(_GroupRange, *(values.to_pylist() for values in range_table.columns))
        )

    def _set(self, ranges: Iterable[_GroupRange]) -> None:
        self.ranges = sorted(ranges)
        self.before = list(
            accumulate((group_range.size for group_range in self.ranges), initial=0)
        )


def _shard_lookup_sql(boundaries: list[int], first_shard: int = 0) -> str:
    """Return SQL that maps a group to its shard by binary search over the boundaries."""
    if not boundaries:
        return str(first_shard)
    mid = len(boundaries) // 2
    left_sql = _shard_lookup_sql(boundaries[:mid], first_shard)
    right_sql = _shard_lookup_sql(boundaries[mid + 1 :], first_shard + mid + 1)
    return f"IF(group < {boundaries[mid]}L, {left_sql}, {right_sql})"
