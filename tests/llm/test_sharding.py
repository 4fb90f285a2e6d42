import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from regimewatch.llm import jobs
from regimewatch.llm.sharding import (
    assign_shards,
    find_minimax_boundaries,
    write_shards,
)
from regimewatch.sources.literals import create_local_df
from tests.llm.corpora import (
    documents,
    normalize_row_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def min_max_partition_size(sizes: list[int], n_parts: int) -> int:
    """Return the smallest possible size of the largest contiguous partition, using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_parts - 1):
        best = [
            np.maximum(best[: end + 1], total - prefix_sums[: end + 1]).min()
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "n_groups, n_shards, key_bits, giant",
    [(1, 3, 64, 0), (5, 9, 4, 0), (12, 11, 64, 0), (3000, 1, 64, 0), (900, 6, 24, 0)]
    + [(3000, 7, 64, giant) for giant in (0, 10**6)],
)
def test_boundaries_minimize_largest_shard(spark, n_groups, n_shards, key_bits, giant):
    rng = random.Random(n_groups + n_shards)
    min_key = -(2 ** (key_bits - 1))
    group_sizes = {
        min_key + rng.getrandbits(key_bits): int(rng.paretovariate(1.5) * 20)
        for _ in range(n_groups)
    }
    group_sizes[next(iter(group_sizes))] += giant
    boundaries = find_minimax_boundaries(
        create_local_df(spark, list(group_sizes.items()), "group bigint, size bigint"),
        n_shards,
    )
    shard_sizes = Counter()
    for group, size in group_sizes.items():
        shard_sizes[bisect_right(boundaries, group)] += size
    assert sorted(shard_sizes) == list(range(min(n_shards, len(group_sizes))))
    assert max(shard_sizes.values()) == min_max_partition_size(
        [group_sizes[group] for group in sorted(group_sizes)], n_shards
    )
    if giant:
        assert sorted(shard_sizes.values())[-2] < 1.5 * (
            sum(group_sizes.values()) - giant
        ) / (n_shards - 1)


def test_handles_edge_case_rows_and_many_duplicates(spark, tmp_path):
    rows = with_edge_case_rows(
        [*(prose(n % 50, n) for n in range(300)), *["é copy"] * 200, prose(100_000, 1)]
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, 6).select(
        "doc_id", "text", "size", "shard", "slot"
    )
    actual = sharded_df.collect()
    assert normalize_row_order(row[:3] for row in actual) == normalize_row_order(
        (*r, len((r[1] or "").encode()) + 16) for r in rows
    )
    assert len({(row.text or "", row.shard) for row in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert_contiguous_slots(actual)
    assert normalize_row_order(
        assign_shards(documents(spark, rows).repartition(5), 6)
    ) == normalize_row_order(actual)

    write_shards(sharded_df, f"{tmp_path}/shards")
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path))
    for shard, n_rows in Counter(row.shard for row in actual).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_handles_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_job_on_stored_corpus(spark, data_dir):
    manifest = jobs.shard_manifest(spark, data_dir).collect()
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    assert normalize_row_order(row[:4] for row in manifest) == normalize_row_order(
        expected
    )
    assert {row.shard for row in manifest} == set(range(40))
    assert_contiguous_slots(manifest)
