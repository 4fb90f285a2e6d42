import random
from itertools import combinations

import pytest

from regimewatch.llm import jobs
from regimewatch.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_similar_fingerprint_pairs,
    find_near_duplicate_groups,
)
from regimewatch.sources.literals import create_local_df
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    normalize_row_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

BASE_WORDS = prose(1500, seed=1).split()
# Each version drops a few more words, so distant versions are only connected transitively.
NEAR_DUPLICATES = [" ".join(BASE_WORDS[3 * step :]) for step in range(40)]
ROWS = with_edge_case_rows(
    [
        *NEAR_DUPLICATES,
        "One",
        "oNE",
        "two words",
        "É x y",
        "é x y",
        "a b c d",
        prose(70_000, 2),
    ]
)


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 256), (1, 256), (2, 256), (2, 6), (3, 40)]
)
def test_similar_pairs_match_brute_force(spark, distance, bucket_limit):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 + 1}
    for base_fingerprint, bit_positions in [
        (rng.getrandbits(64), range(64)),
        (rng.getrandbits(64), [0, 1, 5, 9, 17, 31, 32, 63]),
    ]:
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(6)))
            for _ in range(200)
        }
    signed_fingerprints = sorted(value - (value >> 63 << 64) for value in fingerprints)
    fingerprints_df = create_local_df(
        spark,
        [(value,) for value in [*signed_fingerprints, *signed_fingerprints, None]],
        "fingerprint bigint",
    )
    pairs_df = find_similar_fingerprint_pairs(
        fingerprints_df,
        SimHashSettings(max_distance=distance, bucket_limit=bucket_limit),
    )
    expected = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert normalize_row_order(pairs_df) == normalize_row_order(expected)


def test_groups_are_connected_components(spark):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    expected = plain.simhash_groups(ROWS)
    assert normalize_row_order(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == normalize_row_order(expected)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )


def test_keeps_one_row_per_group_across_partitions_and_batches(
    spark, as_if_huge, configured
):
    rows = [
        *ROWS,
        *((100 + i, "a mass of copies") for i in range(150)),
        (None, "no id"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 8}):
        deduplicated_df = drop_near_duplicates(
            docs_df, SimHashSettings(links_per_task=8)
        )
    assert deduplicated_df.columns == docs_df.columns
    assert normalize_row_order(deduplicated_df.select("doc_id")) == normalize_row_order(
        {row[2:] for row in plain.simhash_groups(rows)}
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_on_stored_corpus(spark, tiny_dir):
    expected = plain.simhash_groups(
        read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    )
    actual_df = jobs.near_duplicates(spark, tiny_dir).drop("group_size")
    assert normalize_row_order(actual_df) == normalize_row_order(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
