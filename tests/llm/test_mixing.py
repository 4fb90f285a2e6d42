from collections import Counter

import numpy as np
import pytest

from regimewatch.llm import jobs
from regimewatch.llm.mixing import (
    MixSettings,
    mix_sources,
    resample_sources,
    with_temperature_weights,
)
from regimewatch.sources.literals import create_local_df
from tests.llm.corpora import (
    normalize_row_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["web"] * 900 + ["books"] * 200 + [None] * 80
ROWS = [
    (doc_id, prose(5 + doc_id % 26, doc_id), source)
    for doc_id, source in enumerate(SOURCES)
]


def weights(spark, token_counts, settings):
    weights_df = with_temperature_weights(
        create_local_df(
            spark, [(count,) for count in token_counts], "source_tokens bigint"
        ),
        settings,
    )
    rows = weights_df.orderBy("source_tokens").collect()
    return rows[0].exponent, np.array([row.source_weight for row in rows])


def test_exponent_stops_at_entropy_target_or_epoch_limit(spark):
    token_counts = np.array([100, 3000, 50_000, 900_000])
    exponent, source_weights = weights(
        spark, token_counts.tolist(), MixSettings(target_entropy=0.7, max_epochs=1e6)
    )
    np.testing.assert_allclose(
        source_weights, token_counts**exponent / (token_counts**exponent).sum()
    )
    assert -(source_weights * np.log(source_weights)).sum() / np.log(
        4
    ) == pytest.approx(0.7, abs=1e-5)

    _, source_weights = weights(
        spark,
        token_counts.tolist(),
        MixSettings(target_entropy=0.7, max_epochs=3, budget_share=1),
    )
    assert (
        3 - 1e-4
        < (source_weights * token_counts.sum() / token_counts).max()
        <= 3 + 1e-9
    )

    assert weights(spark, [99, 100], MixSettings())[0] == 1
    assert weights(spark, [50, 100], MixSettings(target_entropy=1))[0] == 0
    assert weights(spark, [7], MixSettings())[1].tolist() == [1]


def test_token_budget_is_filled_with_full_epochs_then_full_blocks(spark, configured):
    settings = MixSettings(
        target_entropy=0.9, max_epochs=4, budget_share=1, block_tokens=200
    )
    docs_df = create_local_df(spark, ROWS, SCHEMA)
    mixed_rows = mix_sources(docs_df, settings).collect()
    total_tokens = sum(len(text.split()) for _, text, _ in ROWS)
    for source in set(SOURCES):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            -1
            < source_rows[0].source_weight * total_tokens
            - sum(row.n_tokens for row in source_rows)
            < 31
        )
        rows_per_epoch = Counter(row.epoch for row in source_rows)
        assert all(
            rows_per_epoch[epoch] == SOURCES.count(source)
            for epoch in range(max(rows_per_epoch))
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert len(
            {(row.epoch, row.block, row.mix_position) for row in source_rows}
        ) == len({(r.epoch, r.block) for r in source_rows})
        assert (
            0.3 < np.mean([row.mix_position for row in source_rows]) < 0.7
            and max(row.mix_position for row in source_rows) <= 1
        )

    sorted_rows = [
        row
        for row in sorted(mixed_rows, key=lambda row: row.mix_position)
        if row.source is None
    ]
    first_epoch_blocks, second_epoch_blocks = (
        list(dict.fromkeys(row.block for row in sorted_rows if row.epoch == epoch))
        for epoch in (0, 1)
    )
    assert (
        sorted(first_epoch_blocks) == sorted(second_epoch_blocks)
        and first_epoch_blocks != second_epoch_blocks
    )


def test_resampling_is_independent_of_partitioning_and_join_strategy(spark, request):
    docs_df = create_local_df(spark, ROWS, SCHEMA)
    expected = normalize_row_order(resample_sources(docs_df))
    request.getfixturevalue("as_if_huge")
    assert normalize_row_order(resample_sources(docs_df.repartition(5))) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (*row, "web") for row in with_edge_case_rows(["a b", "c", prose(100_000, 1)])
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, [*rows, (99, "", "wordless")], SCHEMA)
    )
    upsampled_df = resample_sources(docs_df, MixSettings(budget_share=2))
    assert upsampled_df.columns == docs_df.columns
    assert normalize_row_order(
        upsampled_df.select("doc_id", "text", "source")
    ) == normalize_row_order(rows * 2)
    assert mix_sources(docs_df.limit(0), tokens_col="doc_id").isEmpty()
    with pytest.raises(ValueError):
        MixSettings(budget_share=3, max_epochs=2)


def test_job_on_stored_corpus(spark, data_dir):
    token_counts = {
        doc_id: len(text.split())
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    }
    mixed_rows = jobs.source_mix(spark, data_dir).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in mixed_rows)
    assert (
        0.75
        < sum(row.n_tokens for row in mixed_rows) / sum(token_counts.values())
        <= 0.8
    )
