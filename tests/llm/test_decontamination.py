import pytest

from regimewatch.llm import decontamination, jobs
from regimewatch.llm.decontamination import (
    OverlapRule,
    compute_benchmark_overlap,
    drop_contaminated,
)
from regimewatch.llm.jobs_sql import BENCHMARK_CONTAMINATION
from regimewatch.sources.literals import create_local_df
from tests.comparing import assert_same_rows, run_sql
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    normalize_row_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

QUESTION = prose(40, seed=1)
WINDOW = " ".join(QUESTION.split()[5:18])
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, f"Also: {WINDOW}?"),
    (10, QUESTION),
    (3, "Über ÄRGER, naïve"),
    (4, "zebra"),
    (5, "ha " * 20),
    (6, "one two three four five six seven"),
    (None, "nameless item"),
    (7, None),
    (8, "?!"),
]
ROWS = with_edge_case_rows(
    [
        QUESTION.upper().replace(" ", ",\n"),
        f"{prose(247, 2)} {WINDOW}",
        f"{WINDOW} {prose(248, 2)}",
        " ".join(QUESTION.split()[:12]),
        " ".join(QUESTION.split()[12:]),
        "Über Ärger-naïve, but not über ärger naïve",
        "A zebra_crossing, zebras and a nameless item",
        "ha " * 12,
        "ha " * 300,
        "one two three four five six",
        "two three four five six seven one two three four five six seven",
        f"{prose(120_000, 3)} {QUESTION} {prose(61, 4)} {QUESTION}",
    ]
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id bigint, text string")


def test_overlap_matches_brute_force_ngram_search(spark):
    overlap_df = compute_benchmark_overlap(
        with_conflicting_columns(documents(spark, ROWS)),
        with_conflicting_columns(benchmark(spark)),
    )
    expected = plain.compute_overlap(ROWS, BENCHMARK_ITEMS)
    assert normalize_row_order(overlap_df.drop("occurrences")) == normalize_row_order(
        expected
    )
    # Exactly 5% overlap counts as contaminated; one more clean word puts the document below the threshold.
    assert [row[-1] for row in expected[1:3]] == [True, False]


def test_drops_contaminated_rows_with_saturated_filter_and_shuffle_joins(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    rows = [row for row in ROWS if len(row[1] or "") < 10_000]
    docs_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row, overlap in zip(rows, plain.compute_overlap(rows, BENCHMARK_ITEMS))
        if not overlap[-1]
    ]
    assert normalize_row_order(
        clean_df.select("doc_id", "text")
    ) == normalize_row_order(expected)


def test_lower_containment_threshold_detects_edited_items(spark):
    words = QUESTION.split()

    def replace_words(*positions):
        return "intro " + " ".join(
            "changed" if i in positions else word for i, word in enumerate(words)
        )

    # 29 of the 36 shingles must match. An edit in the middle changes five shingles; one near either end changes fewer.
    texts = [
        *(replace_words(i) for i in range(40)),
        replace_words(1, 20),
        replace_words(2, 20),
        replace_words(10, 30),
    ]
    rule = OverlapRule(window_words=40, min_containment=0.8)
    actual = (
        compute_benchmark_overlap(
            documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS[:1]), rule
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(span) for span in row.occurrences] for row in actual] == [
        [(1, 41)]
    ] * 41 + [[], []]


def test_handles_empty_tables(spark):
    assert compute_benchmark_overlap(documents(spark, []), benchmark(spark)).isEmpty()
    (row,) = compute_benchmark_overlap(
        documents(spark, [QUESTION]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (0, 40, 0, [], [], False)


def test_overlap_rule_rejects_zero_containment():
    with pytest.raises(ValueError):
        OverlapRule(min_containment=0)


def test_job_on_stored_corpus(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    overlaps = plain.compute_overlap(
        rows, read_stored_rows(data_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            plain.sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in overlaps
    ]
    assert any(row[-1] for row in expected)
    actual_df = jobs.benchmark_contamination(spark, data_dir)
    assert normalize_row_order(actual_df) == normalize_row_order(expected)
    assert_same_rows(actual_df, run_sql(BENCHMARK_CONTAMINATION, data_dir))
