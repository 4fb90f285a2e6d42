from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import lit

from regimewatch.llm import jobs
from regimewatch.llm.binomial import binomial_p_value
from regimewatch.llm.quality import (
    QualityPolicy,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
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

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def exact_binomial_cdf(k: int, n: int, rate=Fraction(1, 20)) -> float:
    return float(
        sum(comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1))
    )


def make_labelled_corpus(spark, rows):
    """Build DataFrames of 100-word documents and their labels from (language, symbol count, label) tuples."""
    docs = [
        (doc_id, lang, prose(100, doc_id) + "#" * n_symbols)
        for doc_id, (lang, n_symbols, _) in enumerate(rows)
    ]
    labels = [(doc_id, label) for doc_id, (_, _, label) in enumerate(rows)]
    return (
        create_local_df(spark, docs, "doc_id bigint, lang string, text string"),
        create_local_df(
            spark, [*labels, (None, 1), (-1, 0)], "doc_id bigint, quality int"
        ),
    )


def test_p_values_match_exact_binomial_cdf(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (1, 20),
        (1, 21),
        (3, 200),
        (21, 500),
        (160, 4000),
        (200, 4000),
    ]
    cases_df = create_local_df(spark, [*cases, (9, 20)], "k bigint, n bigint")
    p_values = [
        row[0]
        for row in cases_df.selectExpr(binomial_p_value("k", "n", 0.05)).collect()
    ]
    assert p_values == pytest.approx(
        [*(exact_binomial_cdf(*case) for case in cases), 1], rel=1e-9
    )


def test_base_signals_match_reference_on_edge_cases(spark):
    texts = [
        prose(50, 1),
        prose(49, 1),
        "a b",
        "a a a a",
        "a b c x a b c",
        "x\n \n \nx\nx \r\nx\n",
    ]
    texts += [
        "é😀 <b>\x0bz\xa0z",
        f"{prose(15, 2)} {prose(30, 3)} {prose(15, 2)}",
        f"{prose(40_000, 4, 40)}\n" * 2,
    ]
    rows = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(
        documents(spark, rows).withColumn("lang", lit(None).cast("string"))
    )
    cutoffs_df = calibrate_cutoffs(
        docs_df, create_local_df(spark, [], "doc_id bigint, quality int")
    )
    expected = [(doc_id, *plain.compute_base_signals(text)) for doc_id, text in rows]
    assert normalize_row_order(
        evaluate_quality(docs_df, cutoffs_df).select("doc_id", *BASE_SIGNAL_COLUMNS)
    ) == normalize_row_order(expected)
    filtered_df = drop_low_quality(docs_df, cutoffs_df)
    assert filtered_df.columns == docs_df.columns
    assert normalize_row_order(filtered_df.select("doc_id")) == normalize_row_order(
        row[:1] for row in expected if not row[-1]
    )
    assert evaluate_quality(docs_df.limit(0), cutoffs_df).isEmpty()


def test_calibration_selects_only_significant_cutoffs_per_stratum(spark):
    rows = [("clear", 0, 1)] * 200 + [("clear", 40, 0)] * 20 + [("clear", 90, None)]
    rows += [(None, 30, 1)] * 200 + [(None, 80, 0)] * 20
    rows += [("scarce", 0, 1)] * 70 + [("scarce", 40, 0)] * 20
    # Minimizing total errors here would reject half of the good documents, violating the false rejection bound.
    rows += [("blurred", i % 100, 1) for i in range(400)] + [
        ("blurred", 50 + i % 50, 0) for i in range(500)
    ]
    docs_df, labels_df = make_labelled_corpus(spark, rows)
    cutoffs_df = calibrate_cutoffs(docs_df, labels_df)
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}

    # Zero rejections among 70 good documents is significant for one stratum, but not after Bonferroni correction for four.
    assert 0.05 / 4 < exact_binomial_cdf(0, 70) < 0.05
    assert set(cutoffs_by_stratum) == {'["clear"]', "[null]", '["blurred"]'}
    assert (
        0
        < cutoffs_by_stratum['["clear"]'].cutoffs["symbols"]
        < 0.3
        < cutoffs_by_stratum["[null]"].cutoffs["symbols"]
        < 0.8
    )
    blurred_row = cutoffs_by_stratum['["blurred"]']
    assert blurred_row.p_value == pytest.approx(
        exact_binomial_cdf(blurred_row.n_good_rejected, 400)
    )
    assert (
        blurred_row.p_value
        <= 0.05 / 4
        < exact_binomial_cdf(blurred_row.n_good_rejected + 8, 400)
    )

    rejected_counts_df = (
        evaluate_quality(docs_df, cutoffs_df)
        .join(labels_df, "doc_id")
        .where("NOT kept")
        .groupBy("lang", "quality")
        .count()
    )
    expected = [("clear", 0, 20), ("clear", None, 1), (None, 0, 20)]
    expected += [
        ("blurred", 1, blurred_row.n_good_rejected),
        ("blurred", 0, blurred_row.n_bad_rejected),
    ]
    assert normalize_row_order(rejected_counts_df) == normalize_row_order(expected)


def test_calibration_deduplicates_texts_and_labels(spark):
    docs_df, labels_df = make_labelled_corpus(spark, [("en", 0, 1)] * 200)
    assert calibrate_cutoffs(
        docs_df.withColumn("text", lit(prose(100, 0))), labels_df.union(labels_df)
    ).isEmpty()
    assert (
        calibrate_cutoffs(docs_df, labels_df.union(labels_df), QualityPolicy(strata=()))
        .first()
        .n_good
        == 200
    )


def test_job_on_stored_corpus(spark, data_dir):
    results = jobs.quality_verdicts(spark, data_dir).collect()
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert normalize_row_order(row[:7] for row in results) == normalize_row_order(
        (doc_id, *plain.compute_base_signals(text)) for doc_id, text in rows
    )
    labels_by_doc_id = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    rejected_labels = [
        labels_by_doc_id.get(row.doc_id)
        for row in results
        if not row.kept and not row.base_failed
    ]
    assert rejected_labels.count(0) > 10 and rejected_labels.count(1) == 0
