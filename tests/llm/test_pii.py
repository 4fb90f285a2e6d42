"""All personal data in this file is either synthetic or a published example value."""

import random

from regimewatch.llm import jobs
from regimewatch.llm.pii import CONTEXT_RECOGNIZERS, redact_pii, with_pii_spans
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    normalize_row_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

FRAGMENTS = [
    "@",
    ".",
    ".",
    " ",
    "-",
    "+",
    "(",
    ")",
    "a",
    "Z",
    "é",
    "😀",
    "1",
    "25",
    "256",
    "007",
    "+1 ",
]
FRAGMENTS += [
    "x.org",
    "1.2.",
    "4111 1111 1111 1111",
    "555-0100",
    "tel:",
    "account ",
    ":",
    "\n",
]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(3000)]
    texts += [
        "a@b.c@d.e",
        "999.1.1.1.1",
        "1" * 4000 + ".1.1.1",
        f"{prose(200_000, 1)} last@example.com",
    ]
    rows = with_edge_case_rows(texts)
    spans_df = with_pii_spans(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "personal_data"
    )
    base_spans = [
        (doc_id, [tuple(span) for span in spans if span.kind in plain.PII_PATTERNS])
        for doc_id, spans in spans_df.collect()
    ]
    assert normalize_row_order(base_spans) == normalize_row_order(
        (doc_id, plain.spans(text, plain.PII_PATTERNS)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in base_spans for span in spans} == set(
        plain.PII_PATTERNS
    )


def test_context_recognizers_extract_and_validate_values(spark):
    cases = {
        "IBAN: GB82 WEST 1234 5698 7654 32.": ("iban", "GB82 WEST 1234 5698 7654 32"),
        "IBAN: GB83 WEST 1234 5698 7654 32.": None,
        "IBAN BE68 5390 0754 7034 BIC MADEUP00": ("iban", "BE68 5390 0754 7034"),
        "to account BE68539007547034 1500 EUR": ("iban", "BE68539007547034"),
        "my SSN is 123-45-6789": ("national_id", "123-45-6789"),
        "ssn 666-45-6789": None,
        "Passport no. X1234567,": ("passport", "X1234567"),
        "passport CONTROL": None,
        "Account number: 12-345678": ("account", "12-345678"),
        "the subaccount 12345678": None,
        "get FTP://sam:madeup@example.com/a": ("url_login", "sam:madeup"),
        "https://example.com/@sam": None,
        "tel:555-0100": ("dial_link", "555-0100"),
        "hotel:555-0100": None,
        "from 2001:db8::8a2e:370:7334 on": ("ipv6", "2001:db8::8a2e:370:7334"),
        "at 12:30:45 in std::face": None,
        "é at 12b Old Mill Road, then": ("street_address", "12b Old Mill Road"),
        "12 cars on the road": None,
    }
    rows = with_pii_spans(documents(spark, list(cases)), CONTEXT_RECOGNIZERS).collect()
    matches_by_text = {
        row.text: [
            (kind, row.text[start:end]) for kind, start, end in row.personal_data
        ]
        for row in rows
    }
    assert matches_by_text == {
        text: [span] if span else [] for text, span in cases.items()
    }


def test_redaction_covers_overlapping_spans(spark):
    docs_df = documents(spark, ["é sam@10.0.0.1, call +1 (555) 010-0100.", None, ""])
    redacted_df = redact_pii(docs_df).select("doc_id", "redacted")
    assert normalize_row_order(redacted_df) == [
        (0, "é [EMAIL], call [PHONE]."),
        (1, None),
        (2, ""),
    ]
    assert with_pii_spans(documents(spark, [])).isEmpty()


def test_job_on_stored_corpus(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *plain.summarize_spans(text, plain.PII_PATTERNS))
        for doc_id, text in rows
    ]
    assert normalize_row_order(
        jobs.personal_data_findings(spark, data_dir).drop("spans")
    ) == normalize_row_order(expected)
