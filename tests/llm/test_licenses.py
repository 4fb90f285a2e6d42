import random

import pytest

from regimewatch.llm import jobs
from regimewatch.llm.license_notices import NOTICES
from regimewatch.llm.licenses import MatchSettings, with_licenses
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


def max_containment(text: str, template: str) -> float:
    """Return the largest fraction of the template's shingles found in any template-length window of the text."""
    words = plain.split_normalized_words(template)
    shingle_size = min(5, len(words))
    template_shingles = plain.make_ngrams(words, shingle_size)
    text_shingles = plain.make_ngrams(plain.split_normalized_words(text), shingle_size)
    return max(
        (
            len(
                set(template_shingles)
                & set(text_shingles[i : i + len(template_shingles)])
            )
            for i in range(len(text_shingles))
        ),
        default=0,
    ) / len(set(template_shingles))


def test_containment_matches_brute_force_sliding_window(spark):
    rng = random.Random(0)
    templates = [
        (f"of {length} words", prose(length, length))
        for length in (2, 5, 9, 14, 21, 37, 70, 150)
    ]
    texts = []
    for doc_id in range(600):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randrange(1 + len(words) // 12)):
            words[
                (position := rng.randrange(len(words))) : position + rng.randrange(2)
            ] = ["edit"] * rng.randrange(2)
        texts.append(
            " ".join(
                [
                    prose(rng.randrange(150), -doc_id),
                    *words,
                    prose(rng.randrange(3), doc_id + 999),
                ]
            )
        )
    rows = with_licenses(
        documents(spark, texts), [*templates, ("blank", "...")]
    ).collect()
    actual_scores = {
        (row.doc_id, match.license): match.containment
        for row in rows
        for match in row.licenses
    }
    reference_scores = {
        (doc_id, name): max_containment(text, template)
        for doc_id, text in enumerate(texts)
        for name, template in templates
    }
    assert actual_scores == {
        pair: score for pair, score in reference_scores.items() if score >= 0.8
    }
    assert sum(0.8 <= score < 0.9 for score in actual_scores.values()) > 30


def test_each_notice_matches_only_its_license_with_correct_offsets(spark):
    texts = [f"😀 Première ligne.\n{notice.upper()}. The end." for _, notice in NOTICES]
    rows = with_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    matches = [
        [(match.license, row.text[match.start : match.end]) for match in row.licenses]
        for row in rows
    ]
    assert matches == [
        [(license_name, notice.upper())] for license_name, notice in NOTICES
    ]


def test_handles_edge_case_rows(spark):
    long_text = (
        f"All rights reserved. {prose(150_000, 1)} Released under the MIT license"
    )
    licenses_by_text = {
        "all rights reserved": ["All-Rights-Reserved"],
        long_text: ["All-Rights-Reserved", "MIT"],
    }
    rows = with_edge_case_rows(
        ["all rights reserved", "all rights", "reserved", long_text]
    )
    actual_df = with_licenses(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "licenses.license"
    )
    assert normalize_row_order(actual_df) == normalize_row_order(
        (doc_id, licenses_by_text.get(text, [])) for doc_id, text in rows
    )
    assert with_licenses(documents(spark, [None])).first().licenses == []
    assert with_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_uses_fewest_bands_that_meet_miss_probability(similarity):
    settings = MatchSettings(rows_per_band=3)
    n_bands = settings.bands_for(similarity)
    band_miss_prob = 1 - similarity**3
    assert (
        band_miss_prob**n_bands
        <= settings.miss_probability
        < band_miss_prob ** (n_bands - 1)
    )


def test_job_on_stored_corpus(spark, data_dir):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }

    def normalize_and_pad(text):
        return f" {' '.join(plain.split_normalized_words(text))} "

    expected = [
        (
            doc_id,
            ",".join(
                name
                for name, phrase in phrases.items()
                if normalize_and_pad(phrase) in normalized_text
            ),
        )
        for doc_id, normalized_text in (
            (doc_id, normalize_and_pad(text))
            for doc_id, text in read_stored_rows(
                data_dir, "documents", "doc_id", "text"
            )
        )
    ]
    assert normalize_row_order(
        jobs.license_findings(spark, data_dir).select("doc_id", "licenses")
    ) == normalize_row_order(expected)


def test_detects_spdx_identifiers_and_custom_templates(spark, tmp_path):
    custom_license = prose(400, 7)
    expected = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": "CC-BY-NC-SA-4.0",
        "SPDX-License-Identifier: CC-BY-NC-SA-3.0": "",
        f"{prose(50, 8)} {custom_license[200:]}": "House",
    }
    documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    templates = [
        ("House", custom_license),
        ("House", custom_license),
        ("Blank", None),
        (None, "MIT"),
    ]
    create_local_df(spark, templates, "license string, wording string").write.parquet(
        f"{tmp_path}/templates"
    )
    actual_df = jobs.license_findings(spark, str(tmp_path), f"{tmp_path}/templates")
    assert normalize_row_order(actual_df.select("doc_id", "licenses")) == list(
        enumerate(expected.values())
    )
