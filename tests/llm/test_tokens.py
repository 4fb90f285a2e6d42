import random
from dataclasses import replace
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regimewatch.llm import jobs, tokens
from regimewatch.llm.batches import batch_by_bytes
from regimewatch.llm.tokens import resolve_tokenizer_path, with_token_counts
from tests.llm.corpora import (
    documents,
    normalize_row_order,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "▁",
    "the",
    "it",
]
FRAGMENTS += ["'s", "'", "42", "!", "é", "à", "語", "क", "😀", "<|endoftext|>", "<s>"]


def make_reference_token_counter(name: str):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
    return lambda text: len(processor.encode(text or ""))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_and_batching_preserve_token_counts(spark, name):
    rng = random.Random(0)
    count_tokens = make_reference_token_counter(name)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=n % 40)) for n in range(2000)]
    rows = with_edge_case_rows(
        [
            *random_texts,
            "x" * 9000,
            prose(20_000, 2).replace(" ", ","),
            prose(20_000, 1),
        ]
    )
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        batch_bytes=5000,
    )
    expected = [
        (doc_id, len((text or "").encode()), count_tokens(text))
        for doc_id, text in rows
    ]
    assert normalize_row_order(
        counts_df.select("doc_id", "n_bytes", "n_tokens")
    ) == normalize_row_order(expected)


@pytest.fixture(scope="module")
def byte_level():
    return tokens._load_json_encoder(
        Path(resolve_tokenizer_path(jobs.TOKENIZER)).read_bytes()
    )


def test_splitting_at_word_boundaries_preserves_token_counts(byte_level):
    rng = random.Random(1)
    count_tokens = make_reference_token_counter(jobs.TOKENIZER)
    fragments = [
        *FRAGMENTS,
        "да",
        "の",
        "カ",
        "。",
        "，",
        "'re",
        "'l",
        "l",
        "_",
        "|>",
        "<|endoftext",
        "\x00",
        "́",
        "²",
    ]
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(3000)):
        assert sum(byte_level.lengths(byte_level.word_end.split(text))) == count_tokens(
            text
        ), text


@pytest.mark.parametrize(
    "unit", ['{"key":12},', "line\n", "語語の語。", "a<|endoftext|>"]
)
def test_long_text_without_spaces_is_encoded_in_small_chunks(byte_level, unit):
    text, chunk_sizes = unit * 40_000, []

    def lengths_spy(chunks):
        chunk_sizes.extend(map(len, chunks))
        return byte_level.lengths(chunks)

    counts = tokens._count_tokens(
        [text.encode()], replace(byte_level, lengths=lengths_spy)
    )
    assert counts.tolist() == [make_reference_token_counter(jobs.TOKENIZER)(text)]
    assert max(chunk_sizes) < 20_000


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    path = resolve_tokenizer_path(jobs.TOKENIZER)
    assert with_token_counts(documents(spark, []), path).isEmpty()
    assert normalize_row_order(with_token_counts(documents(spark, [None]), path)) == [
        (0, None, 0, 0)
    ]
    with pytest.raises(ValueError, match="tokenizer"):
        with_token_counts(documents(spark, []), "vocabulary.txt")


def test_batches_are_split_by_byte_size():
    assert list(batch_by_bytes(["aa", "bb", "c", "dddddd", "", "e"], 4)) == [
        ["aa", "bb"],
        ["c"],
        ["dddddd"],
        ["", "e"],
    ]


def test_job_on_stored_corpus(spark, tiny_dir):
    count_tokens = make_reference_token_counter(jobs.TOKENIZER)
    expected_counts = [
        (doc_id, len(text.encode()), count_tokens(text))
        for doc_id, text in read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    ]
    assert normalize_row_order(
        jobs.token_counts(spark, tiny_dir)
    ) == normalize_row_order((*row, row[2] > 1024) for row in expected_counts)
