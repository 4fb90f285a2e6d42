"""Token counting with a pretrained tokenizer, without returning the tokens themselves.

Texts are batched by byte size and split at spaces that no token can span. Each distinct piece in a batch is encoded
once, and the token counts are summed per text. Long runs without spaces, such as Chinese text or minified code, are
split further at word boundaries. This avoids passing very long texts to the tokenizer in one call, and repeated words
only cost a lookup.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regimewatch.llm.batches import batch_by_bytes, map_texts
from regimewatch.llm.rows import text_or_empty
from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 2**24
# Keep encode batches small: tokenizers allocate hundreds of bytes of metadata per piece.
_ENCODE_BATCH_BYTES = 2**16
_CHUNK_CHARS = 2**14
_SENTENCEPIECE_SPACE = "▁"
# Byte-level pre-tokenizer boundaries: a Latin, Cyrillic, kana or Han letter or a digit, then another character class.
_WORD_END_PATTERN = r"(?<=[A-Za-zА-яぁ-ゖァ-ヺ一-龥])(?=[\x00-@\[-`{-\x7F、。，])|(?<=[0-9])(?=[\x00-/:-\x7F])"


@dataclass(frozen=True)
class _Encoder:
    """``space_bytes`` is the number of bytes dropped when splitting at a space; ``word_end`` matches other safe splits.

    Each is ``None`` if that kind of split is not known to be safe.
    """

    lengths: Callable[[list[str]], list[int]]
    space_bytes: int | None
    word_end: re.Pattern | None = None


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, replacing any existing columns with those names.

    The tokenizer is a ``.json`` file from the tokenizers library or a SentencePiece ``.model``. It is read on the
    driver and broadcast to the executors. No special tokens are added, and truncation and padding are disabled.

    Null and empty texts count as 0. Texts of any length are counted in full; a span with no safe split point is
    encoded in one piece. Each row is counted independently of its other columns, and empty input produces empty output.
    """
    path = Path(tokenizer_path)
    loaders = {".json": _load_json_encoder, ".model": _load_sentencepiece_encoder}
    if path.suffix not in loaders:
        raise ValueError(
            f"A tokenizer must be one of {list(loaders)}, not {path.name}."
        )
    load_encoder = loaders[path.suffix]
    model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def make_counter():
        encoder = load_encoder(model.value)
        return lambda texts: _count_tokens(texts, encoder)

    text = text_or_empty(text_col)
    return docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "n_tokens": map_texts(text, make_counter, "bigint", batch_bytes),
        }
    )


def _count_tokens(texts: list[bytes], encoder: _Encoder) -> np.ndarray:
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    splits = (
        bounds[:0]
        if encoder.space_bytes is None
        else _find_safe_split_points(data, bounds)
    )
    if encoder.space_bytes:
        data = np.delete(data, splits)
        bounds = bounds - np.searchsorted(splits, bounds)
        splits = splits - np.arange(len(splits))
    offsets = np.sort(np.concatenate([bounds, splits]), kind="stable")
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    dict_encoded = pieces.dictionary_encode()
    token_counts = np.fromiter(
        _iter_token_counts(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False), encoder
        ),
        np.int64,
    )
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(token_counts[dict_encoded.indices.to_numpy()])]
    )
    return np.diff(cumulative_counts[np.searchsorted(offsets, bounds)])


def _iter_token_counts(pieces: Iterable[bytes], encoder: _Encoder) -> Iterator[int]:
    for batch in batch_by_bytes(pieces, _ENCODE_BATCH_BYTES):
        texts = [piece.decode(errors="replace") for piece in batch]
        if len(texts) == 1 and encoder.word_end:
            yield sum(
                encoder.lengths([chunk])[0]
                for chunk in _parts(texts[0], encoder.word_end)
            )
        else:
            yield from encoder.lengths(texts)


def _parts(text: str, word_end: re.Pattern) -> Iterator[str]:
    start = 0
    while boundary := word_end.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces in the interior of a text that follow a known non-whitespace character."""
    spaces = np.flatnonzero(data == ord(" "))
    spaces = spaces[
        ~np.isin(spaces, np.concatenate([bounds, bounds - 1]), kind="table")
    ]
    last, second_last, third_last = (
        data[np.maximum(spaces - lookback, 0)] for lookback in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_safe_ascii = (last > 0x20) & (last < 0x7F)
    is_safe_multibyte = (last >= 0x80) & (
        (second_last >= 0xC3) | (third_last >= 0xE4) | (third_last == 0xE0)
    )
    return spaces[is_safe_ascii | is_safe_multibyte]


def _load_json_encoder(model: bytes) -> _Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(model)
    return _Encoder(
        lambda pieces: list(
            map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False))
        ),
        0 if _splits_before_spaces(config) else None,
        _build_word_end_pattern(config),
    )


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer always splits at a space after a word, and no added token spans a space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type")
        in ("ByteLevel", "Whitespace", "WhitespaceSplit", "BertPreTokenizer")
        and pre_tokenizer.get("use_regex", True)
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _build_word_end_pattern(config: dict) -> re.Pattern | None:
    """Build a regex for word ends outside added tokens, if the tokenizer is byte-level and adds no prefix space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_supported = pre_tokenizer.get("type") == "ByteLevel" and not pre_tokenizer.get(
        "add_prefix_space", True
    )
    if not (is_supported and _splits_before_spaces(config)) or any(
        token["single_word"] for token in added_tokens
    ):
        return None
    added_token_exclusions = (
        f"(?!(?<={re.escape(content[: boundary.start()])}){re.escape(content[boundary.start() :])})"
        for content in (token["content"] for token in added_tokens)
        for boundary in re.finditer(_WORD_END_PATTERN, content)
    )
    return re.compile(f"(?:{_WORD_END_PATTERN}){''.join(added_token_exclusions)}")


def _load_sentencepiece_encoder(model: bytes) -> _Encoder:
    processor = SentencePieceProcessor(model_proto=model)
    vocabulary = map(processor.id_to_piece, range(processor.vocab_size()))
    has_multiword_tokens = any(
        _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE)
        for piece in vocabulary
    )
    # A model that prepends a space to every input restores the space dropped at each split point.
    adds_prefix_space = processor.encode("a", out_type=str)[0].startswith(
        _SENTENCEPIECE_SPACE
    )
    return _Encoder(
        lambda pieces: list(map(len, processor.encode(pieces, num_threads=1))),
        1 if adds_prefix_space and not has_multiword_tokens else None,
    )
