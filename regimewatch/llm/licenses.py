"""Detect license notices anywhere in a text using MinHash LSH over overlapping windows (Broder, 1997).

Templates are grouped by length. Each group's windows overlap enough that any template-length passage is fully
contained in one window. This gives a lower bound on the Jaccard similarity of a true match, which determines the
number of bands. Band collisions only generate candidates, which are then verified by exact shingle containment.

The templates are size-limited and serialized with the tasks, so the scan needs no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from regimewatch.llm.batches import map_texts
from regimewatch.llm.license_notices import NOTICES
from regimewatch.llm.rows import text_or_empty
from regimewatch.llm.words import TokenizedTexts
from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TEMPLATE_BYTES = 2**23
MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds and LSH parameters for template matching.

    A template-length passage matches if it contains at least ``min_containment`` of the template's distinct shingles.
    The false negative rate is at most ``miss_probability`` at that threshold, and lower for closer matches.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_probability: float = 1e-4
    rows_per_band: int = 2
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.min_containment <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The containment and the miss probability must lie between 0 and 1."
            )

    def bands_for(self, similarity: float) -> int:
        """Return the minimum number of bands that satisfies ``miss_probability`` at this Jaccard similarity."""
        collision_prob = similarity**self.rows_per_band
        return (
            1
            if collision_prob >= 1
            else math.ceil(
                math.log(self.miss_probability) / math.log1p(-collision_prob)
            )
        )


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Append a ``licenses`` column, replacing any existing one. ``templates`` are (license, wording) pairs.

    Each match has ``license``, ``containment``, and ``start`` and ``end`` offsets in code points. Case and punctuation
    are ignored, and a template shorter than one shingle must match in full. Among overlapping matches, the one with
    the most shared shingles is kept; ties are broken by higher containment, then earlier start, then license name.

    Null and empty texts have no matches, and texts of any length are scanned in full. Templates without words are
    ignored. Rows are processed independently, regardless of their other columns; empty input yields empty output.
    """
    _validate_template_size(sum(len(wording.encode()) for _, wording in templates))
    indexes = _build_band_indexes(templates, settings)

    def make_scanner():
        return lambda texts: _scan(texts, indexes)

    return docs.withColumn(
        "licenses", map_texts(text_or_empty(text_col), make_scanner, MATCHES_TYPE)
    )


def collect_templates(templates_df: DataFrame) -> list[tuple[str, str]]:
    """Collect (``license``, ``wording``) pairs to the driver after validating their total size.

    Rows with nulls and duplicate rows are dropped.
    """
    distinct_df = templates_df.select("license", "wording").dropna().distinct()
    _validate_template_size(
        distinct_df.selectExpr(
            "coalesce(sum(octet_length(license || wording)), 0)"
        ).first()[0]
    )
    return sorted(map(tuple, distinct_df.collect()))


def _validate_template_size(n_bytes: int) -> None:
    if n_bytes > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates must not exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in several parts."
        )


class _Template(NamedTuple):
    license: str
    width: int
    hashes: np.ndarray
    shingles: frozenset
    needed: int


class _Match(NamedTuple):
    common: int
    containment: float
    start: int
    stop: int
    license: str


class _BandIndex:
    """LSH band index for templates with the same shingle width and at most ``capacity`` shingle positions."""

    def __init__(
        self, templates: list[_Template], capacity: int, settings: MatchSettings
    ):
        self.templates = templates
        self.width = templates[0].width
        self.stride = max(capacity // 2, 1)
        self.strides_per_window = math.ceil((capacity + self.stride - 1) / self.stride)
        self.window = self.stride * self.strides_per_window
        min_similarity = min(
            t.needed / (self.window + len(t.shingles) - t.needed) for t in templates
        )
        shape = settings.bands_for(min_similarity), settings.rows_per_band
        # Multiplying by an odd number permutes the 32-bit hashes.
        self.bands = np.random.default_rng(settings.seed).integers(
            2**32, size=shape, dtype=np.uint32
        ) | np.uint32(1)
        minhashes = np.stack(
            [(self.bands[:, :, None] * t.hashes).min(axis=2) for t in templates], axis=2
        )
        self.keys = np.bitwise_xor.reduce(minhashes * self.bands[:, :, None], axis=1)

    def retrieve(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, _Template]]:
        """Yield (text index, start word, stop word, template) for each window that shares a band with a template."""
        n_shingles = np.maximum(words.counts - self.width + 1, 0)
        # Pad each text with strides that repeat its last shingle, so that no window crosses into the next text.
        n_strides = np.where(
            n_shingles > 0,
            -(-n_shingles // self.stride) + self.strides_per_window - 1,
            0,
        )
        text_idx = np.repeat(np.arange(len(n_shingles)), n_strides)
        if not len(text_idx):
            return
        starts = (
            words.first[text_idx]
            + (np.arange(len(text_idx)) - (np.cumsum(n_strides) - n_strides)[text_idx])
            * self.stride
        )
        last_shingle = (words.first[:-1] + n_shingles - 1)[text_idx]
        positions = np.minimum(starts + np.arange(self.stride)[:, None], last_shingle)
        stride_hashes = words.shingle_hashes(self.width).astype(np.uint32)[positions]
        collisions = set()
        for band, template_keys in zip(self.bands, self.keys):
            keys = self._window_keys(stride_hashes, band)
            windows = np.flatnonzero(np.isin(keys, template_keys, kind="sort"))
            hit_idx, template_idx = np.nonzero(keys[windows, None] == template_keys)
            collisions.update(zip(windows[hit_idx].tolist(), template_idx.tolist()))
        for window, template_idx in collisions:
            if starts[window] <= last_shingle[window]:
                stop = (
                    min(starts[window] + self.window - 1, last_shingle[window])
                    + self.width
                )
                yield int(text_idx[window]), int(starts[window]), int(
                    stop
                ), self.templates[template_idx]

    def _window_keys(self, stride_hashes: np.ndarray, band: np.ndarray) -> np.ndarray:
        n_windows = stride_hashes.shape[1] - self.strides_per_window + 1
        keys = np.zeros(n_windows, np.uint32)
        for multiplier in band:
            stride_mins = (stride_hashes * multiplier).min(axis=0)
            window_mins = stride_mins[:n_windows]
            for shift in range(1, self.strides_per_window):
                window_mins = np.minimum(
                    window_mins, stride_mins[shift : shift + n_windows]
                )
            keys ^= window_mins * multiplier
        return keys


def _build_band_indexes(
    templates: Sequence[tuple[str, str]], settings: MatchSettings
) -> list[_BandIndex]:
    templates_by_size = defaultdict(list)
    for license_id, wording in templates:
        words = TokenizedTexts([wording.encode()])
        if width := min(int(words.counts[0]), settings.shingle_words):
            hashes = words.shingle_hashes(width).astype(np.uint32)
            shingles = frozenset(
                _build_shingles(words.between(0, words.counts[0]), width)
            )
            min_shared = max(
                math.ceil(settings.min_containment * len(shingles) - 1e-9), 1
            )
            capacity = 2 ** (len(hashes) - 1).bit_length()
            templates_by_size[width, capacity].append(
                _Template(license_id, width, hashes, shingles, min_shared)
            )
    return [
        _BandIndex(group, capacity, settings)
        for (_, capacity), group in templates_by_size.items()
    ]


def _build_shingles(words: list[bytes], width: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(width))))


def _scan(texts: list[bytes], indexes: list[_BandIndex]) -> list[list[tuple]]:
    words = TokenizedTexts(texts)
    matches = [set() for _ in texts]
    for index in indexes:
        for text_idx, start, stop, template in index.retrieve(words):
            matches[text_idx].update(
                _verify_matches(
                    _build_shingles(words.between(start, stop), template.width),
                    start,
                    template,
                )
            )
    return [
        list(
            _to_char_offsets(
                _resolve_overlapping_matches(text_matches),
                words,
                text_idx,
                texts[text_idx],
            )
        )
        for text_idx, text_matches in enumerate(matches)
    ]


def _verify_matches(
    shingles: list[tuple], window_start: int, template: _Template
) -> Iterator[_Match]:
    """Slide a template-length passage over a candidate window, yielding those with enough distinct shared shingles."""
    shared_positions = [
        pos for pos, shingle in enumerate(shingles) if shingle in template.shingles
    ]
    if len(shared_positions) < template.needed:
        return
    shingle_counts, left = Counter(), 0
    for pos in shared_positions:
        shingle_counts[shingles[pos]] += 1
        while shared_positions[left] <= pos - len(template.hashes):
            evicted = shingles[shared_positions[left]]
            shingle_counts[evicted] -= 1
            if not shingle_counts[evicted]:
                del shingle_counts[evicted]
            left += 1
        if (n_shared := len(shingle_counts)) >= template.needed:
            start = window_start + shared_positions[left]
            stop = window_start + pos + template.width
            yield _Match(
                n_shared,
                n_shared / len(template.shingles),
                start,
                stop,
                template.license,
            )


def _resolve_overlapping_matches(matches: set[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches, most shared shingles first, and return them in text order."""
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.common, -m.containment, m.start, m.license, m.stop)
    ):
        if covered_positions.isdisjoint(range(match.start, match.stop)):
            covered_positions.update(range(match.start, match.stop))
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _to_char_offsets(
    matches: list[_Match], words: TokenizedTexts, text_idx: int, text: bytes
) -> Iterator[tuple]:
    """Convert word positions to code point offsets, decoding each segment of the text only once."""
    byte_offset, end = 0, 0
    for match in matches:
        start_byte, end_byte = words.byte_span(text_idx, match.start, match.stop)
        start = end + len(text[byte_offset:start_byte].decode(errors="replace"))
        end = start + len(text[start_byte:end_byte].decode(errors="replace"))
        byte_offset = end_byte
        yield match.license, match.containment, start, end
