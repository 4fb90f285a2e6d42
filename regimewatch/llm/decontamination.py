"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each benchmark item is split into sliding windows, each represented as a set of shingles with offsets. A passage that
contains ``needed`` of a window's ``n`` shingles must contain at least one of any ``n - needed + 1``. Only that prefix,
chosen from the rarest shingles in the corpus, is joined with the documents, so common phrases generate no candidates.

The corpus is scanned once. A size-bounded Bloom filter keeps only the excerpts that may contain a benchmark shingle;
counting, joining and verification then use the actual words rather than hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from regimewatch.functions.columns import alias_columns
from regimewatch.llm.batches import BATCH_BYTES, batch_by_bytes, iter_texts, map_texts
from regimewatch.llm.rows import (
    column,
    with_columns_evaluated_once,
    pack_input_columns,
    row_key,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.llm.words import TokenizedTexts, extract_words
from regimewatch.operators.skew import lookup_join
from regimewatch.runtime import register_pickle_by_value
from regimewatch.sources.storage import materialize

register_pickle_by_value(__name__)

# Maximum number of 64-bit Bloom filter cells (32 MB). A fuller filter has more false positives but no false negatives.
MAX_FILTER_CELLS = 2**22
_CELLS_PER_SHINGLE = 4
_BITS_PER_SHINGLE = 4
# An excerpt covers the shingles that start within a span of this many words, which bounds the row size in the join.
_EXCERPT_WORDS = 64
_SCAN_TYPE = """struct<n_words: bigint, excerpts: array<struct<
    first: bigint, words: string, probes: array<struct<at: int, width: int>>>>>"""


@dataclass(frozen=True)
class OverlapRule:
    """Settings for matching benchmark text and flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item; a shorter item is a single window. It matches any passage
    of the same length with at least ``min_containment`` of its shingles at the same offsets, so 1 means an exact match.
    A document is contaminated if it has a match and matches cover at least ``contaminated_percent`` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    contaminated_percent: int = 5

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and the containment must be above 0 and at most 1."
            )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, a DataFrame with ``item_id`` and ``text`` columns.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words covered by matches), ``item_ids`` (sorted),
    ``occurrences`` (the ``start`` and ``stop`` word positions of each match) and ``contaminated``.

    Null and empty texts have zero words and are never flagged, and an empty benchmark flags nothing. Texts are never
    truncated. Rows with a null or duplicate id are each evaluated on their own text. Duplicate items count once, and
    items with a null id count toward ``n_hit`` but are omitted from ``item_ids``. Other columns are ignored, and empty
    input produces empty output.
    """
    result_cols = ["n_words", "n_hit", "item_ids", "occurrences", "contaminated"]
    return _compute_overlap(docs, benchmark, rule, id_col, text_col).select(
        col("id").alias(id_col), *result_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``compute_benchmark_overlap``, preserving all columns and duplicates in the rest."""
    overlap = _compute_overlap(docs, benchmark, rule, id_col, text_col)
    contaminated_keys = materialize(
        overlap.where("contaminated").select("key").distinct()
    )
    keyed_docs = pack_input_columns(docs, key=row_key(id_col, text_col))
    return unpack_input_columns(
        lookup_join(
            keyed_docs,
            contaminated_keys,
            ["key"],
            "left_anti",
            salt_by=["key"],
            counted_in=overlap,
        )
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, id_col: str, text_col: str
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, rule))
    shingles = materialize(
        windows.selectExpr("explode(shingles) AS shingle", "width")
        .groupBy("shingle", "width")
        .agg(*alias_columns(in_benchmark="count(*)"))
    )
    texts = docs.select(
        column(id_col).alias("id"),
        row_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    scanned = materialize(_scan(texts, shingles, rule))
    probes = (
        scanned.selectExpr("key", "n_words", "inline(excerpts)")
        .selectExpr("key", "n_words", "first", "split(words, ' ') AS excerpt", "probes")
        .selectExpr("key", "n_words", "first", "excerpt", "inline(probes)")
        .selectExpr(
            "* EXCEPT (width)",
            "array_join(slice(excerpt, at + 1, width), ' ') AS shingle",
        )
    )
    prefixes = materialize(_select_prefix_shingles(windows, shingles, probes))
    hits = materialize(_aggregate_hits(_find_occurrences(probes, prefixes)))
    return lookup_join(scanned.drop("excerpts"), hits, ["key"], "left").selectExpr(
        "id",
        "key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(occurrences, array()) AS occurrences",
        f"coalesce(100 * n_hit >= {rule.contaminated_percent} * n_words, false) AS contaminated",
    )


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each item's distinct windows, with their ordered shingles and the number ``needed`` for a match."""
    items = benchmark.select(
        "item_id", extract_words(text_or_empty("text")).alias("words")
    ).where("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {rule.window_words - 1}, 1))) AS start",
    )
    windows = starts.selectExpr(
        "item_id", f"slice(words, start, {rule.window_words}) AS words"
    ).distinct()
    return with_columns_evaluated_once(
        windows, length="size(words)", width=f"least(size(words), {rule.shingle_words})"
    ).selectExpr(
        "item_id",
        "length",
        "width",
        "transform(sequence(1, length - width + 1), i -> array_join(slice(words, i, width), ' ')) AS shingles",
        f"greatest(int(ceil({rule.min_containment}D * (length - width + 1) - 1e-9)), 1) AS needed",
    )


def _select_prefix_shingles(
    windows: DataFrame, shingles: DataFrame, probes: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles, enough that every match contains one, and drop those not in the corpus."""
    corpus_counts = probes.groupBy("shingle").agg(*alias_columns(in_corpus="count(*)"))
    frequencies = materialize(shingles.drop("width").join(corpus_counts, "shingle"))
    window_shingles = windows.selectExpr(
        "*", "posexplode(shingles) AS (offset, shingle)"
    )
    rank_expr = "row_number() OVER (PARTITION BY item_id, shingles ORDER BY in_corpus NULLS FIRST, in_benchmark, offset)"
    return (
        lookup_join(window_shingles, frequencies, ["shingle"], "left")
        .withColumn("rank", expr(rank_expr))
        .where("rank <= size(shingles) - needed + 1 AND in_corpus IS NOT NULL")
        .drop("rank", "in_corpus", "in_benchmark")
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles and keep the candidates within document bounds that have enough aligned shingles."""
    match_count = "size(filter(shingles, (own, i) -> own = array_join(slice(excerpt, at - offset + i + 1, width), ' ')))"
    return (
        lookup_join(probes, prefixes, ["shingle"], salt_by=["key", "first"])
        .where("n_words >= length")
        .withColumn("start", expr("first + at - offset"))
        .where(
            f"CASE WHEN start BETWEEN 0 AND n_words - length THEN {match_count} END >= needed"
        )
        .selectExpr("key", "item_id", "start", "start + length AS stop")
    )


def _aggregate_hits(occurrences: DataFrame) -> DataFrame:
    covered_word_count = """aggregate(
        occurrences,
        struct(0L AS words, 0L AS reach),
        (seen, next) -> struct(
            seen.words + greatest(next.stop - greatest(next.start, seen.reach), 0) AS words,
            greatest(seen.reach, next.stop) AS reach),
        seen -> seen.words)"""
    aggregations = alias_columns(
        item_ids="sort_array(collect_set(item_id))",
        occurrences="sort_array(collect_set(struct(start, stop)))",
    )
    return (
        occurrences.groupBy("key")
        .agg(*aggregations)
        .withColumn("n_hit", expr(covered_word_count))
    )


def _scan(texts: DataFrame, shingles: DataFrame, rule: OverlapRule) -> DataFrame:
    """Count the words in each text and extract excerpts around the shingles that pass the benchmark Bloom filter."""
    n_shingles, widths = shingles.selectExpr(
        "count(*)", "sort_array(collect_set(width))"
    ).first()
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(shingles, n_shingles, widths)
    )

    def make_scanner():
        return lambda batch: _extract_candidate_excerpts(
            TokenizedTexts(batch), bloom_filter.value, widths, rule.window_words
        )

    return texts.select(
        "id", "key", map_texts(col("text"), make_scanner, _SCAN_TYPE).alias("scan")
    ).select("id", "key", "scan.*")


def _build_bloom_filter(
    shingles: DataFrame, n_shingles: int, widths: list[int]
) -> np.ndarray:
    n_cells = min(2 ** (n_shingles * _CELLS_PER_SHINGLE).bit_length(), MAX_FILTER_CELLS)

    def compute_cell_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(
                TokenizedTexts,
                batch_by_bytes(iter_texts(batch["shingle"]), BATCH_BYTES),
            ):
                for width in widths:
                    hashes = words.shingle_hashes(width)[
                        words.first[:-1][words.counts == width]
                    ]
                    cell_indices, masks = _bloom_cells_and_masks(hashes, n_cells)
                    yield pa.record_batch(
                        {"cell": cell_indices, "bits": masks.view(np.int64)}
                    )

    cell_masks = shingles.selectExpr("binary(shingle) AS shingle").mapInArrow(
        compute_cell_masks, "cell bigint, bits bigint"
    )
    merged = (
        cell_masks.groupBy("cell").agg(*alias_columns(bits="bit_or(bits)")).toArrow()
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return cells


def _bloom_cells_and_masks(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask for each hash."""
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_SHINGLE):
        masks |= np.uint64(1) << (hashes >> np.uint64(58 - 6 * i) & np.uint64(63))
    return (hashes & np.uint64(n_cells - 1)).view(np.int64), masks


def _extract_candidate_excerpts(
    words: TokenizedTexts, cells: np.ndarray, widths: list[int], margin: int
) -> list[dict]:
    probes = []
    for width in widths:
        cell_indices, masks = _bloom_cells_and_masks(
            words.shingle_hashes(width), len(cells)
        )
        text_indices, starts = words.within_texts(
            np.flatnonzero(cells[cell_indices] & masks == masks), width
        )
        probes += [
            (text_idx, pos, width)
            for text_idx, pos in zip(
                text_indices.tolist(), (starts - words.first[text_indices]).tolist()
            )
        ]
    results = [{"n_words": count, "excerpts": []} for count in words.counts.tolist()]
    for (text_idx, _), group in groupby(
        sorted(probes), lambda probe: (probe[0], probe[1] // _EXCERPT_WORDS)
    ):
        excerpt_probes = [(pos, width) for _, pos, width in group]
        start, stop = max(excerpt_probes[0][0] - margin, 0), min(
            excerpt_probes[-1][0] + margin, results[text_idx]["n_words"]
        )
        excerpt = b" ".join(
            words.between(words.first[text_idx] + start, words.first[text_idx] + stop)
        )
        results[text_idx]["excerpts"].append(
            (
                start,
                excerpt.decode(errors="replace"),
                [(pos - start, width) for pos, width in excerpt_probes],
            )
        )
    return results
