"""Near-duplicate detection with SimHash (Charikar, 2002) and deletion variants (Zhang et al., 2013).

When split into ``distance // 2 + 1`` segments, two similar fingerprints differ by at most one bit in some segment. They
therefore share a variant of that segment with one wildcard bit, so an equi-join on the variants finds every pair.
Fingerprints are deduplicated before the search, and oversized buckets are split before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from regimewatch.functions.columns import alias_columns
from regimewatch.llm.batches import batch_by_bytes, map_texts
from regimewatch.llm.rows import (
    column,
    pack_input_columns,
    row_key,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.operators.components import connected_components
from regimewatch.operators.skew import lookup_join
from regimewatch.runtime import register_pickle_by_value, get_target_parallelism
from regimewatch.sources.storage import materialize

register_pickle_by_value(__name__)

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_BYTES_PER_EDGE = 16


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for matching fingerprints of ``shingle_words``-word shingles within Hamming distance ``max_distance``.

    ``bucket_limit`` and ``links_per_task`` bound the work per join key and per task. They do not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_limit: int = 256
    links_per_task: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(
                f"Shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}."
            )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long, by bitwise majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. Null texts and texts without words have fingerprint 0. Tied bits are set to 0.
    """
    return map_texts(
        text,
        lambda: lambda texts: [_simhash(text, shingle_words) for text in texts],
        "bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``fingerprint``, ``component_id`` (the minimum id in its connected
    component) and ``group_size``.

    Null and empty texts have fingerprint 0 and are matched like any other text. Texts are never truncated.
    Duplicate rows are counted separately. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces empty output.
    """
    members, group_stats = _assign_duplicate_groups(docs, settings, id_col, text_col)
    return lookup_join(members, group_stats.drop("leader"), ["root"], "left").select(
        col("id").alias(id_col),
        "fingerprint",
        *alias_columns(
            component_id="coalesce(least_id, id)", group_size="coalesce(group_size, 1)"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    Keeps the row with the minimum id (nulls last), breaking ties by text hash. Exact duplicates are reduced to one row.
    """
    members, group_stats = _assign_duplicate_groups(docs, settings, id_col, text_col)
    grouped = lookup_join(members, group_stats.select("root", "leader"), ["root"])
    duplicate_keys = materialize(
        grouped.groupBy("key", *alias_columns(stays="key = leader"))
        .count()
        .where("NOT stays OR count > 1")
        .drop("count")
    )
    rows = pack_input_columns(docs, key=row_key(id_col, text_col))
    join_on_key = partial(
        lookup_join, rows, keys=["key"], salt_by=["key"], counted_in=members
    )
    unique_rows = join_on_key(duplicate_keys.select("key"), how="left_anti")
    repeated_leaders = join_on_key(
        duplicate_keys.where("stays").select("key"), how="left_semi"
    )
    return unpack_input_columns(
        unique_rows.unionByName(repeated_leaders.dropDuplicates(["key"]))
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the distinct pairs ``low`` < ``high`` of ``fingerprint`` values within the maximum Hamming distance."""
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    repartitioned = distinct.repartition(
        get_target_parallelism(distinct.sparkSession), "fingerprint"
    )
    buckets = _filter_candidate_buckets(
        _build_wildcard_signatures(repartitioned, settings.max_distance)
    )
    is_oversized = col("members") > settings.bucket_limit
    small_buckets = []
    for masks in _bit_partitions(settings.max_distance):
        if buckets.where(is_oversized).isEmpty():
            break
        small_buckets.append(buckets.where(~is_oversized))
        buckets = _filter_candidate_buckets(
            _split_buckets(buckets.where(is_oversized), masks)
        )
    index = reduce(DataFrame.unionByName, small_buckets, buckets)
    return (
        index.selectExpr("signature", "owned", "fingerprint AS low")
        .join(index.selectExpr("signature", "fingerprint AS high"), "signature")
        .where(
            f"low < high AND (low ^ high) & owned <> 0 AND bit_count(low ^ high) <= {settings.max_distance}"
        )
        .select("low", "high")
        .distinct()
    )


def _assign_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its group's ``root`` fingerprint, and one summary row per group with multiple rows."""
    fingerprints = materialize(
        docs.select(
            column(id_col).alias("id"),
            row_key(id_col, text_col).alias("key"),
            fingerprint(text_or_empty(text_col), settings.shingle_words).alias(
                "fingerprint"
            ),
        )
    )
    edges = _contract_edges(
        materialize(find_similar_fingerprint_pairs(fingerprints, settings)),
        settings.links_per_task,
    )
    roots = connected_components(edges, "low", "high").withColumnRenamed(
        "node", "fingerprint"
    )
    members = lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    group_stats = members.groupBy("root").agg(
        *alias_columns(
            least_id="min(id)",
            group_size="count(*)",
            leader="min(struct(id IS NULL, id, key)).key",
        )
    )
    return members, materialize(group_stats.where("group_size > 1"))


def _build_wildcard_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate one ``signature`` per bit by hashing the bit's segment with that bit as a wildcard.

    A bucket only emits pairs that differ in one of its ``owned`` bits: the wildcard bit, or any bit for the first
    variant of a segment. This avoids comparing pairs with an identical segment in every variant of that segment.
    """
    variants = [
        f"struct({bit} AS bit, {_bitmask_sql(set(segment) - {bit})} AS fixed, {_bitmask_sql(owned_bits)} AS owned)"
        for segment in (
            part.tolist()
            for part in np.array_split(
                np.arange(FINGERPRINT_BITS), max_distance // 2 + 1
            )
        )
        for bit, owned_bits in zip(
            segment, [range(FINGERPRINT_BITS), *([bit] for bit in segment[1:])]
        )
    ]
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(variants)}))"
    ).selectExpr(
        "xxhash64(bit, fingerprint & fixed) AS signature", "owned", "fingerprint"
    )


def _filter_candidate_buckets(index: DataFrame) -> DataFrame:
    """Keep the entries of buckets that can produce a candidate pair, and add the bucket size as ``members``."""
    bucket_stats = index.groupBy("signature").agg(
        *alias_columns(
            members="count(*)",
            differ="bit_or(fingerprint & owned) <> bit_and(fingerprint & owned)",
        )
    )
    return materialize(
        lookup_join(
            index,
            materialize(bucket_stats.where("differ").drop("differ")),
            ["signature"],
        )
    )


def _bit_partitions(max_distance: int) -> Iterator[list[str]]:
    """Yield partitions of the bits into ``max_distance + 1`` masks. Any similar pair is equal under at least one mask.

    Each partition groups the bits by a different digit of the bit index. Once all are applied, so few bits remain
    unconstrained that the number of distinct fingerprints per bucket is bounded regardless of corpus size.
    """
    base, step = max(max_distance + 1, 2), 1
    while step < FINGERPRINT_BITS:
        yield [
            _bitmask_sql(
                bit for bit in range(FINGERPRINT_BITS) if bit // step % base == digit
            )
            for digit in range(base)
        ]
        step *= base


def _split_buckets(buckets: DataFrame, masks: list[str]) -> DataFrame:
    signatures = ", ".join(
        f"xxhash64(signature, {mask}, fingerprint & {mask})"
        for mask in dict.fromkeys(masks)
    )
    return buckets.selectExpr(
        f"explode(array({signatures})) AS signature", "owned", "fingerprint"
    )


def _bitmask_sql(bits) -> str:
    """Return the SQL literal for a signed long with the given bits set."""
    return f"{int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)}L"


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Replace each bounded chunk of edges with star graphs of the same connectivity. Dense components shrink most."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_bytes(
            batches,
            edges_per_task * _BYTES_PER_EDGE,
            lambda batch: len(batch) * _BYTES_PER_EDGE,
        ):
            table = pa.Table.from_batches(chunk)
            yield pa.record_batch(
                _build_star_edges(table["low"].to_numpy(), table["high"].to_numpy()),
                ["low", "high"],
            )

    return edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
        contract_partition, "low bigint, high bigint"
    )


def _build_star_edges(low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Connect every node directly to the minimum node of its connected component."""
    nodes, endpoints = np.unique(np.stack([low, high]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return [nodes[root], nodes]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )
