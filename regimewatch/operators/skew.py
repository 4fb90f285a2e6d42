"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from regimewatch.runtime import get_target_parallelism
from regimewatch.sources.storage import materialize

HOT_KEY_SETTING = "spark.regimewatch.hotKeyRows"
BROADCAST_SETTING = "spark.regimewatch.broadcastBytes"

# A key is hot if its row count exceeds one core's fair share of the table, clamped to these bounds.
MIN_HOT_KEY_ROWS = 100_000
MAX_HOT_KEY_ROWS = 8_000_000
SPLITS_PER_FAIR_SHARE = 16
# Beyond this many splits the split size grows instead, which bounds every table that has one row per split.
MAX_SPLITS = 200_000
# Tolerate a straggler task with up to this many fair shares rather than shuffle the whole table.
MAX_FAIR_SHARES_PER_TASK = 2
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def get_hot_key_split_size(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> int | None:
    """Return the target number of rows per split of a hot key, or ``None`` if no key is hot.

    If ``counts`` provides each key's row ``count``, ``rows`` is not scanned.
    """
    return _split_size_from_counts(
        rows.groupBy(*keys).count() if counts is None else counts
    )


def get_hot_key_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a key is hot in a table of ``n_rows``."""
    fair_share = min(
        max(n_rows // spark.sparkContext.defaultParallelism, MIN_HOT_KEY_ROWS),
        MAX_HOT_KEY_ROWS,
    )
    return int(spark.conf.get(HOT_KEY_SETTING, str(fair_share)))


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate that matches all hot keys plus a few false positives, or return ``None`` if no key is hot.

    Designed for high-cardinality keys. Rows are counted per hash bucket of the key, which keeps the shuffle minimal.
    """
    bucket = pmod(
        xxhash64(*keys),
        lit(SPLITS_PER_FAIR_SHARE * get_target_parallelism(rows.sparkSession)),
    )
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = get_hot_key_threshold(rows.sparkSession, sum(bucket_sizes.values()))
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup of unknown size with few rows per key. Right joins are not supported.

    The lookup is measured first and broadcast only if it is small. Otherwise both sides are shuffled, with each
    hot key salted across several tasks and only that key's lookup rows replicated. The salt is a hash of the
    ``salt_by`` columns (all by default), so a retried task sends each row to the same partition. If given,
    ``counted_in`` is used to detect hot keys; it should have the same keys as ``rows`` and be cheaper to read.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    counts = (rows if counted_in is None else counted_in).groupBy(*keys).count()
    return _salted_join(rows, lookup, list(keys), how, counts, salt_by or rows.columns)


def fan_out_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], is_stored: bool = False
) -> DataFrame:
    """Many-to-many variant of ``lookup_join`` that balances tasks by the size of the join output.

    Set ``is_stored`` if ``rows`` is read directly from files. It is then not materialized again, and a small lookup
    is joined map-side without repartitioning, unless one task would produce far more than its fair share.
    """
    if fits_broadcast(lookup):
        if not is_stored or _is_join_output_skewed(rows, lookup, list(keys)):
            rows = rows.repartition(get_target_parallelism(rows.sparkSession))
        return rows.join(broadcast(lookup), list(keys))
    rows = rows if is_stored else materialize(rows)
    left, right = (side.groupBy(*keys).count() for side in (rows, lookup))
    output_counts = left.join(right, list(keys)).select(
        *keys, (left["count"] * right["count"]).alias("count")
    )
    return _salted_join(
        rows, lookup, list(keys), "inner", materialize(output_counts), rows.columns
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, based on its size serialized as JSON."""
    max_bytes = int(
        lookup.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()[0][0]
    return size_bytes <= max_bytes


def _split_size_from_counts(counts: DataFrame) -> int | None:
    total, max_count = counts.selectExpr("sum(count)", "max(count)").collect()[0]
    if not total:
        return None
    threshold = get_hot_key_threshold(counts.sparkSession, total)
    split_size = max(threshold // SPLITS_PER_FAIR_SHARE, total // MAX_SPLITS + 1)
    return split_size if max_count > max(threshold, split_size) else None


def _is_join_output_skewed(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> bool:
    """Return whether any task's output in a map-side join would exceed ``MAX_FAIR_SHARES_PER_TASK`` fair shares."""
    task_keys = rows.select(*keys, spark_partition_id().alias("_task"))
    matched = task_keys.join(broadcast(lookup.groupBy(*keys).count()), keys)
    output_counts = matched.groupBy("_task").agg(F.sum("count").alias("count"))
    total, max_count = output_counts.selectExpr("sum(count)", "max(count)").collect()[0]
    return bool(total) and max_count > MAX_FAIR_SHARES_PER_TASK * get_hot_key_threshold(
        rows.sparkSession, total
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    counts: DataFrame,
    salt_by: Sequence[str],
) -> DataFrame:
    split_size = _split_size_from_counts(counts)
    if split_size is None:
        return rows.join(lookup, keys, how)
    # Safe to broadcast: fewer than MAX_SPLITS keys can exceed the split size.
    hot_keys = broadcast(
        counts.where(col("count") > split_size).selectExpr(
            *keys, f"ceil(count / {split_size}) AS _salts"
        )
    )
    n_salts = coalesce("_salts", lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_by), n_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
