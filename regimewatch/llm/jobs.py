"""Jobs that run each corpus operator over the full tables in a data directory and return auditable results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, expr, lit

from regimewatch.llm import (
    decontamination,
    extraction,
    licenses,
    mixing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from regimewatch.llm.license_notices import NOTICES
from regimewatch.llm.rows import column, text_or_empty
from regimewatch.llm.tokens import resolve_tokenizer_path, with_token_counts
from regimewatch.sources.storage import create_scratch_folder

N_SHARDS = 40
CONTEXT_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
MANIFEST_COLUMNS = (
    "doc_id",
    "size",
    "text_crc32",
    "law",
    "shard",
    "slot",
    "grown_shard",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag documents with at least 5% overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against per-language cutoffs calibrated on the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(
        docs.select("doc_id", "lang", "text"), quality.calibrate_cutoffs(docs, labels)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, using a model trained on the pages that have a main landmark."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extraction.with_main_text(pages, extraction.train_content_model(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "confidence"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum document ID in its connected component."""
    return simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "group_size",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. With a ``ledger_dir``, later runs are incremental and scan only new content."""
    ledger = secret_scan.BlobLedger(spark, ledger_dir or create_scratch_folder(spark))
    findings = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), ledger
    )
    return findings.select(
        "doc_id",
        *_span_summary("secrets", [rule.kind for rule in secret_scan.BASE_RULES]),
    )


def license_findings(
    spark: SparkSession, data_dir: str, templates_path: str | None = None
) -> DataFrame:
    """Detect the licenses declared in each document and report their spans.

    ``templates_path`` is a Parquet table of ``license`` and ``wording`` to match in addition to the standard notices.
    """
    custom_templates = (
        licenses.collect_templates(spark.read.parquet(templates_path))
        if templates_path
        else []
    )
    return licenses.with_licenses(
        read_corpus_table(spark, data_dir, "documents"), [*NOTICES, *custom_templates]
    ).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_notices",
        "array_join(sort_array(array_distinct(licenses.license)), ',') AS licenses",
        "array_min(licenses.containment) AS min_containment",
        "array_join(transform(licenses, found -> concat_ws(':', found.license, found.start, found.end)), ',') AS spans",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in every document."""
    findings = pii.with_pii_spans(read_corpus_table(spark, data_dir, "documents"))
    return findings.select(
        "doc_id",
        *_span_summary(
            "personal_data", [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
        ),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = with_token_counts(
        docs, tokenizer_path or resolve_tokenizer_path(TOKENIZER)
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix in which no source dominates, with one row per document and epoch."""
    mixed = mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id",
        "source",
        "n_tokens",
        "source_weight",
        "epoch",
        "block",
        "mix_position",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot, balancing the shards by byte size."""
    return build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), keep=["doc_id"]
    )


def build_shard_manifest(
    docs: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Build the manifest for ``N_SHARDS`` shards with text checksums, then the ``keep`` columns (default: all)."""
    checksummed = docs.withColumn(
        "text_crc32", crc32(text_or_empty("text").cast("binary"))
    )
    sharded = sharding.assign_shards(
        checksummed, N_SHARDS, keep=keep and [*keep, "text_crc32"]
    )
    manifest = sharded.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return manifest.select(
        *MANIFEST_COLUMNS, *map(column, manifest.drop(*MANIFEST_COLUMNS).columns)
    )


def _span_summary(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns for the span count per base kind, a digest of those spans, and all spans as a string."""

    def format_spans(array_expr: str) -> str:
        return f"array_join(transform({array_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return (
            f"filter({spans_col}, span -> span.kind IN ({', '.join(map(repr, kinds))}))"
        )

    return [
        *(
            expr(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}")
            for kind in base_kinds
        ),
        expr(f"sha2({format_spans(filter_by_kind(*base_kinds))}, 256) AS base_sha256"),
        expr(f"{format_spans(spans_col)} AS spans"),
    ]
