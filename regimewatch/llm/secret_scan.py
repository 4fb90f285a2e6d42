"""Incremental secret scanning across all file versions, using a ledger to avoid rescanning content with the same rule.

Each text (blob) is identified by its SHA-256 and each rule by a hash of its definition. A scan uses these hashes to
find the (blob, rule) pairs missing from the ledger, scans only those, commits the results, and joins all findings
back to the paths. The ledger stores offsets, never the secret values. Implemented entirely in Spark SQL.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    col,
    collect_set,
    concat,
    element_at,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.llm.rows import (
    column,
    pack_input_columns,
    text_or_empty,
    unpack_input_columns,
)
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.storage import (
    is_complete,
    list_names,
    materialize,
    write_parquet,
)


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost non-overlapping matches of a Java regex ``pattern``, which must not match the empty string.

    A match whose capture ``group`` is shorter than ``min_chars`` is discarded, and its text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key, token and credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"gh(?<!\wgh)[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """Append-only record of the rule versions applied to each blob and their findings, one Parquet folder per scan.

    Incomplete folders are ignored, so a failed scan can safely be rerun.
    """

    SCHEMA = """blob_id string, rule_versions array<string>,
        findings array<struct<rule_version: string, start: bigint, end: bigint>>"""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        """Read all committed entries. A blob has one entry for each scan that applied new rules to it."""
        scan_paths = [
            f"{self.folder}/{name}"
            for name in list_names(self.spark, self.folder)
            if name.startswith("scan-")
        ]
        committed_paths = [path for path in scan_paths if is_complete(self.spark, path)]
        if not committed_paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{self.SCHEMA}>>))"
            )
        return self.spark.read.schema(self.SCHEMA).parquet(*committed_paths)

    def append(self, entries_df: DataFrame) -> None:
        """Commit the entries of one scan."""
        write_parquet(entries_df, f"{self.folder}/scan-{uuid.uuid4().hex}")


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and return ``path_cols``, ``blob_id`` and ``secrets`` for each input row.

    ``path_cols`` identify a file version, for example by repository, commit and path. Each element of ``secrets`` has
    a ``kind`` and ``start`` and ``end`` offsets in code points, sorted by start, then by rule order. Findings from
    rules that are no longer in ``rules`` are excluded.

    A null text is treated as the empty blob, which has no secrets. Long texts are not truncated. Rows with null or
    duplicate paths are preserved, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    rules = list(dict.fromkeys(rules))
    blob_id = sha2(text_or_empty(text_col), 256)
    path_struct = struct(*map(column, path_cols))
    paths_df = materialize(
        pack_input_columns(file_versions, path_cols, blob_id=blob_id)
    )
    status_df = materialize(_get_blob_scan_status(paths_df, ledger.read(), rules))
    if not status_df.where("is_due").isEmpty():
        texts_df = file_versions.select(
            blob_id.alias("blob_id"),
            text_or_empty(text_col).alias("text"),
            path_struct.alias("place"),
        )
        ledger.append(_scan(_get_texts_to_scan(texts_df, paths_df, status_df), rules))
    findings_df = lookup_join(
        paths_df,
        materialize(_aggregate_findings(ledger.read(), rules)),
        ["blob_id"],
        "left",
    )
    return unpack_input_columns(
        with_sql(findings_df, {"secrets": "coalesce(secrets, array())"}),
        "blob_id",
        "secrets",
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules])


def _get_blob_scan_status(
    paths_df: DataFrame, entries_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob with the rule versions already applied (``seen``) and whether any are pending (``is_due``).

    ``is_fresh`` marks blobs that are not in the ledger and occur only once in the input.
    """
    applied_rules_df = entries_df.groupBy("blob_id").agg(
        *alias_columns(seen="flatten(collect_list(rule_versions))")
    )
    status_df = (
        paths_df.groupBy("blob_id").count().join(applied_rules_df, "blob_id", "left")
    )
    status_df = status_df.selectExpr(
        "blob_id",
        "seen IS NULL AND count = 1 AS is_fresh",
        "coalesce(seen, array()) AS seen",
    )
    return status_df.withColumn(
        "is_due", size(array_except(_rule_versions(rules), "seen")) > 0
    )


def _get_texts_to_scan(
    texts_df: DataFrame, paths_df: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Return one text for each blob with pending rules.

    New, unique blobs (``is_fresh``) skip the deduplication shuffle. They are selected using the smaller id set: an
    anti join against all other blobs when they are the majority, as on a first scan, and a semi join otherwise.
    """
    join_texts = partial(
        lookup_join, texts_df, keys=["blob_id"], salt_by=["place"], counted_in=paths_df
    )
    if status_df.selectExpr("2 * count_if(is_fresh) > count(*)").first()[0]:
        new_unique_df = join_texts(
            status_df.where("NOT is_fresh").select("blob_id"), how="left_anti"
        )
    else:
        new_unique_df = join_texts(
            status_df.where("is_fresh").select("blob_id"), how="left_semi"
        )
    deduped_df = join_texts(
        status_df.where("is_due AND NOT is_fresh").select("blob_id", "seen")
    ).dropDuplicates(["blob_id"])
    return (
        new_unique_df.withColumn("seen", array()).unionByName(deduped_df).drop("place")
    )


def _scan(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return their ledger entries. End offsets are a running sum of gap and match lengths."""
    matches_df = blobs_df.select(
        "blob_id",
        array_except(_rule_versions(rules), "seen").alias("rule_versions"),
        posexplode_outer(concat(*map(_find_rule_matches, rules))).alias(
            "number", "hit"
        ),
    )
    end_sql = "sum(hit.gap + hit.length) OVER (PARTITION BY blob_id, hit.rule_version ORDER BY number)"
    finding_sql = "struct(hit.rule_version, `end` - hit.length AS start, `end`)"
    return (
        with_sql(matches_df, {"end": end_sql})
        .groupBy("blob_id", "rule_versions")
        .agg(
            *alias_columns(
                findings=f"collect_list(IF(hit.is_valid, {finding_sql}, NULL))"
            )
        )
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in order, each with the preceding gap length. Empty if the rule was already applied."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = transform(
        segments,
        lambda segment: struct(
            lit(rule.version).alias("rule_version"),
            length(segment["gap"]).alias("gap"),
            length(segment["whole"]).alias("length"),
            (length(segment["value"]) >= rule.min_chars).alias("is_valid"),
        ),
    )
    return when(
        ~array_contains("seen", rule.version) & rlike("text", pattern), matches
    ).otherwise(array())


def _aggregate_findings(
    entries_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Collect findings from the current rules into a ``secrets`` array per blob, omitting blobs with none."""
    kinds = lit([rule.kind for rule in rules])
    secrets = transform(
        sort_array(collect_set(struct("start", "rule", "end"))),
        lambda finding: struct(
            element_at(kinds, finding["rule"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        entries_df.select("blob_id", inline("findings"))
        .withColumn(
            "rule",
            array_position(_rule_versions(rules), col("rule_version")).cast("int"),
        )
        .where("rule > 0")
        .groupBy("blob_id")
        .agg(secrets.alias("secrets"))
    )
