"""Incremental merges into stored panels and alerts. Each merge is a single commit, and rerunning it changes no values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, isnull, struct, xxhash64

from regimewatch.functions.columns import alias_columns
from regimewatch.operators.selections import latest_per_country
from regimewatch.operators.sheets import Sheets, align_series, validate_headers
from regimewatch.runtime import get_target_parallelism
from regimewatch.schema import INDICATORS
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.storage import materialize

OBSERVATION_KEY = ("country", "obs_date")
OBSERVATION_SCHEMA = "country string, obs_date date, " + ", ".join(
    f"{name} double" for name in INDICATORS
)


def deduplicate_by_date(panel: DataFrame) -> DataFrame:
    """Keep the last delivered row for each country and date in a raw panel, dropping rows with a null date."""
    grouped = panel.where("obs_date IS NOT NULL").groupBy(*OBSERVATION_KEY)
    return grouped.agg(
        *alias_columns(**{name: f"max_by({name}, row_id)" for name in INDICATORS})
    )


def panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the panel table keyed by country and date. ``is_new`` is true for inserted rows, false for updated ones."""
    return KeyedTable(
        spark, path, f"{OBSERVATION_SCHEMA}, is_new boolean", OBSERVATION_KEY
    )


def upsert_cells(table: KeyedTable, changes: DataFrame) -> int:
    """Upsert ``changes``, keeping the stored value wherever the new one is null. Return the commit number."""
    existing = table.read().selectExpr(
        *OBSERVATION_KEY, f"struct({', '.join(INDICATORS)}) AS old"
    )
    value_exprs = [f"coalesce({name}, old.{name}) AS {name}" for name in INDICATORS]
    merged = changes.join(existing, list(OBSERVATION_KEY), "left")
    return table.commit(
        merged.selectExpr(*OBSERVATION_KEY, *value_exprs, "old IS NULL AS is_new")
    )


def sheet_panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the panel table in which each country's rows come from a single sheet.

    Each country also has a marker row with a null date and the sheet's ``uploaded_at``. It is committed with the data
    rows and prevents a stale sheet from being reapplied, even if a newer sheet left the country with no data.
    """
    schema = f"sheet_id bigint, uploaded_at timestamp_ntz, {OBSERVATION_SCHEMA}"
    return KeyedTable(spark, path, schema, ["country"], has_large_keys=True)


def replace_countries(table: KeyedTable, delivery: Sheets) -> None:
    """Replace all rows of each country for which the delivery has a valid sheet newer than the stored one."""
    valid_sheets = validate_headers(delivery.headers).where("is_valid")
    incoming_sheets = valid_sheets.selectExpr(
        "sheet_name AS country", "sheet_name", "sheet_id", "uploaded_at", "headers"
    )
    stored_versions = (
        table.read()
        .where("obs_date IS NULL")
        .selectExpr("country", "struct(uploaded_at, sheet_id) AS held")
    )
    newer_sheets = materialize(
        latest_per_country(incoming_sheets, ["uploaded_at", "sheet_id"])
        .join(stored_versions, "country", "left")
        .where("held IS NULL OR struct(uploaded_at, sheet_id) > held")
    )
    rows = align_series(
        materialize(Sheets(newer_sheets, delivery.rows).entries()), delivery.key
    )
    table.commit(
        rows.unionByName(
            newer_sheets.select("country", "sheet_id", "uploaded_at"),
            allowMissingColumns=True,
        )
    )


def by_country(rows: DataFrame) -> DataFrame:
    """Repartition by country so that all tables with one row per country and date are co-partitioned."""
    return rows.repartition(get_target_parallelism(rows.sparkSession), "country")


def synchronize(
    table: KeyedTable,
    existing: DataFrame,
    desired: DataFrame,
    reported_cols: Sequence[str],
) -> DataFrame:
    """Apply only the inserts, updates and deletes needed to make ``existing``, a subset of the table, match ``desired``.

    Both must have one row per country and date. Returns the changed rows: the keys, the desired row as the struct
    ``new``, and the existing row's ``reported_cols`` as ``old``. Other columns are compared by a 64-bit hash to avoid
    shuffling them. ``desired`` is not shuffled at all if it derives from rows partitioned with ``by_country``.
    """
    keys = list(table.keys)
    value_cols = [name for name in existing.columns if name not in keys]
    # xxhash64 skips nulls, so include null flags in the hash.
    row_digest = struct(
        *reported_cols, xxhash64(*value_cols, *map(isnull, value_cols)).alias("_hash")
    )
    old = by_country(existing.select(*keys, row_digest.alias("old")))
    new = desired.select(*keys, struct(*value_cols).alias("new"))
    agg_exprs = [first(side, ignorenulls=True).alias(side) for side in ("old", "new")]
    combined = (
        new.unionByName(old, allowMissingColumns=True).groupBy(*keys).agg(*agg_exprs)
    )
    is_changed = isnull("new") | ~row_digest.eqNullSafe(col("old"))
    changes = materialize(
        combined.select("*", "new.*").where(is_changed).select(*combined.columns)
    )
    table.commit(changes.select(*keys, "new", "new.*"), delete_where="new IS NULL")
    return changes
