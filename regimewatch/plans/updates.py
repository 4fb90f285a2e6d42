"""Jobs that incrementally update stored panels and alerts, or rebuild the panel as of an earlier time."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from regimewatch.operators import merges
from regimewatch.operators.feed import feed_panel, panel_known_at
from regimewatch.operators.regimes import RegimeModel
from regimewatch.operators.series import OrderedSeries
from regimewatch.operators.shocks import SHOCK_COLUMNS
from regimewatch.plans.ingest import read_sheets
from regimewatch.plans.scoring import score_panel
from regimewatch.schema import CURRENT_MODEL, INDICATORS, PANEL_COLUMNS
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.models import load_model
from regimewatch.sources.storage import resolve_output_folder, write_rejects
from regimewatch.sources.tables import read_panel, read_table

DEFAULT_AS_OF = datetime(2024, 1, 1)
DEFAULT_SECOND_DELIVERY = datetime(2025, 4, 1)


def panel_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the panel as it was known just before ``cutoff``, excluding later readings and revisions."""
    return panel_known_at(read_table(spark, data_dir, "indicator_feed"), cutoff)


def replace_reuploaded_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = DEFAULT_SECOND_DELIVERY,
) -> DataFrame:
    """Load the sheets uploaded before ``cutoff``, then overwrite all rows of each country that has a later upload.

    Maintains the ``sheet_panel`` table and writes ``skipped_sheets``.
    """
    output_dir = resolve_output_folder(spark, "replace_reuploaded_sheets", out_dir)
    table = merges.sheet_panel_table(spark, f"{output_dir}/sheet_panel")
    sheets = read_sheets(spark, data_dir)
    is_before_cutoff = expr(f"uploaded_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        merges.replace_countries(
            table, replace(sheets, headers=sheets.headers.where(batch_filter))
        )
    write_rejects(sheets.skipped(), f"{output_dir}/skipped_sheets")
    return table.read().where("obs_date IS NOT NULL").select("sheet_id", *PANEL_COLUMNS)


def upsert_feed_into_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised readings into ``current_panel`` and return each row with its ``merge_action``."""
    table = _load_or_init_panel(
        spark, data_dir, resolve_output_folder(spark, "upsert_feed_into_panel", out_dir)
    )
    commit_id = merges.upsert_cells(
        table, feed_panel(read_table(spark, data_dir, "indicator_feed"))
    )
    action_expr = f"CASE WHEN commit < {commit_id} THEN 'kept' WHEN is_new THEN 'inserted' ELSE 'updated' END"
    return table.read_with_commit().selectExpr(
        *merges.OBSERVATION_KEY, *INDICATORS, f"{action_expr} AS merge_action"
    )


def rescore_after_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Update ``current_panel`` and ``current_alerts`` from the feed and return the rows whose risk band changed.

    Through interpolation, a reading can affect any date of its own country, but never another country.
    Only the countries in the feed are therefore rescored, and only changed rows are written.
    """
    output_dir = resolve_output_folder(spark, "rescore_after_feed", out_dir)
    model = load_model(spark, data_dir, model_name)
    panel = _load_or_init_panel(spark, data_dir, output_dir)
    alerts = alerts_table(spark, f"{output_dir}/current_alerts")
    if not alerts.exists():
        alerts.commit(_score(panel.read(), model))

    commit_id = merges.upsert_cells(
        panel, feed_panel(read_table(spark, data_dir, "indicator_feed"))
    )
    country_filter = panel.touched_by(commit_id, "country")
    rescored_df = _score(panel.read_dealt(country_filter, merges.by_country), model)
    diff_df = merges.synchronize(
        alerts,
        alerts.read_part(country_filter),
        rescored_df,
        ["crisis_prob", "risk_level"],
    )
    return diff_df.where("old.risk_level IS DISTINCT FROM new.risk_level").selectExpr(
        *merges.OBSERVATION_KEY,
        "old.crisis_prob AS old_prob",
        "new.crisis_prob AS new_prob",
        "old.risk_level AS old_level",
        "new.risk_level AS new_level",
    )


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alerts table for a panel with one row per country and date."""
    metric_ddl = ", ".join(
        f"{name} double"
        for name in (*SHOCK_COLUMNS, "crisis_prob", "crisis_prob_smooth")
    )
    label_ddl = "regime int, regime_next int, crisis_alert int, risk_level string"
    return KeyedTable(
        spark,
        path,
        f"{merges.OBSERVATION_SCHEMA}, {metric_ddl}, {label_ddl}",
        merges.OBSERVATION_KEY,
    )


def _load_or_init_panel(
    spark: SparkSession, data_dir: str, output_dir: str
) -> KeyedTable:
    """Return the ``current_panel`` table, initializing it from the raw panel if it does not exist."""
    table = merges.panel_table(spark, f"{output_dir}/current_panel")
    if not table.exists():
        table.commit(
            merges.deduplicate_by_date(read_panel(spark, data_dir)).withColumn(
                "is_new", lit(True)
            )
        )
    return table


def _score(panel_df: DataFrame, model: RegimeModel) -> DataFrame:
    # With one row per date, the length of each series is bounded by its date range.
    return score_panel(
        OrderedSeries(panel_df.select(*PANEL_COLUMNS), ["country"], ["obs_date"]), model
    )
