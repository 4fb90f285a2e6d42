"""End-to-end pipelines from a folder of workbooks to alerts."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from regimewatch.functions.columns import alias_columns
from regimewatch.functions.risk import risk_level
from regimewatch.operators.alerts import ALERT_COLUMNS, with_alerts
from regimewatch.operators.forest import ForestSettings
from regimewatch.operators.regimes import RegimeModel
from regimewatch.operators.repair import repair_missing_values
from regimewatch.operators.series import OrderedSeries, build_country_series
from regimewatch.operators.shocks import complete_shocks
from regimewatch.plans.ingest import ingest_folder, ingest_workbooks
from regimewatch.plans.panel import write_repaired_panel
from regimewatch.plans.reports import write_reports
from regimewatch.plans.training import train
from regimewatch.schema import (
    CURRENT_MODEL,
    FOCUS_COUNTRY,
    INDICATORS,
    PANEL_COLUMNS,
    SHOCKS,
)
from regimewatch.sources.models import load_model
from regimewatch.sources.storage import (
    is_complete,
    list_names,
    make_folder,
    materialize,
    resolve_output_folder,
    write_parquet,
)
from regimewatch.sources.workbooks import restore_workbook_uploads

log = logging.getLogger(__name__)


def early_warning_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = FOCUS_COUNTRY,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run ingestion, repair, training and reporting on the uploaded workbooks, and return the alerts."""
    out = resolve_output_folder(spark, "early_warning_run", out_dir)
    alerts = run_from_folder(
        spark, restore_workbook_uploads(spark, data_dir), out, country, forest
    )
    return alerts.select("country", "series_row", "obs_date", *SHOCKS, *ALERT_COLUMNS)


def run_from_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    country: str = FOCUS_COUNTRY,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run ingestion, repair, training and reporting on a folder of .xlsx files. A failed stage aborts the run."""
    merged = ingest_folder(spark, folder, out_dir)
    filled = write_repaired_panel(_build_ordered_series(merged), out_dir)
    alerts = train(build_country_series(filled, "row_id"), out_dir, forest)
    write_reports(alerts, "row_id", country, f"{out_dir}/reports")
    return alerts


def resume_early_warning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_name: str = CURRENT_MODEL,
    refresh: bool = False,
) -> DataFrame:
    """Checkpoint the uploaded workbooks after repair, resume to score them, and aggregate alerts by country and year."""
    out = resolve_output_folder(spark, "resume_early_warning", out_dir)
    ingest = partial(ingest_workbooks, spark, data_dir)
    model = load_model(spark, data_dir, model_name)
    if refresh or not is_complete(
        spark, f"{_resolve_run_folder(spark, out, refresh=False)}/alerts"
    ):
        _build_stages(spark, ingest, model, out, until="filled", refresh=refresh)
    alerts = _build_stages(spark, ingest, model, out, until="alerts", refresh=False)
    by_country_year = alerts.groupBy(
        "country", *alias_columns(obs_year="year(obs_date)")
    )
    agg_exprs = alias_columns(
        n_rows="count(*)", mean_prob="avg(crisis_prob)", n_alerts="sum(crisis_alert)"
    )
    return by_country_year.agg(
        *agg_exprs, risk_level("max(crisis_prob)").alias("worst_level")
    )


def resume_from_folder(
    spark: SparkSession,
    folder: str,
    model_dir: str,
    out_dir: str,
    model_name: str = CURRENT_MODEL,
    until: str = "alerts",
    refresh: bool = False,
) -> DataFrame:
    """Score a folder of .xlsx files with a saved model, building only the stages that are not yet complete.

    The stages are the tables ``merged``, ``filled`` and ``alerts``, and the one named by ``until`` is returned.
    A refresh creates the next ``run-NNNNN`` folder and leaves the previous run unchanged. An interrupted refresh
    therefore resumes in the new folder and cannot reuse stale downstream stages from the previous run.
    """
    ingest = partial(ingest_folder, spark, folder)
    model = load_model(spark, model_dir, model_name)
    return _build_stages(spark, ingest, model, out_dir, until, refresh)


def _build_stages(
    spark: SparkSession,
    ingest: Callable[[str], DataFrame],
    model: RegimeModel,
    out_dir: str,
    until: str,
    refresh: bool,
) -> DataFrame:
    run_dir = _resolve_run_folder(spark, out_dir, refresh)

    def score_panel(filled: DataFrame) -> DataFrame:
        return with_alerts(
            complete_shocks(build_country_series(filled, "row_id")).transform(
                model.score
            )
        ).to_frame()

    builders = {
        "merged": lambda: ingest(run_dir),
        "filled": lambda: repair_missing_values(
            _build_ordered_series(load_or_build("merged"))
        )
        .to_frame()
        .select("row_id", *PANEL_COLUMNS),
        "alerts": lambda: score_panel(load_or_build("filled")),
    }

    def load_or_build(stage: str) -> DataFrame:
        if is_complete(spark, f"{run_dir}/{stage}"):
            log.info("Reusing %s/%s", run_dir, stage)
            return spark.read.parquet(f"{run_dir}/{stage}")
        return write_parquet(builders[stage](), f"{run_dir}/{stage}")

    if until not in builders:
        raise ValueError(
            f"There is no stage {until!r}; the stages are {list(builders)}."
        )
    return load_or_build(until)


def _resolve_run_folder(spark: SparkSession, out_dir: str, refresh: bool) -> str:
    run_ids = [
        int(name.removeprefix("run-"))
        for name in list_names(spark, out_dir)
        if name.startswith("run-")
    ]
    run_id = max(run_ids, default=0) + 1 if refresh or not run_ids else max(run_ids)
    return make_folder(spark, f"{out_dir}/run-{run_id:05d}")


def _build_ordered_series(merged: DataFrame) -> OrderedSeries:
    """Build one ordered series per country across all workbooks, with each row's position as ``row_id``.

    Rows with the same date are ordered by workbook, then by indicator values with nulls last. Any remaining ties
    are exact duplicates, so an arbitrary ID is a safe final tie-breaker.
    """
    value_sort_keys = ", ".join(
        f"coalesce({name}, double('inf'))" for name in INDICATORS
    )
    tie_breaker = expr(
        f"struct(workbook_id, {value_sort_keys}, monotonically_increasing_id())"
    )
    keyed_df = materialize(merged.withColumn("_tie", tie_breaker))
    return build_country_series(keyed_df, "_tie").with_position("row_id")
