"""Streaming shock and risk tables built from the live feed and corrected for revisions and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.operators.alerts import with_risk_level
from regimewatch.operators.feed import usable_readings, winning_releases
from regimewatch.operators.regimes import RegimeModel
from regimewatch.operators.series import OrderedSeries
from regimewatch.operators.shocks import MIN_DEVIATION, SHOCK_WINDOW, with_shocks
from regimewatch.schema import CURRENT_MODEL, INDICATORS, SHOCKS
from regimewatch.sources.history import HistoryTable
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.models import load_model
from regimewatch.sources.storage import materialize, resolve_output_folder
from regimewatch.sources.tables import stream_table
from regimewatch.streaming.runner import start_query, await_queries

SHOCK_ALERT_THRESHOLD = 2.5

_SERIES_KEY = ["country", "indicator_name"]
_READING_KEY = [*_SERIES_KEY, "obs_date"]
_READING_SCHEMA = "country string, indicator_name string, obs_date date, release_id bigint, reading double"
_LATEST_RELEASE_SCHEMA = f"{_READING_SCHEMA}, received_at timestamp_ntz"


def stream_live_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    model_name: str = CURRENT_MODEL,
) -> DataFrame:
    """Maintain each country's latest crisis probability, regime and risk level in ``risk``, using a frozen model."""
    output_dir = resolve_output_folder(spark, "stream_live_risk", out_dir)
    model = load_model(spark, data_dir, model_name)
    await_queries(
        start_live_risk(
            stream_table(spark, data_dir, "indicator_feed"), model, output_dir, interval
        )
    )
    return risk_table(spark, output_dir).read()


def risk_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of ``stream_live_risk``."""
    shock_fields = ", ".join(f"{name} double" for name in SHOCKS)
    schema = f"country string, obs_date date, {shock_fields}, crisis_prob double, regime int, risk_level string"
    return KeyedTable(spark, f"{out_dir}/risk", schema, ["country"])


def start_live_risk(
    feed_df: DataFrame, model: RegimeModel, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the risk query. State is the latest 12 readings per series, since older dates cannot affect the result."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = KeyedTable(
            batch_df.sparkSession,
            f"{out_dir}/recent_readings",
            _LATEST_RELEASE_SCHEMA,
            ["country"],
        )
        existing_df = state.read(before=batch_id, matching=batch_df.select("country"))
        state.commit(
            _newest(winning_releases(batch_df.unionByName(existing_df)), SHOCK_WINDOW),
            number=batch_id,
        )

        scored_df = with_risk_level(
            model.score(_get_latest_shocks(state.read_commit(batch_id)))
        )
        risk_table(batch_df.sparkSession, out_dir).commit(
            scored_df, batch_id, delete_where="crisis_prob IS NULL"
        )

    return start_query(
        usable_readings(feed_df), process_batch, f"{out_dir}/checkpoints/risk", interval
    )


def stream_shock_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the ``shock_alerts`` table of unusually large moves in any series of the feed."""
    output_dir = resolve_output_folder(spark, "stream_shock_alerts", out_dir)
    await_queries(
        start_shock_alerts(
            stream_table(spark, data_dir, "indicator_feed"), output_dir, interval
        )
    )
    return shock_alerts_table(spark, output_dir).read()


def shock_alerts_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of ``stream_shock_alerts``."""
    return KeyedTable(
        spark,
        f"{out_dir}/shock_alerts",
        f"{_READING_SCHEMA}, shock double",
        _READING_KEY,
    )


def start_shock_alerts(
    feed_df: DataFrame,
    out_dir: str,
    interval: str | None = None,
    threshold: float = SHOCK_ALERT_THRESHOLD,
) -> StreamingQuery:
    """Start a query that recomputes each series from its earliest updated date and upserts or deletes its alerts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/winning_readings"
        releases = HistoryTable(
            batch_df.sparkSession,
            path,
            _LATEST_RELEASE_SCHEMA,
            _READING_KEY,
            series=_SERIES_KEY,
        )
        batch_df = materialize(winning_releases(batch_df))
        existing_df = releases.months_of(batch_df, before=batch_id).join(
            batch_df, _READING_KEY, "left_semi"
        )
        releases.commit(
            winning_releases(batch_df.unionByName(existing_df)), number=batch_id
        )

        revised_keys_df = existing_df.selectExpr(*_READING_KEY, "true AS was_judged")
        updated_df = releases.read_commit(batch_id).join(
            revised_keys_df, _READING_KEY, "left"
        )
        history_df = releases.leading_up_to(
            batch_df, lead_in=SHOCK_WINDOW - 1, number=batch_id
        )
        shocks_df = _recompute_affected_shocks(
            updated_df, history_df.selectExpr("*", "true AS was_judged")
        )
        evaluated_df = with_sql(
            shocks_df, {"is_flagged": f"(round(abs(shock), 9) >= {threshold}) IS TRUE"}
        )
        alerts_table = shock_alerts_table(batch_df.sparkSession, out_dir)
        alerts_table.commit(
            evaluated_df.where("is_flagged OR was_judged"),
            batch_id,
            delete_where="NOT is_flagged",
        )

    return start_query(
        usable_readings(feed_df, None),
        process_batch,
        f"{out_dir}/checkpoints/shock_alerts",
        interval,
    )


def _newest(readings_df: DataFrame, limit: int) -> DataFrame:
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY obs_date DESC)"
    return (
        with_sql(readings_df, {"place": row_number_sql})
        .where(f"place <= {limit}")
        .drop("place")
    )


def _get_latest_shocks(recent_df: DataFrame) -> DataFrame:
    """Return each country's latest date and the latest shock of each indicator, or null if it is undefined."""
    is_valid_sql = (
        f"count(*) = {SHOCK_WINDOW} AND stddev_samp(reading) >= {MIN_DEVIATION}"
    )
    shock_sql = f"if({is_valid_sql}, (max_by(reading, obs_date) - avg(reading)) / stddev_samp(reading), NULL)"
    shocks_df = recent_df.groupBy(*_SERIES_KEY).agg(
        *alias_columns(newest="max(obs_date)", shock=shock_sql)
    )
    pivot_exprs = {
        col: f"max(if(indicator_name = '{name}', shock, NULL))"
        for col, name in zip(SHOCKS, INDICATORS)
    }
    return shocks_df.groupBy("country").agg(
        *alias_columns(obs_date="max(newest)", **pivot_exprs)
    )


def _recompute_affected_shocks(
    updated_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Recompute each series' shocks from its earliest updated date onward, with a lookback of only 11 readings."""
    start_dates_df = updated_df.groupBy(*_SERIES_KEY).agg(
        *alias_columns(since="min(obs_date)")
    )
    history_df = history_df.join(start_dates_df, _SERIES_KEY)
    lookback_df = _newest(history_df.where("obs_date < since"), SHOCK_WINDOW - 1)
    unchanged_df = history_df.where("obs_date >= since").join(
        updated_df, _READING_KEY, "left_anti"
    )
    readings_df = updated_df.unionByName(
        unchanged_df.unionByName(lookback_df), allowMissingColumns=True
    )
    # Releases are deduplicated to one per date, so the date range bounds the length of a series.
    series = with_shocks(
        OrderedSeries(readings_df, _SERIES_KEY, ["obs_date"]), {"reading": "reading"}
    )
    return (
        series.to_frame()
        .where("since IS NULL OR obs_date >= since")
        .withColumnRenamed("reading_dev", "shock")
    )
