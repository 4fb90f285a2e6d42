"""Dashboard tables updated from the score stream. Late scores are always accepted, so there is no watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regimewatch.functions.columns import alias_columns
from regimewatch.functions.risk import risk_level, severity
from regimewatch.operators.selections import latest_per_country
from regimewatch.operators.series import build_country_series
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.history import HistoryTable
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.storage import materialize, resolve_output_folder
from regimewatch.sources.tables import stream_table
from regimewatch.streaming.runner import start_query, await_queries

_SCORE_SCHEMA = "score_id bigint, country string, obs_date date, crisis_prob double"


def stream_yearly_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each country's yearly mean probability, worst band and closing band in the ``yearly_risk`` table."""
    output_dir = resolve_output_folder(spark, "stream_yearly_risk", out_dir)
    await_queries(
        start_yearly_risk(
            stream_table(spark, data_dir, "score_history"), output_dir, interval
        )
    )
    return yearly_risk_table(spark, output_dir).read()


def yearly_risk_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of ``stream_yearly_risk``."""
    schema = "country string, obs_year int, n_rows bigint, mean_prob double, worst_level string, closing_level string"
    return KeyedTable(spark, f"{out_dir}/yearly_risk", schema, ["country", "obs_year"])


def start_yearly_risk(
    scores_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming aggregation that keeps constant-size state per country and year and upserts changed rows."""
    grouped = scores_df.where("obs_date IS NOT NULL").groupBy(
        "country", *alias_columns(obs_year="year(obs_date)")
    )
    yearly_df = grouped.agg(
        *alias_columns(n_rows="count(*)", mean_prob="avg(crisis_prob)"),
        risk_level("max(crisis_prob)").alias("worst_level"),
        risk_level("max_by(crisis_prob, struct(obs_date, score_id))").alias(
            "closing_level"
        ),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        yearly_risk_table(batch_df.sparkSession, out_dir).commit(
            batch_df, number=batch_id
        )

    return start_query(
        yearly_df,
        upsert_batch,
        f"{out_dir}/checkpoints/yearly_risk",
        interval,
        "update",
    )


def stream_band_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Record every change in a country's risk band in the ``band_changes`` table."""
    output_dir = resolve_output_folder(spark, "stream_band_changes", out_dir)
    await_queries(
        start_band_changes(
            stream_table(spark, data_dir, "score_history"), output_dir, interval
        )
    )
    return band_changes_table(spark, output_dir).read()


def band_changes_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the output table of ``stream_band_changes``."""
    schema = (
        f"{_SCORE_SCHEMA}, from_level string, to_level string, is_escalation boolean"
    )
    return KeyedTable(spark, f"{out_dir}/band_changes", schema, ["score_id"])


def start_band_changes(
    scores_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the band change query. Late scores can have any date, so history is kept in a table, not per-key state."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = HistoryTable(
            batch_df.sparkSession, f"{out_dir}/seen_scores", _SCORE_SCHEMA
        )
        history.commit(batch_df, number=batch_id)
        new_df = history.read_commit(batch_id)
        transitions_df = _compute_band_transitions(
            new_df, history.leading_up_to(new_df, lead_in=1, number=batch_id)
        )
        # Only previously processed scores can have a stale band change to delete.
        updates_df = transitions_df.where("from_level <> to_level OR NOT is_new")
        band_changes_table(batch_df.sparkSession, out_dir).commit(
            updates_df, batch_id, delete_where="from_level = to_level"
        )

    return start_query(
        scores_df.where("obs_date IS NOT NULL"),
        process_batch,
        f"{out_dir}/checkpoints/band_changes",
        interval,
    )


def _compute_band_transitions(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the previous and current band of each new score and of each score that directly follows a new one.

    Each country's history is limited to the scores from its earliest new date onward, plus the last score before it.
    """
    start_dates_df = new_df.groupBy("country").agg(
        *alias_columns(since="min(obs_date)")
    )
    matched_df = lookup_join(history_df, start_dates_df, ["country"])
    lookback_df = latest_per_country(
        matched_df.where("obs_date < since"), ["obs_date", "score_id"]
    )
    context_df = (
        matched_df.where("obs_date >= since")
        .unionByName(lookback_df)
        .selectExpr(*new_df.columns, "false AS is_new")
    )
    scores_df = (
        new_df.selectExpr("*", "true AS is_new")
        .unionByName(context_df)
        .withColumn("to_level", risk_level())
    )

    series = build_country_series(materialize(scores_df), "score_id")
    lag_exprs = {
        "from_level": f"lag(to_level) {series.over()}",
        "follows_new": f"lag(is_new) {series.over()}",
    }
    transitions_df = (
        series.with_windows(lag_exprs, before=1)
        .to_frame()
        .where("is_new OR follows_new")
    )
    return transitions_df.withColumn(
        "is_escalation", severity("to_level") > severity("from_level")
    )
