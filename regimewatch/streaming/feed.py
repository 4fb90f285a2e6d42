"""Incrementally update panels, monthly aggregates and outages from the live feed. Late data is never dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_add, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.operators.feed import feed_panel, rejected_readings, usable_readings
from regimewatch.operators.intervals import merge_intervals
from regimewatch.operators.merges import OBSERVATION_KEY, OBSERVATION_SCHEMA
from regimewatch.schema import TABLE_SCHEMAS
from regimewatch.sources.history import HistoryTable
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.storage import materialize, resolve_output_folder
from regimewatch.sources.tables import stream_table
from regimewatch.streaming.runner import start_query, await_queries

MARKET_INDICATORS = ("bond_yield_change", "cds_change")
MAX_GAP_DAYS = 62

_SERIES_KEY = ("country", "indicator_name")
_MONTH_KEY = (*_SERIES_KEY, "month_start")


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert readings and their revisions into ``live_panel`` and append invalid ones to ``rejected_readings``."""
    output_folder = resolve_output_folder(spark, "stream_panel_upsert", out_dir)
    feed_df = stream_table(spark, data_dir, "indicator_feed")
    await_queries(
        start_panel_upsert(feed_df, output_folder, interval),
        start_rejects(feed_df, output_folder, interval),
    )
    return live_panel_table(spark, output_folder).read()


def live_panel_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the panel table maintained by ``stream_panel_upsert``."""
    return KeyedTable(
        spark, f"{out_dir}/live_panel", OBSERVATION_SCHEMA, OBSERVATION_KEY
    )


def rejects_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of readings rejected by ``stream_panel_upsert``."""
    schema = f"{TABLE_SCHEMAS['indicator_feed'].toDDL()}, reason string"
    return KeyedTable(
        spark, f"{out_dir}/rejected_readings", schema, snapshot_every=None
    )


def start_panel_upsert(
    feed_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the upsert query. The state store holds each cell's latest release, so late older releases are ignored."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        live_panel_table(updates_df.sparkSession, out_dir).commit(
            updates_df, number=batch_id
        )

    return start_query(
        feed_panel(feed_df),
        upsert_batch,
        f"{out_dir}/checkpoints/live_panel",
        interval,
        "update",
    )


def start_rejects(
    feed_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that appends invalid readings to the rejects table, with their rejection reason."""

    def append_batch(rejects_df: DataFrame, batch_id: int) -> None:
        rejects_table(rejects_df.sparkSession, out_dir).commit(
            rejects_df, number=batch_id
        )

    return start_query(
        rejected_readings(feed_df),
        append_batch,
        f"{out_dir}/checkpoints/rejected_readings",
        interval,
    )


def stream_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly aggregates per series in the ``monthly`` table, counting each release once."""
    output_folder = resolve_output_folder(spark, "stream_monthly_rollup", out_dir)
    await_queries(
        start_monthly_rollup(
            stream_table(spark, data_dir, "indicator_feed"), output_folder, interval
        )
    )
    return monthly_table(spark, output_folder).read().drop("total", "closing")


def monthly_table(spark: SparkSession, out_dir: str) -> HistoryTable:
    """Return the table maintained by ``stream_monthly_rollup``. ``total`` and ``closing`` allow incremental merges."""
    schema = (
        "country string, indicator_name string, month_start date, n_releases bigint, "
        "mean_reading double, min_reading double, max_reading double, closing_reading double, total double, "
        "closing struct<obs_date: date, received_at: timestamp_ntz, release_id: bigint, reading: double>"
    )
    return HistoryTable(
        spark,
        f"{out_dir}/monthly",
        schema,
        _MONTH_KEY,
        series=_SERIES_KEY,
        date="month_start",
    )


def start_monthly_rollup(
    feed_df: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the query that deduplicates each micro-batch and merges its new releases into the monthly aggregates.

    Processed releases are tracked in a table. Streaming ``dropDuplicates`` would keep them all in state indefinitely,
    and would shuffle every duplicate of a release to the same task.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        rollup_table = monthly_table(spark, out_dir)
        seen_table = HistoryTable(
            spark,
            f"{out_dir}/seen_releases",
            TABLE_SCHEMAS["indicator_feed"].toDDL(),
            series=_SERIES_KEY,
        )
        seen_df = seen_table.months_of(batch_df, before=batch_id)
        seen_table.commit(
            batch_df.distinct().join(seen_df, "release_id", "left_anti"),
            number=batch_id,
        )

        new_df = _to_monthly_aggregates(seen_table.read_commit(batch_id))
        existing_df = rollup_table.months_of(new_df, before=batch_id)
        rollup_table.commit(
            _merge_monthly_aggregates(
                new_df.union(existing_df.select(*new_df.columns))
            ),
            number=batch_id,
        )

    return start_query(
        usable_readings(feed_df, None),
        process_batch,
        f"{out_dir}/checkpoints/monthly",
        interval,
    )


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the ``outages`` table of gaps over two months long in market series, which gap filling would hide."""
    output_folder = resolve_output_folder(spark, "stream_feed_outages", out_dir)
    await_queries(
        start_feed_outages(
            stream_table(spark, data_dir, "indicator_feed"), output_folder, interval
        )
    )
    return outages_table(spark, output_folder).read()


def outages_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by ``stream_feed_outages``. ``silent_until`` is null for an ongoing outage."""
    schema = (
        "country string, indicator_name string, silent_from date, silent_until date"
    )
    return KeyedTable(spark, f"{out_dir}/outages", schema, _SERIES_KEY)


def start_feed_outages(
    feed_df: DataFrame,
    out_dir: str,
    interval: str | None = None,
    max_gap_days: int = MAX_GAP_DAYS,
) -> StreamingQuery:
    """Start the query that stores each series' continuous reporting intervals and records the gaps as outages.

    Each micro-batch merges its dates into the intervals of the series it contains. Other series are re-evaluated only
    when the feed's high watermark (its latest date) advances, and only if that pushes their gap past ``max_gap_days``.
    """
    interval_schema = (
        "country string, indicator_name string, first_date date, last_date date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        intervals_table = KeyedTable(
            spark, f"{out_dir}/stretches", interval_schema, _SERIES_KEY
        )
        dates_df = materialize(
            batch_df.selectExpr(
                *_SERIES_KEY, "obs_date AS first_date", "obs_date AS last_date"
            ).distinct()
        )
        existing_df = intervals_table.read(
            before=batch_id, matching=dates_df.select(*_SERIES_KEY)
        )
        intervals_table.commit(
            merge_intervals(dates_df.union(existing_df), _SERIES_KEY, max_gap_days),
            number=batch_id,
        )

        affected_df = intervals_table.read_commit(batch_id)
        previous_watermark, watermark = _advance_high_watermark(
            dates_df, f"{out_dir}/newest_date", batch_id
        )
        if previous_watermark and previous_watermark < watermark:
            deadline = date_add("last_date", max_gap_days)
            overdue_df = intervals_table.read(before=batch_id).where(
                (deadline >= previous_watermark) & (deadline < watermark)
            )
            affected_df = intervals_table.read(
                before=batch_id + 1,
                matching=dates_df.union(overdue_df).select(*_SERIES_KEY),
            )
        gaps_df = _find_gaps(affected_df, watermark)
        outages_table(spark, out_dir).commit(
            gaps_df, batch_id, delete_where=f"silent_days <= {max_gap_days}"
        )

    return start_query(
        usable_readings(feed_df, MARKET_INDICATORS),
        process_batch,
        f"{out_dir}/checkpoints/outages",
        interval,
    )


def _to_monthly_aggregates(releases_df: DataFrame) -> DataFrame:
    """Convert each release into a partial monthly aggregate covering only that release."""
    return releases_df.selectExpr(
        *_SERIES_KEY,
        "trunc(obs_date, 'month') AS month_start",
        "1L AS n_releases",
        *(f"reading AS {name}" for name in ("total", "min_reading", "max_reading")),
        "struct(obs_date, received_at, release_id, reading) AS closing",
    )


def _merge_monthly_aggregates(partials_df: DataFrame) -> DataFrame:
    agg_funcs = {
        "n_releases": "sum",
        "total": "sum",
        "min_reading": "min",
        "max_reading": "max",
        "closing": "max",
    }
    monthly_df = partials_df.groupBy(*_MONTH_KEY).agg(
        *alias_columns(**{name: f"{func}({name})" for name, func in agg_funcs.items()})
    )
    return with_sql(
        monthly_df,
        {"mean_reading": "total / n_releases", "closing_reading": "closing.reading"},
    )


def _advance_high_watermark(
    dates_df: DataFrame, path: str, batch_id: int
) -> tuple[date | None, date | None]:
    """Update the feed's high watermark (its latest date) and return its values before and after this batch."""
    table = KeyedTable(dates_df.sparkSession, path, "earlier date, last_date date")
    previous_df = table.read_commit(batch_id - 1) if batch_id else table.read(before=0)
    combined_df = dates_df.selectExpr("date(NULL) AS earlier", "last_date").union(
        previous_df.select("last_date", "last_date")
    )
    table.commit(
        combined_df.agg(
            *alias_columns(earlier="max(earlier)", last_date="max(last_date)")
        ),
        number=batch_id,
    )
    return table.read_commit(batch_id).first()


def _find_gaps(intervals_df: DataFrame, watermark: date | None) -> DataFrame:
    """Return the gap after each interval. A series' final gap is open-ended and is measured up to ``watermark``."""
    next_start_expr = f"lead(first_date) OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY first_date)"
    gaps_df = intervals_df.selectExpr(
        *_SERIES_KEY, "last_date AS silent_from", f"{next_start_expr} AS silent_until"
    )
    return gaps_df.withColumn(
        "silent_days", datediff(coalesce("silent_until", lit(watermark)), "silent_from")
    )
