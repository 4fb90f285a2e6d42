"""Jobs that repair, reshape and export the panel."""

import logging

from pyspark.sql import DataFrame, SparkSession

from regimewatch.functions.columns import with_sql
from regimewatch.operators.indicators import drop_empty_rows, panel_sort_keys
from regimewatch.operators.profiling import missing_values
from regimewatch.operators.repair import (
    forward_fill,
    fill_median,
    interpolate,
    resample_monthly,
    repair_missing_values,
)
from regimewatch.operators.series import OrderedSeries, build_country_series
from regimewatch.operators.spreads import compute_benchmark_spreads
from regimewatch.runtime import run_concurrently
from regimewatch.schema import FOCUS_COUNTRY, INDICATORS, PANEL_COLUMNS
from regimewatch.sources.csv_tables import read_csv, write_csv
from regimewatch.sources.storage import (
    materialize,
    resolve_output_folder,
    write_parquet,
)
from regimewatch.sources.tables import read_panel

log = logging.getLogger(__name__)


def repair_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_name: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Interpolate each country's missing values by row position. Writes the CSV table ``filled_panel``.

    If ``csv_name`` is set, the panel is read from that CSV table in ``data_dir``, e.g. an ingestion job's ``panel``.
    ``date_format`` sets its date pattern, e.g. ``M/d/yyyy``; unparseable dates are written to ``unreadable_dates``.
    """
    out = resolve_output_folder(spark, "repair_panel", out_dir)
    panel = read_panel(spark, data_dir, csv_name, date_format=date_format, out_dir=out)
    return write_repaired_panel(build_country_series(panel, "row_id"), out)


def write_repaired_panel(series: OrderedSeries, out_dir: str) -> DataFrame:
    """Fill missing values. Writes the CSV table ``filled_panel``, and its row and null counts as ``remaining_gaps``."""
    filled = materialize(
        repair_missing_values(series).to_frame().select("row_id", *PANEL_COLUMNS)
    )
    _, missing_counts = run_concurrently(
        filled.sparkSession,
        lambda: write_csv(
            filled,
            f"{out_dir}/filled_panel",
            panel_sort_keys("row_id", newest_first=True),
        ),
        lambda: write_parquet(
            missing_values(filled, INDICATORS), f"{out_dir}/remaining_gaps"
        ).collect(),
    )
    for row in missing_counts:
        log.info(
            "%s is still missing in %d of %d rows",
            row.column_name,
            row.n_missing,
            row.n_rows,
        )
    return filled


def fill_country_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the per-country median, as an alternative to interpolation."""
    return fill_median(read_panel(spark, data_dir))


def interpolate_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing values by elapsed days, for irregularly spaced series."""
    series = build_country_series(read_panel(spark, data_dir), "row_id")
    return (
        interpolate(series, axis="unix_date(obs_date)")
        .to_frame()
        .select("row_id", *PANEL_COLUMNS)
    )


def carry_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values, which avoids look-ahead bias."""
    series = build_country_series(read_panel(spark, data_dir), "row_id")
    return (
        forward_fill(series).to_frame().select("row_id", *PANEL_COLUMNS, "stalest_days")
    )


def build_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily, weekly, monthly and quarterly series to a contiguous monthly calendar per country."""
    monthly_series = resample_monthly(read_panel(spark, data_dir))
    return interpolate(
        monthly_series, axis="(year(month_start) * 12 + month(month_start))"
    ).to_frame()


def benchmark_spreads(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Compute each other country's bond yield change relative to the benchmark ``country``, using an as-of join."""
    spreads = compute_benchmark_spreads(read_panel(spark, data_dir), country)
    return spreads.select(
        "row_id",
        "country",
        "obs_date",
        "benchmark_date",
        "benchmark_change",
        "spread_change",
    )


def export_sorted_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the CSV table ``sorted_panel``, sorted by country and descending date, then read it back and return it."""
    path = (
        f"{resolve_output_folder(spark, 'export_sorted_panel', out_dir)}/sorted_panel"
    )
    date_desc_key = f"coalesce(-unix_date(obs_date), {2**31 - 1})"
    panel = with_sql(
        drop_empty_rows(read_panel(spark, data_dir)), {"age": date_desc_key}
    )
    ranked_df = OrderedSeries.of(
        panel, ["country"], ["age", "row_id"]
    ).numbered_overall("line_rank")
    export_df = ranked_df.select("row_id", "line_rank", *PANEL_COLUMNS)
    write_csv(export_df, path, order=["line_rank"])
    return read_csv(spark, path, export_df.schema, multi_line=True)
