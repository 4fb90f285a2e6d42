"""Read the input tables of a data folder, each stored as ``NAME.parquet`` or ``NAME.csv`` (a file or a folder)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from regimewatch.functions.columns import alias_columns, nan_to_null, quoted
from regimewatch.functions.text import is_blank, parse_date_with_fallback
from regimewatch.operators.indicators import find_indicator_columns
from regimewatch.operators.series import OrderedSeries
from regimewatch.operators.shocks import SHOCK_COLUMNS
from regimewatch.operators.skew import lookup_join
from regimewatch.schema import INDICATORS, SHOCKS, TABLE_SCHEMAS
from regimewatch.sources.csv_tables import read_csv_header, read_csv
from regimewatch.sources.inbox import UNLIMITED_FILE_AGE_OPTIONS
from regimewatch.sources.storage import exists, materialize, write_rejects

log = logging.getLogger(__name__)

DEFAULT_BYTES_PER_BATCH = 64 * 2**30
# Columns that training writes with its scores in addition to those in the score archive's schema.
SCORE_DETAIL_COLUMNS = (
    *INDICATORS,
    *(name for name in SHOCK_COLUMNS if name not in SHOCKS),
)
_DELIVERY_ORDER_COLUMNS = ("row_id", "score_id")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, csv_name: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema. ``csv_name`` selects a CSV table in the folder to read instead."""
    if path := _find_csv_path(spark, data_dir, table_name, csv_name):
        # Invalid dates are expected in a raw panel, but indicate corruption in a table written by a job.
        return (
            read_csv_panel(spark, path)
            if table_name == "indicator_panel"
            else read_csv_table(spark, path, TABLE_SCHEMAS[table_name])
        )
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table, matching columns by header name and ignoring extra ones. A malformed value fails the job.

    The date column may be named ``date``, and indicator columns are matched by keyword. A panel or score table
    without an ID column gets sequential IDs, ordered by file path and then by line.
    """
    header = read_csv_header(spark, path)
    column_mapping = _match_columns(schema, header)
    source_types = {
        source: schema[column].dataType for column, source in column_mapping.items()
    }
    df = read_csv(
        spark,
        path,
        StructType(
            [StructField(name, source_types.get(name, StringType())) for name in header]
        ),
    )
    return _conform_to_schema(df, schema, column_mapping)


def read_csv_panel(
    spark: SparkSession,
    path: str,
    date_format: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the panel from CSV, setting unparseable dates to null. The number of affected rows is logged, and the rows
    are written to the ``unreadable_dates`` table if ``out_dir`` is given."""
    schema = TABLE_SCHEMAS["indicator_panel"]
    raw_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name == "obs_date" else f
            for f in schema
        ]
    )
    df = read_csv_table(spark, path, raw_schema).withColumnRenamed(
        "obs_date", "date_text"
    )
    df = df.withColumn("obs_date", parse_date_with_fallback("date_text", date_format))
    invalid_dates_df = df.where(isnull("obs_date") & ~is_blank("date_text")).drop(
        "obs_date"
    )
    if out_dir:
        write_rejects(invalid_dates_df, f"{out_dir}/unreadable_dates")
    elif n_rows := invalid_dates_df.count():
        log.warning("%d rows of %s have a date that cannot be read", n_rows, path)
    return df.select(*schema.names)


def read_panel(
    spark: SparkSession,
    data_dir: str,
    csv_name: str | None = None,
    by_keyword: bool = False,
    date_format: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the raw panel, replacing NaN with null. ``date_format`` and ``out_dir`` are passed to ``read_csv_panel``.

    ``by_keyword`` matches a Parquet panel's indicator columns by keyword, and fails if one is missing.
    """
    table_name = "indicator_panel"
    if path := _find_csv_path(spark, data_dir, table_name, csv_name):
        panel_df = read_csv_panel(spark, path, date_format, out_dir)
    elif by_keyword:
        raw_df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        panel_df = _conform_to_schema(
            raw_df,
            TABLE_SCHEMAS[table_name],
            _match_columns(TABLE_SCHEMAS[table_name], raw_df.columns),
        )
    else:
        panel_df = read_table(spark, data_dir, table_name)
    return nan_to_null(panel_df, INDICATORS)


def read_dated_scores(
    spark: SparkSession, data_dir: str, csv_name: str | None = None
) -> DataFrame:
    """Read the archived scores that have a non-null ``obs_date``."""
    return read_table(spark, data_dir, "score_history", csv_name).where(
        "obs_date IS NOT NULL"
    )


def read_detailed_scores(
    spark: SparkSession, data_dir: str, csv_name: str | None = None
) -> DataFrame:
    """Read the scores that have a non-null ``obs_date``, including any ``SCORE_DETAIL_COLUMNS`` in the table."""
    csv_path = _find_csv_path(spark, data_dir, "score_history", csv_name)
    parquet_path = f"{data_dir}/score_history.parquet"
    source_columns = (
        read_csv_header(spark, csv_path)
        if csv_path
        else spark.read.parquet(parquet_path).columns
    )
    detail_fields = [
        StructField(name, DoubleType())
        for name in SCORE_DETAIL_COLUMNS
        if name in source_columns
    ]
    schema = StructType([*TABLE_SCHEMAS["score_history"], *detail_fields])
    scores_df = (
        read_csv_table(spark, csv_path, schema)
        if csv_path
        else spark.read.schema(schema).parquet(parquet_path)
    )
    return scores_df.where("obs_date IS NOT NULL")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # Use a glob pattern so that the path can match a single file as well as a folder.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def _find_csv_path(
    spark: SparkSession, data_dir: str, table_name: str, csv_name: str | None
) -> str | None:
    if csv_name:
        return f"{data_dir}/{csv_name}"
    path = f"{data_dir}/{table_name}.csv"
    return (
        path
        if exists(spark, path) and not exists(spark, f"{data_dir}/{table_name}.parquet")
        else None
    )


def _match_columns(schema: StructType, source_columns: list[str]) -> dict[str, str]:
    """Map each column in ``schema`` to its source column."""
    column_mapping = (
        {"obs_date": "date"}
        if "obs_date" in schema.names and "date" in source_columns
        else {}
    )
    if set(INDICATORS) <= set(schema.names):
        column_mapping |= find_indicator_columns(source_columns)
    column_mapping |= {
        column: column for column in schema.names if column in source_columns
    }
    missing_columns = [
        c
        for c in schema.names
        if c not in column_mapping and c not in _DELIVERY_ORDER_COLUMNS
    ]
    if missing_columns:
        raise ValueError(
            f"The table lacks the columns {missing_columns}; it has {source_columns}."
        )
    return column_mapping


def _conform_to_schema(
    df: DataFrame, schema: StructType, column_mapping: dict[str, str]
) -> DataFrame:
    columns = [
        col(quoted(source)).cast(schema[name].dataType).alias(name)
        for name, source in column_mapping.items()
    ]
    id_column = next(
        (name for name in schema.names if name not in column_mapping), None
    )
    if id_column is None:
        return df.select(*columns).select(*schema.names)
    order_columns = alias_columns(
        _path="_metadata.file_path",
        _split="_metadata.file_block_start",
        _serial="monotonically_increasing_id()",
    )
    return _with_row_numbers(
        materialize(df.select(*columns, *order_columns)), id_column
    ).select(*schema.names)


def _with_row_numbers(lines_df: DataFrame, id_column: str) -> DataFrame:
    """Add 0-based row numbers to materialized lines, ordered by path, split and ``_serial`` (consecutive per split)."""
    split_key = ["_path", "_split"]
    splits_df = lines_df.groupBy(*split_key).agg(
        *alias_columns(n_lines="count(*)", last_serial="max(_serial)")
    )
    cumulative_df = (
        OrderedSeries.of(splits_df, [], split_key)
        .with_sums("n_lines", running="through")
        .to_frame()
    )
    offsets_df = materialize(
        cumulative_df.selectExpr(*split_key, "through - 1 - last_serial AS _shift")
    )
    return lookup_join(lines_df, offsets_df, split_key).withColumn(
        id_column, col("_serial") + col("_shift")
    )
