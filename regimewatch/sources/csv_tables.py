"""Readers and writers for CSV tables with a header, configured for lossless round trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from regimewatch.sources.storage import MARK_SUCCESS_OPTION, get_overwrite_writer

# Escape quotes by doubling them, and preserve leading and trailing whitespace because it is significant in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that no file uses, an empty field still reads as null while "" stays an empty string.
_UNUSED_NULL_MARKER = "\x01"


def write_csv(df: DataFrame, path: str, order: Sequence[Column | str] = ()) -> None:
    """Overwrite a folder of CSV files. If ``order`` is given, rows are sorted across the files in file name order."""
    get_overwrite_writer(df.orderBy(*order) if order else df).csv(path, **_CSV_OPTIONS)


def write_csv_parts(dfs: Sequence[DataFrame], path: str) -> None:
    """Overwrite a folder with several DataFrames, whose files sort by partition number.

    Only the last write creates the success marker.
    """
    for part_number, df in enumerate(dfs, start=1):
        writer = df.write.mode("overwrite" if part_number == 1 else "append")
        writer.option(MARK_SUCCESS_OPTION, part_number == len(dfs)).csv(
            path, **_CSV_OPTIONS
        )


def write_csv_views(
    df: DataFrame,
    columns_by_path: Mapping[str, Sequence[str]],
    order: Sequence[Column | str],
) -> None:
    """Sort once and write a subset of columns to each path. Unlike a stored table, a cache preserves the sort order."""
    sorted_df = df.orderBy(*order).persist()
    try:
        for path, columns in columns_by_path.items():
            write_csv(sorted_df.select(*columns), path)
    finally:
        sorted_df.unpersist()


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or value that does not match it.

    ``multi_line`` allows line breaks in quoted fields, at the cost of reading each file in a single task.
    """
    return spark.read.csv(
        path,
        schema=schema,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=multi_line,
        nullValue=_UNUSED_NULL_MARKER,
        dateFormat="yyyy-M-d[ HH:mm:ss]",
        **_CSV_OPTIONS,
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV table."""
    return spark.read.csv(path, **_CSV_OPTIONS).columns
