"""Read a folder of CSV panels in which every file has its own header.

Spark's CSV source applies one header to all files, so the files are read as text. Large files are split
across tasks as usual, and each split is joined with its file's column layout and its line number offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform, try_element_at

from regimewatch.functions.columns import alias_columns, with_sql
from regimewatch.functions.text import (
    split_csv_line,
    normalize_headers,
    parse_date,
    parse_number,
    unquote,
)
from regimewatch.schema import INDICATOR_BY_ROLE, KEYWORDS_BY_ROLE, ROLES
from regimewatch.sources.inbox import (
    get_folder_read_options,
    list_skipped_files,
    read_skipped_files,
    with_file_id,
)
from regimewatch.sources.storage import materialize

_REQUIRED_COLUMNS = ("date", "country", *ROLES)
_POSITION_COLUMNS = [f"{name}_at" for name in _REQUIRED_COLUMNS]


def with_layout(files_df: DataFrame, header: str) -> DataFrame:
    """Parse ``header``, a SQL expression for a file's first line, and add ``names``, ``missing_columns`` and the
    1-based positions ``date_at``, ``country_at``, ``bond_at``, ``cds_at`` and ``deficit_at`` (null if missing).
    """
    header_expr = rf"regexp_replace(coalesce({header}, ''), r'^\uFEFF|\r\z', '')"
    files_df = files_df.withColumn(
        "names", transform(split_csv_line(header_expr), unquote)
    )
    files_df = files_df.withColumn("lowered", normalize_headers("names"))
    position_exprs = {
        f"{name}_at": f"array_position(names, '{name}')" for name in ("date", "country")
    }
    for role, keywords in KEYWORDS_BY_ROLE.items():
        match_condition = " OR ".join(
            f"contains(name, '{keyword}')" for keyword in keywords
        )
        position_exprs[f"{role}_at"] = (
            f"array_position(transform(lowered, name -> {match_condition}), true)"
        )
    files_df = with_sql(
        files_df,
        {name: f"nullif(int({expr}), 0)" for name, expr in position_exprs.items()},
    )
    missing_exprs = ", ".join(
        f"if({name}_at IS NULL, '{name}', NULL)" for name in _REQUIRED_COLUMNS
    )
    return with_sql(
        files_df, {"missing_columns": f"concat_ws(',', {missing_exprs})"}
    ).drop("lowered")


@dataclass(frozen=True)
class PanelFiles:
    """The parsed rows and rejected input from a folder of CSV panels."""

    panel: DataFrame
    """Typed rows keyed by ``file_id`` and ``line_no``, with the raw ``date_text``. Unparseable values are null."""
    skipped_files: DataFrame
    """Files that lack a required column, with their ``missing_columns``."""
    overlong_lines: DataFrame
    """Lines with more fields than their header, whose values cannot be reliably mapped to columns."""

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> PanelFiles:
        lines_df = _read_lines(spark, folder)
        splits_df = materialize(with_layout(_describe_splits(lines_df), "header"))
        files_df = splits_df.where("split_start = 0")

        valid_df = splits_df.where("missing_columns = ''")
        layouts_df = valid_df.selectExpr(
            "file_id",
            "split_start",
            "shift",
            "size(names) AS n_columns",
            *_POSITION_COLUMNS,
        )
        records_df = (
            with_sql(
                lines_df.join(layouts_df, ["file_id", "split_start"]),
                {"line_no": "int(serial + shift)"},
            )
            .where("line_no > 1 AND line <> ''")
            .withColumn("fields", split_csv_line("line"))
        )
        return cls(
            panel=_parse_records(records_df.where("size(fields) <= n_columns")),
            skipped_files=files_df.where("missing_columns <> ''").select(
                "file_id", "path", "missing_columns"
            ),
            overlong_lines=records_df.where("size(fields) > n_columns").select(
                "file_id", "line_no", "line"
            ),
        )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines, adding a ``serial`` that is consecutive within each file split."""
    text_df = spark.read.options(**get_folder_read_options("csv"), lineSep="\n").text(
        folder
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    skipped_lines_df = read_skipped_files(
        list_skipped_files(spark, folder, "csv"), folder
    ).selectExpr(
        "path",
        "0L AS split_start",
        r"posexplode(split(string(content), '\n')) AS (serial, line)",
    )
    lines_df = with_sql(
        lines_df.unionByName(skipped_lines_df),
        {"line": r"trim(TRAILING '\r' FROM line)"},
    )
    return materialize(with_file_id(lines_df, "file_id", folder))


def _describe_splits(lines_df: DataFrame) -> DataFrame:
    """Return one row per split with its file's ``header`` and ``shift``, the offset from serial to line number."""
    agg_exprs = alias_columns(
        n_lines="count(*)",
        first_serial="min(serial)",
        first_line="min_by(line, serial)",
    )
    splits_df = lines_df.groupBy("file_id", "path", "split_start").agg(*agg_exprs)
    file_window = "OVER (PARTITION BY file_id ORDER BY split_start)"
    offset_expr = f"sum(n_lines) {file_window} - n_lines - first_serial + 1"
    return with_sql(
        splits_df, {"header": f"first(first_line) {file_window}", "shift": offset_expr}
    )


def _parse_records(records_df: DataFrame) -> DataFrame:
    text_columns = {
        f"{name}_text": unquote(try_element_at("fields", col(f"{name}_at")))
        for name in _REQUIRED_COLUMNS
    }
    return records_df.withColumns(text_columns).select(
        "file_id",
        "line_no",
        parse_date("date_text").alias("obs_date"),
        *(
            parse_number(f"{role}_text").alias(name)
            for role, name in INDICATOR_BY_ROLE.items()
        ),
        *alias_columns(
            country="nullif(country_text, '')", date_text="nullif(date_text, '')"
        ),
    )
