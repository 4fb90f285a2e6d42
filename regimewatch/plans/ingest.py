"""Jobs that ingest source data (workbooks, pre-extracted sheets and CSV files) into the panel."""

import logging

from pyspark.sql import DataFrame, SparkSession

from regimewatch.operators.dates import with_inferred_dates
from regimewatch.operators.indicators import panel_sort_keys
from regimewatch.operators.sheets import (
    Sheets,
    align_series,
    validate_headers,
    find_rejected_entries,
)
from regimewatch.runtime import run_concurrently
from regimewatch.schema import INDICATORS, PANEL_COLUMNS, ROLES
from regimewatch.sources.csv_tables import write_csv
from regimewatch.sources.inbox import restore_uploads
from regimewatch.sources.panel_files import PanelFiles, with_layout
from regimewatch.sources.storage import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
    write_parquet,
    write_rejects,
)
from regimewatch.sources.tables import read_table
from regimewatch.sources.workbooks import Workbooks, restore_workbook_uploads

log = logging.getLogger(__name__)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all uploaded workbooks, one sheet per country, into the country-by-date panel."""
    out = resolve_output_folder(spark, "ingest_workbooks", out_dir)
    return ingest_folder(spark, restore_workbook_uploads(spark, data_dir), out)


def ingest_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Merge a folder of .xlsx files into the panel.

    Writes the CSV table ``panel`` and the reject tables ``unreadable_files``, ``skipped_sheets``
    and ``rejected_values``. Invalid input never fails the job; if no sheet is valid, the panel is empty.
    """
    workbooks = Workbooks.read(spark, folder)
    sheets = workbooks.sheets()
    panel, _ = run_concurrently(
        spark,
        lambda: _ingest_sheets(sheets, "workbook_id", out_dir),
        lambda: write_rejects(
            workbooks.unreadable_files(), f"{out_dir}/unreadable_files"
        ),
    )
    return panel


def ingest_sheet_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge sheets supplied as text rows into the panel, regardless of column order.

    Writes the CSV table ``panel`` and the reject tables ``skipped_sheets``, ``rejected_values`` and ``orphan_rows``.
    """
    out = resolve_output_folder(spark, "ingest_sheet_rows", out_dir)
    sheets = read_sheets(spark, data_dir)
    panel, _ = run_concurrently(
        spark,
        lambda: _ingest_sheets(sheets, "sheet_id", out),
        lambda: write_rejects(sheets.orphan_rows(), f"{out}/orphan_rows"),
    )
    return panel


def decode_workbook_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read every cell of every uploaded workbook with its position and type. Writes ``unreadable_files``."""
    out = resolve_output_folder(spark, "decode_workbook_cells", out_dir)
    workbooks = Workbooks.read(spark, restore_workbook_uploads(spark, data_dir))
    write_rejects(workbooks.unreadable_files(), f"{out}/unreadable_files")
    return workbooks.typed_cells()


def validate_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sheet's headers and report any missing required columns."""
    validated = validate_headers(read_table(spark, data_dir, "sheet_headers"))
    return validated.select("sheet_id", "sheet_name", "is_valid", "missing_columns")


def split_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each sheet's date/value column pairs into a long-format table of dated readings."""
    readings = (
        read_sheets(spark, data_dir)
        .entries()
        .where("obs_date IS NOT NULL AND reading IS NOT NULL")
    )
    return readings.select(
        "sheet_id", "row_no", "indicator_name", "country", "obs_date", "reading"
    )


def quarantine_sheet_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each invalid sheet value with its location and rejection reason. Writes ``rejected_values``."""
    out = resolve_output_folder(spark, "quarantine_sheet_values", out_dir)
    sheets = read_sheets(spark, data_dir)
    return write_rejects(
        find_rejected_entries(sheets.entries(), sheets.key), f"{out}/rejected_values"
    )


def detect_indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the bond, CDS and deficit columns of each uploaded CSV file by matching header keywords."""
    files = with_layout(
        read_table(spark, data_dir, "panel_files"),
        header=r"substring_index(csv_text, '\n', 1)",
    )
    column_name_exprs = [
        f"try_element_at(names, {role}_at) AS {role}_column" for role in ROLES
    ]
    return files.selectExpr(
        "file_id", *column_name_exprs, "missing_columns = '' AS is_usable"
    )


def load_panel_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all uploaded CSV panels into one typed table, resolving columns from each file's header."""
    return load_csv_folder(
        spark,
        _restore_csv_uploads(spark, data_dir),
        resolve_output_folder(spark, "load_panel_files", out_dir),
    )


def infer_panel_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the dates in the uploaded CSV panels, inferring day-first or month-first format for each file."""
    out = resolve_output_folder(spark, "infer_panel_dates", out_dir)
    panel = load_csv_folder(
        spark, _restore_csv_uploads(spark, data_dir), out, infer_dates=True
    )
    return panel.select("file_id", "line_no", "date_text", "obs_date", "date_status")


def load_csv_folder(
    spark: SparkSession, folder: str, out_dir: str, infer_dates: bool = False
) -> DataFrame:
    """Load a folder of CSV panels. Writes ``typed_panel``, ``skipped_files``, ``overlong_lines`` and ``undated_lines``.

    Dates must be year-first unless ``infer_dates`` is set, which also keeps ``date_text`` and ``date_status``.
    """
    files = PanelFiles.read(spark, folder)
    typed = materialize(files.panel)
    parsed = with_inferred_dates(typed, "file_id") if infer_dates else typed
    undated = parsed.where("obs_date IS NULL").select("file_id", "line_no", "date_text")
    panel, *_ = run_concurrently(
        spark,
        lambda: write_parquet(
            parsed if infer_dates else parsed.drop("date_text"),
            f"{out_dir}/typed_panel",
        ),
        lambda: write_rejects(files.skipped_files, f"{out_dir}/skipped_files"),
        lambda: write_rejects(files.overlong_lines, f"{out_dir}/overlong_lines"),
        lambda: write_rejects(undated, f"{out_dir}/undated_lines"),
    )
    return panel


def read_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    """Read the pre-extracted sheets from the ``sheet_headers`` and ``sheet_rows`` tables."""
    return Sheets(
        read_table(spark, data_dir, "sheet_headers"),
        read_table(spark, data_dir, "sheet_rows"),
    )


def _restore_csv_uploads(spark: SparkSession, data_dir: str) -> str:
    uploads = read_table(spark, data_dir, "panel_files")
    return restore_uploads(
        uploads, "file_id", "csv_text", create_scratch_folder(spark), "csv"
    )


def _ingest_sheets(sheets: Sheets, source_id_col: str, out_dir: str) -> DataFrame:
    entries = materialize(sheets.entries())

    def write_panel() -> DataFrame:
        panel = materialize(
            align_series(entries, sheets.key).select(source_id_col, *PANEL_COLUMNS)
        )
        if panel.isEmpty():
            log.warning("No valid sheet holds a dated value, so the panel is empty.")
        write_csv(
            panel,
            f"{out_dir}/panel",
            panel_sort_keys(source_id_col, *INDICATORS, newest_first=True),
        )
        return panel

    panel, *_ = run_concurrently(
        entries.sparkSession,
        write_panel,
        lambda: write_rejects(sheets.skipped(), f"{out_dir}/skipped_sheets"),
        lambda: write_rejects(
            find_rejected_entries(entries, sheets.key), f"{out_dir}/rejected_values"
        ),
    )
    return panel
