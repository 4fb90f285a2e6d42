"""Streaming ingestion of workbooks from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regimewatch.functions.columns import alias_columns
from regimewatch.operators.merges import OBSERVATION_SCHEMA
from regimewatch.operators.sheets import align_series, validate_headers
from regimewatch.sources.inbox import (
    list_skipped_files,
    read_skipped_files,
    restore_uploads,
)
from regimewatch.sources.keyed_table import KeyedTable
from regimewatch.sources.storage import materialize, resolve_output_folder
from regimewatch.sources.tables import read_table
from regimewatch.sources.workbooks import Workbooks, stream_workbook_files
from regimewatch.streaming.runner import start_query, await_queries


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage uploaded workbooks in ``inbox``, ingest each into ``ingested_panel`` once, and return the ledger."""
    output_dir = resolve_output_folder(spark, "stream_workbook_ingest", out_dir)
    pending_df = read_table(spark, data_dir, "workbooks").join(
        ledger_table(spark, output_dir).read(), "workbook_id", "left_anti"
    )
    inbox_dir = restore_uploads(
        pending_df, "workbook_id", "file_bytes", f"{output_dir}/inbox", "xlsx"
    )
    return watch_folder(spark, inbox_dir, output_dir).drop("path", "problem")


def watch_folder(
    spark: SparkSession, folder: str, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Ingest a folder's new .xlsx files and return the ledger. If ``interval`` is set, keep polling for new files."""
    await_queries(start_workbook_ingest(spark, folder, out_dir, interval))
    return ledger_table(spark, out_dir).read()


def ingested_panel_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of ingested panel rows. The stream never reads earlier commits, so snapshots are disabled."""
    schema = f"workbook_id bigint, {OBSERVATION_SCHEMA}"
    return KeyedTable(spark, f"{out_dir}/ingested_panel", schema, snapshot_every=None)


def ledger_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the ingestion ledger, which has one row per file with its sheet and row counts or its read error."""
    count_fields = "n_sheets int, n_skipped_sheets int, n_panel_rows bigint"
    schema = f"workbook_id bigint, is_readable boolean, {count_fields}, path string, problem string"
    return KeyedTable(spark, f"{out_dir}/ledger", schema)


def start_workbook_ingest(
    spark: SparkSession, folder: str, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Watch a folder for .xlsx files, which must be written atomically. Unreadable files only get a ledger entry.

    Files that Spark treats as hidden, such as ``_draft.xlsx``, do not trigger a batch and are ingested with the next.
    """

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        session = files_df.sparkSession
        panel = ingested_panel_table(session, out_dir)
        ledger = ledger_table(session, out_dir)
        skipped_df = list_skipped_files(session, folder, "xlsx")
        pending_df = skipped_df.join(
            ledger.read(before=batch_id, matching=skipped_df.select("path")),
            "path",
            "left_anti",
        )
        workbooks = Workbooks.decode(
            files_df.unionByName(read_skipped_files(pending_df, folder)), folder
        )
        sheets = workbooks.sheets()
        panel.commit(
            align_series(materialize(sheets.entries()), sheets.key), number=batch_id
        )
        ledger.commit(
            _build_ledger_entries(workbooks, panel.read_commit(batch_id)),
            number=batch_id,
        )

    return start_query(
        stream_workbook_files(spark, folder),
        ingest_batch,
        f"{out_dir}/checkpoints/ledger",
        interval,
    )


def _build_ledger_entries(workbooks: Workbooks, panel_df: DataFrame) -> DataFrame:
    sheet_aggs = alias_columns(
        n_sheets="int(count(*))", n_skipped_sheets="int(count_if(NOT is_valid))"
    )
    sheet_counts_df = (
        validate_headers(workbooks.sheets().headers)
        .groupBy("workbook_id")
        .agg(*sheet_aggs)
    )
    row_counts_df = panel_df.groupBy("workbook_id").agg(
        *alias_columns(n_panel_rows="count(*)")
    )
    files_df = workbooks.files().selectExpr("*", "problem IS NULL AS is_readable")
    return (
        files_df.join(sheet_counts_df, "workbook_id", "left")
        .join(row_counts_df, "workbook_id", "left")
        .na.fill(0)
    )
