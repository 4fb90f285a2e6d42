"""Read a folder of .xlsx workbooks into DataFrames of sheets, rows and cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from regimewatch.operators.sheets import Sheets
from regimewatch.runtime import register_pickle_by_value
from regimewatch.sources.inbox import (
    UNLIMITED_FILE_AGE_OPTIONS,
    get_folder_read_options,
    list_skipped_files,
    read_skipped_files,
    restore_uploads,
    with_file_id,
)
from regimewatch.sources.storage import materialize, create_scratch_folder
from regimewatch.sources.tables import read_table
from regimewatch.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Workbook

register_pickle_by_value(__name__)

DEFAULT_FILES_PER_BATCH = 100_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_RECORDS_PER_BATCH = 10_000
_MAX_BUFFERED_BATCHES = 50
# Each record represents a file, a sheet or a row, as indicated by the "record" column.
_RECORD_SCHEMA = pa.schema(
    {
        "record": pa.string(),
        "workbook_id": pa.int64(),
        "path": pa.string(),
        "problem": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cell_types": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Workbooks:
    """Decoded workbooks. Each file is decoded once into a scratch table that backs the views below."""

    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Workbooks:
        """Recursively read every .xlsx file in a folder, regardless of its name or size."""
        files_df = (
            spark.read.format("binaryFile")
            .options(**get_folder_read_options("xlsx"))
            .load(folder)
        )
        skipped_files_df = read_skipped_files(
            list_skipped_files(spark, folder, "xlsx"), folder
        )
        return cls.decode(
            _select_path_and_content(files_df).unionByName(skipped_files_df), folder
        )

    @classmethod
    def decode(cls, files_df: DataFrame, folder: str) -> Workbooks:
        """Decode files from ``path`` and ``content``. A corrupt file yields no data rows and does not fail the job."""
        files_with_id_df = with_file_id(files_df, "workbook_id", folder)
        return cls(
            materialize(
                files_with_id_df.mapInArrow(
                    _decode_files, from_arrow_schema(_RECORD_SCHEMA)
                )
            )
        )

    def files(self) -> DataFrame:
        """Return one row per file, with the error message in ``problem`` if the file is unreadable."""
        return self.records.where("record = 'file'").select(
            "workbook_id", "path", "problem"
        )

    def unreadable_files(self) -> DataFrame:
        """Return the files that are empty, truncated or not valid workbooks."""
        return self.files().where("problem IS NOT NULL")

    def sheets(self) -> Sheets:
        """Return all sheets, even empty ones, with row 1 as the header. Dates (ISO) and unrounded numbers are text."""
        sheet_key = ("workbook_id", "sheet_no")
        headers_df = self.records.where("record = 'sheet'").selectExpr(
            *sheet_key, "sheet_name", "cells AS headers"
        )
        rows_df = self.records.where("record = 'row' AND row_no > 1").select(
            *sheet_key, "row_no", "cells"
        )
        return Sheets(headers_df, rows_df, sheet_key, has_copies=False)

    def typed_cells(self) -> DataFrame:
        """Return one row per non-empty cell, with its value in the column that matches its type."""
        rows_df = self.records.where("record = 'row'")
        cells_df = rows_df.selectExpr(
            "*", "posexplode(arrays_zip(cell_types, cells)) AS (position, cell)"
        )
        return cells_df.where("cell.cells IS NOT NULL").selectExpr(
            "workbook_id",
            "sheet_name",
            "row_no",
            "position + 1 AS col_no",
            "cell.cell_types AS cell_type",
            "if(cell.cell_types = 'date', date(cell.cells), NULL) AS date_value",
            "if(cell.cell_types = 'number', double(cell.cells), NULL) AS number_value",
            "if(cell.cell_types IN ('date', 'number'), NULL, cell.cells) AS text_value",
        )


def restore_workbook_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write the uploads archived in the ``workbooks`` table to a scratch folder as .xlsx files and return its path."""
    uploads_df = read_table(spark, data_dir, "workbooks")
    return restore_uploads(
        uploads_df, "workbook_id", "file_bytes", create_scratch_folder(spark), "xlsx"
    )


def stream_workbook_files(
    spark: SparkSession, folder: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` and ``content`` of .xlsx files as they arrive in a folder, regardless of file age."""
    options = (
        get_folder_read_options("xlsx")
        | UNLIMITED_FILE_AGE_OPTIONS
        | {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return _select_path_and_content(
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**options)
        .load(folder)
    )


def _select_path_and_content(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr("_metadata.file_path AS path", "content")


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook_id, path, content in zip(
            batch["workbook_id"], batch["path"], batch["content"]
        ):
            file_record = {
                "record": "file",
                "workbook_id": workbook_id.as_py(),
                "path": path.as_py(),
            }
            try:
                decoded_batches = _read_validated_batches(
                    file_record["workbook_id"], Workbook(content.as_py() or b"")
                )
            except CORRUPT_WORKBOOK_ERRORS as error:
                decoded_batches, file_record["problem"] = (
                    [],
                    f"{type(error).__name__}: {error}",
                )
            yield from decoded_batches
            yield _to_batch([file_record])


def _read_validated_batches(
    workbook_id: int, workbook: Workbook
) -> Iterable[pa.RecordBatch]:
    """Return a workbook's record batches only after parsing it fully, since one corrupt sheet invalidates them all.

    Small workbooks are buffered during validation. Large ones are read twice to keep memory usage bounded.
    """

    def read_batches() -> Iterator[pa.RecordBatch]:
        return map(
            _to_batch,
            batched(_iter_sheet_records(workbook_id, workbook), _RECORDS_PER_BATCH),
        )

    batches = read_batches()
    buffered_batches = list(islice(batches, _MAX_BUFFERED_BATCHES))
    n_remaining = sum(1 for _ in batches)
    return read_batches() if n_remaining else buffered_batches


def _iter_sheet_records(workbook_id: int, workbook: Workbook) -> Iterator[dict]:
    for sheet_no, (sheet_name, rows) in enumerate(workbook.sheets(), start=1):
        sheet_fields = {
            "workbook_id": workbook_id,
            "sheet_no": sheet_no,
            "sheet_name": sheet_name,
        }
        headers = None
        for row_no, cells in rows:
            cell_types, values = zip(
                *(
                    cells.get(col_no, (None, None))
                    for col_no in range(1, max(cells) + 1)
                )
            )
            headers = values if row_no == 1 else headers
            yield sheet_fields | {
                "record": "row",
                "row_no": row_no,
                "cell_types": cell_types,
                "cells": values,
            }
        yield sheet_fields | {"record": "sheet", "cells": headers}


def _to_batch(records: Iterable[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)
