"""Helpers for upload folders: restoring archived uploads, listing files and assigning file IDs."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract, regexp_replace, xxhash64

from regimewatch.runtime import get_target_parallelism
from regimewatch.sources.literals import create_local_df
from regimewatch.sources.storage import get_qualified_path, make_folder, materialize

# By default, a file stream ignores a file that is moved in with a timestamp more than a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_UPLOAD_ID_PATTERN = r"\.upload-(-?\d+)\.\w+$"
# Spark treats a name as hidden if it starts with a dot, or with an underscore (except partition and metadata folders).
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_(?!(common_)?metadata[^/]*/)[^/=]*(/|$))")


def restore_uploads(
    uploads_df: DataFrame, id_col: str, content_col: str, folder: str, extension: str
) -> str:
    """Write each row of an upload archive to ``folder`` as ``NAME.upload-ID.EXTENSION``, and return the folder.

    Executors write to a hidden temporary file and rename it once complete, so task retries are safe
    and a stream watching the folder never reads a partial file.
    """
    spark = uploads_df.sparkSession
    make_folder(spark, folder)
    folder_uri = _to_arrow_uri(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                temp_path = posixpath.join(root, f".{uuid.uuid4().hex}.part")
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(body.as_py() or b"")
                file_system.move(temp_path, posixpath.join(root, name))
            yield batch.select(["name"])

    stem_expr = r"right(regexp_replace(regexp_replace(file_name, r'^.*/|\.\w*$', ''), r'[^\w-]+|^_', '-'), 100)"
    name_expr = f"concat(coalesce(nullif({stem_expr}, ''), 'file'), '.upload-', {id_col}, '.{extension}')"
    files_df = uploads_df.selectExpr(
        f"{name_expr} AS name", f"binary({content_col}) AS body"
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def get_folder_read_options(extension: str) -> dict[str, str]:
    """Return reader options that recursively select files with the given extension, ignoring case."""
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    return {"pathGlobFilter": f"*.{extension_glob}", "recursiveFileLookup": "true"}


def with_file_id(files_df: DataFrame, id_col: str, folder: str) -> DataFrame:
    """Add ``id_col`` with the upload ID parsed from ``path``, falling back to a hash of the path.

    The hash uses the path relative to ``folder``, so IDs stay stable if the folder is moved.
    """
    upload_id = regexp_extract("path", _UPLOAD_ID_PATTERN, 1).try_cast("bigint")
    depth = len(
        get_qualified_path(files_df.sparkSession, folder).rstrip("/").split("/")
    )
    relative_path = regexp_replace("path", f"^([^/]*/){{{depth}}}", "")
    return files_df.withColumn(id_col, coalesce(upload_id, xxhash64(relative_path)))


def list_skipped_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return the ``path`` and ``name`` of the empty and hidden files, which Spark's file sources skip.

    Executors list the folder tree breadth-first and emit only subfolders and skipped files.
    """
    folder_uri = _to_arrow_uri(spark, folder)
    qualified_path = get_qualified_path(spark, folder).rstrip("/")

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder_uri)
        for subfolder in (
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            for entry in file_system.get_file_info(fs.FileSelector(root + subfolder)):
                name, is_folder = (
                    f"{subfolder}/{entry.base_name}",
                    entry.type == fs.FileType.Directory,
                )
                is_skipped = entry.size == 0 or _HIDDEN_PATH_PATTERN.search(name)
                if is_folder or (is_skipped and entry.extension.lower() == extension):
                    yield pa.record_batch(
                        {
                            "name": [name],
                            "path": [qualified_path + quote(name)],
                            "is_folder": [is_folder],
                        }
                    )

    skipped_dfs = []
    folders_df = create_local_df(spark, [("",)], "name string")
    n_folders = 1
    while n_folders:
        repartitioned_df = folders_df.select("name").repartition(
            min(n_folders, get_target_parallelism(spark)), "name"
        )
        entries_df = materialize(
            repartitioned_df.mapInArrow(
                list_folders, "name string, path string, is_folder boolean"
            )
        )
        skipped_dfs.append(entries_df.where("NOT is_folder").drop("is_folder"))
        folders_df = entries_df.where("is_folder")
        n_folders = folders_df.count()
    return reduce(DataFrame.union, skipped_dfs)


def read_skipped_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each file in ``files_df``, a subset of ``list_skipped_files`` output."""
    spark = files_df.sparkSession
    folder_uri = _to_arrow_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder_uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(root + file["name"]) as stream:
                yield pa.record_batch(
                    {"path": [file["path"]], "content": [stream.read()]}
                )

    return files_df.repartition(get_target_parallelism(spark), "name").mapInArrow(
        read_files, "path string, content binary"
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return quote(
        get_qualified_path(spark, folder).replace("s3a://", "s3://", 1), safe=":/@"
    )
