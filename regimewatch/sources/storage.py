"""Helpers for the cluster's shared storage and for intermediate tables that survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
MARK_SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach. Only a local session may go without ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regimewatch-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, out_dir: str | None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique folder path named after the job."""
    folder = (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/regimewatch/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is deleted when the enclosing ``scratch_scope``, or the application, exits."""
    folder = f"{get_shared_folder(spark)}/regimewatch/scratch/{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if (scoped_folders := _scoped_folders.get()) is not None:
        scoped_folders.append(folder)
    else:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so that long-running streams do not leak them."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage."""
    return write_parquet(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def write_parquet(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a Parquet table using the given writer ``options`` and read it back."""
    get_overwrite_writer(df).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_rejects(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table of rejected records and log a warning if it is not empty."""
    rejects_df = write_parquet(df, path)
    if n_rows := rejects_df.count():
        log.warning("%d entries were set aside in %s", n_rows, path)
    return rejects_df


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that writes a ``_SUCCESS`` marker on commit, regardless of cluster defaults."""
    return df.write.mode("overwrite").option(MARK_SUCCESS_OPTION, "true")


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether a table has a ``_SUCCESS`` marker, meaning that its write completed."""
    return exists(spark, f"{table_path}/{SUCCESS_MARKER}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its path."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return folder


def get_qualified_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``, which work with any storage Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
