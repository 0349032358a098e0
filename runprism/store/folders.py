"""Folder, table I/O and scratch space utilities for any file system Spark is configured to use."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Small Parquet pages let a filter on a sorted column skip nearly all non-matching rows.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}

_SCHEMA_FILE = "_schema.json"

_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, such as `file:/data/logs` or `s3a://bucket/logs`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, replace)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`, which is removed when its `scratch_scope` or the application ends.

    Every executor must reach it, so only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    folder = f"{base_dir.rstrip('/')}/runprism-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch folders on exit so that they don't accumulate in a long-lived session.

    Results may read from these folders, so save them before the scope ends. Other threads' folders are unaffected.
    """
    created_folders: list[str] = []
    token = _SCOPED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            if file_system.delete(hadoop_path, True):
                file_system.cancelDeleteOnExit(hadoop_path)


def write_table(frame: DataFrame, path: str, partition_col: str | None = None) -> None:
    frame.write.options(**SMALL_PAGE_OPTIONS).parquet(path, partitionBy=partition_col)


def write_arranged(
    frame: DataFrame,
    path: str,
    sort_cols: Sequence[str] = (),
    partition_col: str | None = None,
) -> None:
    """Write a table as sorted files, optionally partitioned by `partition_col`, and save its schema.

    Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
    """
    if partition_col:
        frame = frame.hint("rebalance", partition_col)
        sort_cols = [partition_col, *sort_cols]
    write_table(
        frame.sortWithinPartitions(*sort_cols) if sort_cols else frame,
        path,
        partition_col,
    )
    write_text(frame.sparkSession, f"{path}/{_SCHEMA_FILE}", frame.schema.json())


def read_arranged(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union tables written by `write_arranged` with the same schema. Supports partition pruning."""
    schema = StructType.fromJson(
        json.loads(read_text(spark, f"{paths[-1]}/{_SCHEMA_FILE}"))
    )
    return reduce(
        DataFrame.unionByName, map(spark.read.schema(schema).parquet, paths)
    ).select(schema.names)


def write_and_reopen(frame: DataFrame, path: str) -> DataFrame:
    write_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in shared scratch space so that it is computed once and survives executor loss."""
    return write_and_reopen(
        frame, f"{scratch_folder(frame.sparkSession, 'stage')}/rows"
    )
