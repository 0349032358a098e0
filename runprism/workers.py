"""Utilities for the few helpers that run in Python workers on Spark executors."""

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_CHARACTERS = 16 * 1024 * 1024


class StorageError(Exception):
    """A storage read or write failed. This does not imply that the file is corrupt."""


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority = urlsplit(uri).netloc
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return file_system, root.rstrip("/") + rest.removeprefix(f"//{authority}")


@contextmanager
def replacing(
    file_system: fs.FileSystem, target: str, drafts: str | None = None
) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `target` only if the block succeeds.

    `drafts` is the staging directory and defaults to the parent of `target`.
    """
    target_dir = posixpath.dirname(target)
    temp_path = f"{drafts or target_dir}/.{uuid.uuid4().hex}"
    for directory in {target_dir, drafts or target_dir}:
        file_system.create_dir(directory)
    try:
        with file_system.open_output_stream(temp_path, compression=None) as file:
            yield file
        file_system.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, text_field: str
) -> Iterator[pa.RecordBatch]:
    """Yield record batches bounded by row count and the total length of `text_field`, the only large field."""
    buffer, char_count = [], 0
    for row in rows:
        buffer.append(row)
        char_count += len(row.get(text_field) or "")
        if len(buffer) == _MAX_BATCH_ROWS or char_count >= _MAX_BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, char_count = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


pickle_module_by_value(__name__)
