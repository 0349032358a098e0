"""Helpers for building test log files: plain text, zipped, or compressed with Spark's codecs."""

import io
import zipfile
from pathlib import Path

import pyarrow as pa

CODECS = ("ZStd", "LZ4", "Snappy", "LZF")


def text_of(*lines: str) -> bytes:
    return "\n".join(lines).encode()


def compress_zstd(content: bytes) -> bytes:
    return pa.compress(content, "zstd", asbytes=True)


def make_zip(
    entries: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def compress_with_spark(
    spark, codec: str, content: bytes, flush_every: int | None = None
) -> bytes:
    """Compress content like Spark's event log writer, which ends a frame on every flush."""
    sc = spark.sparkContext
    buffer = sc._jvm.java.io.ByteArrayOutputStream()
    codec_class = getattr(sc._jvm.org.apache.spark.io, f"{codec}CompressionCodec")
    stream = codec_class(sc._jsc.sc().conf()).compressedContinuousOutputStream(buffer)
    chunk_size = flush_every or len(content)
    for start in range(0, len(content), chunk_size):
        stream.write(content[start : start + chunk_size])
        stream.flush()
    stream.close()
    return bytes(buffer.toByteArray())
