"""Export entity tables and query results as JSON Lines or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runprism.operators.filters import validate_choice
from runprism.store.versions import VersionedFolder

FORMATS = ("json", "parquet")

# Spark's default JSON timestamp format drops microseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export(df: DataFrame, folder: str, file_format: str = "parquet") -> str:
    """Write `df` to a new version of `folder` and return the output path.

    The new export atomically replaces the previous one on completion, so readers never see
    mixed or partial output.
    """
    writer = df.write.format(validate_choice(file_format, FORMATS, "format"))
    with VersionedFolder(df.sparkSession, folder).writing() as version:
        writer.save(version.path, timestampFormat=_TIMESTAMP_FORMAT)
    return version.path


def read_export(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the latest complete export. JSON requires `schema` to restore the original column types."""
    latest_version = VersionedFolder(spark, folder).latest()
    return spark.read.load(
        latest_version.path,
        validate_choice(file_format, FORMATS, "format"),
        schema,
        mode="FAILFAST",
    )
