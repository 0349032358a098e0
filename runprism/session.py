"""SparkSession builders with performance defaults for these jobs. The defaults do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE selects broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("runprism").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` plus SQL overrides, without affecting the caller's other jobs."""
    new_session = spark.newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
        | dict(settings)
    ).items():
        if (
            key in settings
            or not key.startswith("spark.")
            or new_session.conf.isModifiable(key)
        ):
            new_session.conf.set(key, value)
    return new_session
