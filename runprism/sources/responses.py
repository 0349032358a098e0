"""Parse recorded monitoring API responses into typed tables.

`responses_df` has the schema of the `api_responses` table. If a request was sent more than once, its latest
valid response is used. Documents do not contain the run key, so it is extracted from the URL path.
"""

from pyspark.sql import DataFrame, SparkSession

from runprism.functions.columns import literal, named_exprs, with_columns
from runprism.functions.json_shapes import RAW_JSON, ListOf, parse, parse_complete
from runprism.operators.ranking import first_rows
from runprism.sources.api_shapes import ENDPOINTS
from runprism.store.folders import materialize
from runprism.tables import RUN_KEY, STAGE_KEY, read_table

API_ROOT = "/api/v1/applications"
NEWEST_FIRST = "fetched_at DESC, response_id DESC"

_URL_PATH_PATTERN = literal(rf"(?s)\A{API_ROOT}(?:/([^/]+)(?:/(\d+))?(?:/(.+))?)?\z")
_JSON_START_PATTERN = literal(r"\A[ \t\r\n]*[\[{]")

_READ = "shuffle_read_metrics"
_WRITE = "shuffle_write_metrics"

# SQL expression for each task summary metric's quantile array. Shuffle metrics have two field name variants.
_SUMMARY_METRICS = {
    "duration": "duration",
    "executorRunTime": "executor_run_time",
    "jvmGcTime": "jvm_gc_time",
    "schedulerDelay": "scheduler_delay",
    "executorDeserializeTime": "executor_deserialize_time",
    "resultSize": "result_size",
    "peakExecutionMemory": "peak_execution_memory",
    "memoryBytesSpilled": "memory_bytes_spilled",
    "diskBytesSpilled": "disk_bytes_spilled",
    "inputBytes": "input_metrics.bytes_read",
    "inputRecords": "input_metrics.records_read",
    "outputBytes": "output_metrics.bytes_written",
    "outputRecords": "output_metrics.records_written",
    "shuffleReadBytes": f"""coalesce({_READ}.read_bytes,
        zip_with({_READ}.local_bytes_read, {_READ}.remote_bytes_read, (local, remote) -> local + remote))""",
    "shuffleReadRecords": f"coalesce({_READ}.read_records, {_READ}.records_read)",
    "shuffleWriteBytes": f"coalesce({_WRITE}.write_bytes, {_WRITE}.bytes_written)",
    "shuffleWriteRecords": f"coalesce({_WRITE}.write_records, {_WRITE}.records_written)",
}


def _endpoint_name_expr() -> str:
    """Build SQL for the endpoint name. An attempt path has an empty resource, like an application path, but maps to NULL."""
    patterns = {
        name: literal(rf"\A(?:{endpoint.resource})\z")
        for name, endpoint in ENDPOINTS.items()
    }
    when_clauses = " ".join(
        f"WHEN resource RLIKE {pattern} THEN '{name}'"
        for name, pattern in patterns.items()
    )
    return f"CASE WHEN url_path NOT RLIKE {_URL_PATH_PATTERN} OR (resource = '' AND attempt_id != '') THEN NULL {when_clauses} END"


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add the run key, the `resource` subpath, the `endpoint` if known, and any failure reason as `problem`."""
    problem_expr = f"""CASE WHEN http_status = 0 THEN 'no answer'
                       WHEN http_status != 200 THEN concat('HTTP ', http_status)
                       WHEN (body RLIKE {_JSON_START_PATTERN}) IS NOT TRUE THEN 'not a JSON object or array'
                       WHEN {parse_complete("body", RAW_JSON)} IS NULL THEN 'cut off or malformed JSON' END"""
    app_id, attempt_id, resource = (
        f"regexp_extract(url_path, {_URL_PATH_PATTERN}, {group})" for group in (1, 2, 3)
    )
    parsed_df = with_columns(
        responses_df,
        app_id=f"nullif({app_id}, '')",
        attempt_id=attempt_id,
        resource=resource,
    )
    return with_columns(parsed_df, endpoint=_endpoint_name_expr()).selectExpr(
        "*", f"explode(array({problem_expr})) AS problem"
    )


def stored(validated_df: DataFrame) -> DataFrame:
    """Materialize responses sorted by endpoint, so reading one endpoint skips the bodies of the others."""
    return materialize(validated_df.sortWithinPartitions("endpoint"))


def get_latest_valid_responses(validated_df: DataFrame) -> DataFrame:
    """Return the latest valid response per request. Filters on `endpoint` are still pushed down to the scan."""
    request_key = ["endpoint", "url_path", "url_query"]
    return first_rows(validated_df.filter("problem IS NULL"), request_key, NEWEST_FIRST)


def read_recorded_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest valid responses from a folder's `api_responses` table."""
    return get_latest_valid_responses(
        validate_responses(read_table(spark, folder, "api_responses"))
    )


def parse_documents(valid_df: DataFrame, name: str) -> DataFrame:
    """Parse an endpoint's responses into one typed row per document, with its array index as `place`.

    A single JSON object is treated as a one-element array.
    """
    metadata_columns = [*RUN_KEY, "resource", "fetched_at", "response_id"]
    endpoint = ENDPOINTS[name]
    parsed_df = (
        valid_df.filter(f"endpoint = {literal(name)}")
        .selectExpr(
            *metadata_columns,
            f"posexplode({parse('body', ListOf(endpoint.document))}) AS (place, document)",
        )
        .filter("document IS NOT NULL")
        .select(
            *metadata_columns,
            "place",
            *named_exprs(**endpoint.document.columns("document")),
        )
    )
    return (
        with_columns(parsed_df, **endpoint.derived)
        .drop("resource")
        .dropna(subset=["app_id", *endpoint.ids])
    )


def build_entity_table(valid_df: DataFrame, name: str) -> DataFrame:
    """Deduplicate documents by run and ID, keeping the first occurrence in the latest response that contains the ID."""
    deduplicated_df = first_rows(
        parse_documents(valid_df, name),
        [*RUN_KEY, *ENDPOINTS[name].ids],
        f"{NEWEST_FIRST}, place",
    )
    return deduplicated_df.drop("response_id", "place")


def parse_task_summaries(valid_df: DataFrame) -> DataFrame:
    """Unpivot the server-computed task quantiles into (metric, quantile, metric_value) rows."""
    quantiles_df = parse_documents(valid_df, "task_summaries").selectExpr(
        "*", "posexplode(quantiles) AS (slot, quantile)"
    )
    metrics_df = quantiles_df.filter("quantile IS NOT NULL").select(
        *STAGE_KEY,
        *("quantile", "fetched_at", "response_id", "slot"),
        *named_exprs(
            **{
                metric: f"get({array_expr}, slot)"
                for metric, array_expr in _SUMMARY_METRICS.items()
            }
        ),
    )
    return (
        first_rows(metrics_df, [*STAGE_KEY, "quantile"], f"{NEWEST_FIRST}, slot")
        .unpivot(
            [*STAGE_KEY, "quantile"], list(_SUMMARY_METRICS), "metric", "metric_value"
        )
        .filter("metric_value IS NOT NULL")
        .select(*STAGE_KEY, "metric", "quantile", "metric_value")
    )
