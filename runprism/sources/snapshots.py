"""Load API responses saved as files into typed tables.

Each file path ends with the request path, in one of two formats:

    .../applications/<app>/jobs.json
    .../applications/<app>/sql@<fetched at, epoch microseconds>_<response id>_<HTTP status>_<query>.json

The first is plain `curl -o` output; it is treated as HTTP 200, with the file's modification time as the fetch time.
The second preserves every poll, including failures. `_<query>` is optional, and any part of the path may
be percent-encoded.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from runprism.functions.columns import literal, named_exprs, with_columns
from runprism.sources import responses
from runprism.sources.api_shapes import ENDPOINTS
from runprism.sources.files import list_files, with_contents
from runprism.store.concurrent import run_concurrently
from runprism.store.folders import write_and_reopen
from runprism.store.polled import with_timestamps
from runprism.store.versions import VersionedFolder
from runprism.tables import RUN_KEY, OriginMetadata, write_origin
from runprism.telemetry import Telemetry

TABLES = (*ENDPOINTS, "attempts", "failed_responses")

_FILE_PATH_PATTERN = literal(
    r"(?s)(?:\A|/)(applications(?:/.+?)?)(?:@(-?\d+)_(-?\d+)_(-?\d+)(_.*)?)?\.json\z"
)

# Maps each entity to its table and the SQL expressions for its ID, status and primary metric.
_INVENTORY = {
    "attempts": ("attempts", "''", "NULL", "duration"),
    "jobs": ("jobs", "job_id", "status", "num_tasks"),
    "stages": (
        "stages",
        "concat(stage_id, '.', stage_attempt_id)",
        "status",
        "executor_run_time",
    ),
    "tasks": ("tasks", "task_id", "status", "duration"),
    "executors": ("executors", "executor_id", "NULL", "total_duration"),
    "sql": ("sql_executions", "execution_id", "status", "duration"),
    "rdds": ("rdds", "rdd_id", "NULL", "memory_used"),
    "processes": (
        "processes",
        "coalesce(nullif(process_id, ''), id)",
        "NULL",
        "total_cores",
    ),
    "environment": ("environments", "''", "NULL", "array_size(spark_properties)"),
}


def _percent_decode_expr(text_expr: str) -> str:
    """Build SQL to decode escapes such as `%20`. Plus signs and strings with invalid escapes are left unchanged."""
    return f"coalesce(try_url_decode(replace({text_expr}, '+', '%2B')), {text_expr})"


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.json` files under `folder` into a DataFrame with the `api_responses` schema."""
    files_df = with_contents(
        list_files(spark, folder).filter("endswith(path, '.json')"), folder
    ).select(
        "changed_at",
        *named_exprs(path=_percent_decode_expr("path"), body="string(content)"),
    )
    request_path, fetched_at, response_id, status, query = (
        f"nullif(regexp_extract(path, {_FILE_PATH_PATTERN}, {group}), '')"
        for group in range(1, 6)
    )
    return files_df.select(
        *named_exprs(
            response_id=f"coalesce(try_cast({response_id} AS bigint), xxhash64(path))",
            url_path=f"concat('/api/v1/', {request_path})",
            url_query=f"substring({query}, 2)",
            http_status=f"coalesce(try_cast({status} AS int), 200)",
            body="body",
            fetched_at=f"coalesce(timestamp_micros(try_cast({fetched_at} AS bigint)), changed_at)",
        )
    )


def typed_table(good: DataFrame, failed: DataFrame, name: str) -> DataFrame:
    """Build one of `TABLES` from the valid and failed responses."""
    if name == "failed_responses":
        message_expr = "coalesce(get_json_object(body, '$.message'), body)"
        return with_columns(failed, message=message_expr).drop("body", "resource")
    if name == "task_summaries":
        return responses.parse_task_summaries(good)
    if name == "attempts":
        return with_timestamps(Telemetry(partial(typed_table, good, failed)).attempts)
    return with_timestamps(responses.build_entity_table(good, name))


def write_tables(
    good: DataFrame, failed: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write all `TABLES` as a new version of `output`, usable as input to any analysis."""

    def write_table(name: str) -> DataFrame:
        return write_and_reopen(
            typed_table(good, failed, name), f"{version.path}/{name}.parquet"
        )

    with VersionedFolder(good.sparkSession, output).writing() as version:
        write_origin(good.sparkSession, version, OriginMetadata(formatted_plans=True))
        return dict(
            zip(
                TABLES,
                run_concurrently(good.sparkSession, write_table, TABLES),
                strict=True,
            )
        )


def inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per run, entity and ID in the typed tables, with its status and primary metric (`amount`)."""
    entity_dfs = (
        tables[table_name].select(
            *RUN_KEY,
            *named_exprs(entity=literal(entity), entity_id=f"string({id_expr})"),
            *named_exprs(
                status=f"string({status_expr})", amount=f"bigint({amount_expr})"
            ),
        )
        for entity, (
            table_name,
            id_expr,
            status_expr,
            amount_expr,
        ) in _INVENTORY.items()
    )
    return reduce(DataFrame.union, entity_dfs).filter("entity_id IS NOT NULL")


def load_snapshot_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load a folder of saved API responses into typed tables at `output`, and return their inventory."""
    validated_df = responses.stored(
        responses.validate_responses(read_snapshot_files(spark, folder))
    )
    return inventory(
        write_tables(
            responses.get_latest_valid_responses(validated_df),
            validated_df.filter("problem IS NOT NULL"),
            output,
        )
    )
