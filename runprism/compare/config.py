"""Compare the configuration and workload of two runs."""

from pyspark.sql import DataFrame

from runprism.analysis import summaries
from runprism.analysis.settings import entries
from runprism.compare import pairs
from runprism.functions.columns import literal, literals, named_exprs, with_columns
from runprism.operators.joins import skew_safe_join
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry

# Property keys and key prefixes that affect performance.
RELEVANT_KEYS = (
    "spark.executor.memory",
    "spark.executor.cores",
    "spark.executor.instances",
    "spark.sql.shuffle.partitions",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.serializer",
    "spark.plugins",
)
RELEVANT_FAMILIES = ("spark.sql.adaptive.", "spark.gluten.")


def _is_relevant(key: str) -> str:
    matches_prefix = " OR ".join(
        f"startswith({key}, {literal(prefix)})" for prefix in RELEVANT_FAMILIES
    )
    return f"({key} IN ({literals(RELEVANT_KEYS)}) OR {matches_prefix})"


def collect_config_changes(telemetry: Telemetry, requests_df: DataFrame) -> DataFrame:
    """Return a `changes` array, sorted by key, for each request with both configurations recorded.

    Values are compared as raw strings, so `8g` differs from `8192m`.
    """
    settings_df = telemetry.environments.select(
        *RUN_KEY, *named_exprs(settings=entries("spark_properties"))
    )
    paired_df = pairs.pivot_sides(
        skew_safe_join(
            pairs.resolve_sides(telemetry, requests_df), settings_df, RUN_KEY
        ),
        ["request_id"],
        "settings",
    )
    zipped_expr = f"""map_values(map_zip_with(map_from_entries(baseline), map_from_entries(candidate),
        (key, old, new) -> struct(key AS property_key, old AS baseline_value, new AS candidate_value,
                                  {_is_relevant("key")} AS relevant)))"""
    changes_expr = f"sort_array(filter({zipped_expr}, pair -> pair.baseline_value IS DISTINCT FROM pair.candidate_value))"
    return paired_df.select("request_id", *named_exprs(changes=changes_expr))


def get_config_changes(
    telemetry: Telemetry, requests_df: DataFrame, relevant_only: bool = False
) -> DataFrame:
    """Return one row per request and Spark property that was added, removed or changed."""
    changes_df = collect_config_changes(telemetry, requests_df).selectExpr(
        "request_id", "inline(changes)"
    )
    return (changes_df.filter("relevant") if relevant_only else changes_df).selectExpr(
        "* EXCEPT (relevant)",
        """CASE WHEN baseline_value IS NULL THEN 'added'
                WHEN candidate_value IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind""",
        "relevant",
    )


def get_settings_symmetric_diff(
    telemetry: Telemetry, requests_df: DataFrame
) -> DataFrame:
    """Return the symmetric difference of the two runs' (key, value) sets, tagging each pair with its side."""
    changes_df = get_config_changes(telemetry, requests_df).withColumnsRenamed(
        {f"{side}_value": side for side in pairs.SIDES}
    )
    unpivoted_df = changes_df.unpivot(
        ["request_id", "property_key"], list(pairs.SIDES), "side", "property_value"
    )
    return unpivoted_df.filter("property_value IS NOT NULL")


def compare_workloads(telemetry: Telemetry, requests_df: DataFrame) -> DataFrame:
    """Return each side's name, duration, workload counts and the number of settings unique to it."""
    count_cols = ("job_count", "stage_count", "task_count", "sql_count")
    workload_df = summaries.summarize_workload(telemetry).withColumnRenamed(
        "total_tasks", "task_count"
    )
    diff_counts_df = with_columns(
        collect_config_changes(telemetry, requests_df),
        **{
            f"own_{side}": f"bigint(size(array_compact(changes.{side}_value)))"
            for side in pairs.SIDES
        },
    )
    return (
        skew_safe_join(
            pairs.resolve_sides(telemetry, requests_df), workload_df, RUN_KEY, "left"
        )
        .join(diff_counts_df, "request_id", "left")
        .select(
            "request_id",
            "side",
            "app_id",
            "found",
            "app_name",
            "duration_ms",
            *named_exprs(
                **{name: f"IF(found, coalesce({name}, 0), NULL)" for name in count_cols}
            ),
            *named_exprs(
                own_settings="IF(side = 'baseline', own_baseline, own_candidate)"
            ),
        )
    )
