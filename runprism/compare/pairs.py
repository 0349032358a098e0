"""Pair applications for comparison and pivot their baseline and candidate data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.analysis import applications
from runprism.functions.columns import named_exprs, with_columns
from runprism.functions.units import HOUR
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import with_previous
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry

SIDES = ("baseline", "candidate")

_DAY = 24 * HOUR


def pair_consecutive_runs(telemetry: Telemetry) -> DataFrame:
    """Pair each completed application (candidate) with the previous one of the same name (baseline)."""
    runs_df = applications.get_completed_applications(telemetry).filter(
        "app_name IS NOT NULL"
    )
    paired_df = with_previous(
        runs_df.select("app_name", "app_id", "start_time_epoch", "duration"),
        keys=["app_name"],
        value="struct(start_time_epoch, app_id, duration)",
        band=f"start_time_epoch DIV {_DAY}",
    )
    return paired_df.filter("previous IS NOT NULL").select(
        *named_exprs(
            candidate_app_id="app_id",
            baseline_app_id="previous.app_id",
            app_name="app_name",
            baseline_start="timestamp_millis(previous.start_time_epoch)",
            candidate_start="timestamp_millis(start_time_epoch)",
            speedup="IF(previous.duration > 0 AND duration > 0, previous.duration / duration, NULL)",
        )
    )


def resolve_sides(telemetry: Telemetry, requests_df: DataFrame) -> DataFrame:
    """Return one row per request and side with the application's latest attempt; `found` is false if none exists."""
    if "request_id" not in requests_df.columns:
        distinct_pairs_df = (
            requests_df.select("baseline_app_id", "candidate_app_id")
            .dropna()
            .distinct()
        )
        requests_df = with_columns(
            distinct_pairs_df,
            request_id="concat(baseline_app_id, ' vs ', candidate_app_id)",
        )
    sides_df = requests_df.selectExpr(
        "request_id",
        "stack(2, 'baseline', baseline_app_id, 'candidate', candidate_app_id) AS (side, app_id)",
    )
    latest_attempts_df = telemetry.latest_attempts.selectExpr(
        *RUN_KEY, "app_name", "duration AS duration_ms"
    )
    return with_columns(
        skew_safe_join(sides_df, latest_attempts_df, ["app_id"], "left"),
        found="attempt_id IS NOT NULL",
    )


def pivot_sides(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Pivot `value` into `baseline` and `candidate` columns, keeping one row per key where both are non-null."""
    agg_exprs = {
        side: f"first(IF(side = '{side}', {value}, NULL), true)" for side in SIDES
    }
    return (
        df.groupBy(*keys)
        .agg(*named_exprs(**agg_exprs))
        .filter("baseline IS NOT NULL AND candidate IS NOT NULL")
    )


def unpivot_sides(paired_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Reverse `pivot_sides` for struct values, returning two rows per pair with the struct fields as columns."""
    stacked_df = paired_df.selectExpr(
        *passthrough_cols,
        "stack(2, 'baseline', baseline, 'candidate', candidate) AS (side, facts)",
    )
    return stacked_df.select(*passthrough_cols, "side", "facts.*")
