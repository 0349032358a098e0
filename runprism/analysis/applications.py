"""Search applications by status and time range."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from runprism.functions.arrays import length
from runprism.functions.columns import named_exprs
from runprism.operators.filters import filter_by_values, validate_choice
from runprism.telemetry import Telemetry

APPLICATION_STATUSES = ("COMPLETED", "RUNNING")

TimeLike = str | date | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_STATUS = "IF(NOT get(attempts, 0).completed, 'RUNNING', 'COMPLETED')"


def to_epoch_ms(value: TimeLike) -> int:
    """Convert to epoch milliseconds. Dates are treated as midnight, and naive datetimes as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("GMT", "+00:00"))
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (value.replace(tzinfo=value.tzinfo or timezone.utc) - _EPOCH) // timedelta(
        milliseconds=1
    )


def search(
    telemetry: Telemetry,
    status: str | None = None,
    min_start: TimeLike | None = None,
    max_start: TimeLike | None = None,
    min_end: TimeLike | None = None,
    max_end: TimeLike | None = None,
) -> DataFrame:
    """Return applications whose latest attempt has `status` and that have any attempt within the time bounds.

    Bounds are inclusive. A running attempt has no end time, so it never matches `min_end` or `max_end`.
    """
    bounds = {
        "attempt.start_time_epoch >=": min_start,
        "attempt.start_time_epoch <=": max_start,
        "attempt.end_time_epoch >=": min_end,
        "attempt.end_time_epoch BETWEEN 0 AND": max_end,
    }
    predicates = [
        f"{comparison} {to_epoch_ms(bound)}"
        for comparison, bound in bounds.items()
        if bound is not None
    ]
    applications = filter_by_values(
        get_applications_with_attempts(telemetry),
        status=validate_choice(status, APPLICATION_STATUSES, "status"),
    )
    result = applications.select(
        "app_id",
        "app_name",
        *named_exprs(
            attempt_ids="attempts.attempt_id",
            matching_attempts=length(
                f"filter(attempts, attempt -> {' AND '.join(predicates) or 'true'})"
            ),
        ),
    )
    return result.filter("matching_attempts > 0") if predicates else result


def get_applications_with_attempts(telemetry: Telemetry) -> DataFrame:
    """Return each application with its status and an array of its attempts, latest first."""
    return telemetry.applications.select(
        "app_id", "app_name", *named_exprs(status=_STATUS), "attempts"
    )


def get_completed_applications(telemetry: Telemetry) -> DataFrame:
    """Return latest attempts that have completed and have a start time to sort by."""
    return telemetry.latest_attempts.filter(
        "status = 'COMPLETED' AND start_time_epoch IS NOT NULL"
    )


def get_recent_applications(telemetry: Telemetry, count: int = 10) -> DataFrame:
    """Return the `count` most recently started completed applications."""
    recent_apps = (
        get_completed_applications(telemetry)
        .orderBy(desc("start_time_epoch"), "app_id")
        .limit(count)
    )
    return recent_apps.select(
        "app_id",
        *named_exprs(
            row_no="bigint(row_number() OVER (ORDER BY start_time_epoch DESC, app_id))"
        ),
        "app_name",
        "attempt_id",
        *named_exprs(
            start_time="timestamp_millis(start_time_epoch)", duration_ms="duration"
        ),
    )
