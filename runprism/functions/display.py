"""SQL expressions that format sizes, durations, timestamps and statuses for display."""

from runprism.functions.columns import literal, lookup
from runprism.functions.units import (
    GB,
    HOUR,
    KB,
    MB,
    MINUTE,
    SECOND,
    format_utc_datetime,
)

# The icon shown in front of each status.
STATUS_ICONS = {
    "SUCCEEDED": "✓",
    "COMPLETED": "✓",
    "COMPLETE": "✓",
    "RUNNING": "▶",
    "FAILED": "✗",
    "KILLED": "⊘",
    "SKIPPED": "⊘",
    "PENDING": "○",
    "ACTIVE": "●",
    "UNKNOWN": "?",
}

# The Gregorian calendar repeats every 400 years. Counting full cycles separately avoids timestamp overflow.
_CALENDAR_CYCLE_MS = 146_097 * 24 * HOUR


def format_decimal(number: str, decimal_places: int) -> str:
    """Format a number as a fixed-point string, rounding half to even."""
    return f"format_number(double({number}), '0.{'0' * decimal_places}')"


def percent_text(ratio: str) -> str:
    return f"concat({format_decimal(f'({ratio}) * 100', 1)}, '%')"


def size_text(size: str) -> str:
    """Format a byte count as `500 B`, `1.5 KB`, `1.5 MB` or `1.50 GB`. Return `N/A` if null or negative."""
    return f"""CASE WHEN ({size}) >= {GB} THEN concat({format_decimal(f"({size}) / {GB}", 2)}, ' GB')
                    WHEN ({size}) >= {MB} THEN concat({format_decimal(f"({size}) / {MB}", 1)}, ' MB')
                    WHEN ({size}) >= {KB} THEN concat({format_decimal(f"({size}) / {KB}", 1)}, ' KB')
                    WHEN ({size}) >= 0 THEN concat(bigint({size}), ' B')
                    ELSE 'N/A' END"""


def format_duration(ms: str) -> str:
    """Format milliseconds as `500ms`, `5.0s`, `2m 0s` or `2h 0m`. Return `N/A` if null or negative."""
    return f"""CASE
        WHEN ({ms}) >= {HOUR} THEN concat(({ms}) DIV {HOUR}, 'h ', ({ms}) % {HOUR} DIV {MINUTE}, 'm')
        WHEN ({ms}) >= {MINUTE} THEN concat(({ms}) DIV {MINUTE}, 'm ', ({ms}) % {MINUTE} DIV {SECOND}, 's')
        WHEN ({ms}) >= {SECOND} THEN concat({format_decimal(f"({ms}) / {SECOND}", 1)}, 's')
        WHEN ({ms}) >= 0 THEN concat({ms}, 'ms')
        ELSE 'N/A' END"""


def format_epoch(epoch_ms: str) -> str:
    """`2026-03-05 17:13:28 UTC`; `N/A` for the -1 of a running attempt and whatever else is not positive."""
    datetime_str = format_utc_datetime(f"{epoch_ms} % {_CALENDAR_CYCLE_MS}")
    year = f"int(left({datetime_str}, 4)) + {epoch_ms} DIV {_CALENDAR_CYCLE_MS} * 400"
    return f"IF({epoch_ms} > 0, concat({year}, substring({datetime_str}, 5), ' UTC'), 'N/A')"


def format_short_time(time_text: str) -> str:
    """Shorten a timestamp string by replacing `T` with a space and dropping fractional seconds and time zone.

    Null or empty input becomes `N/A`. Other strings without a `T` are unchanged.
    """
    return f"""IF(contains({time_text}, 'T'), substring_index(replace({time_text}, 'T', ' '), '.', 1),
                  coalesce(nullif({time_text}, ''), 'N/A'))"""


def status_label(status: str) -> str:
    status_text = f"coalesce({status}, 'UNKNOWN')"
    return f"concat({lookup(f'upper({status_text})', STATUS_ICONS, literal(' '))}, ' ', {status_text})"


def check_mark(flag: str) -> str:
    return f"IF({flag}, '✓', '✗')"


def format_cell(text: str, width: int | None = None) -> str:
    """Format a table cell, replacing null with '' and truncating to `width` characters if given."""
    return (
        f"coalesce({text}, '')"
        if width is None
        else f"left(coalesce({text}, ''), {width})"
    )


def join_with_slash(*texts: str) -> str:
    return f"concat_ws('/', {', '.join(texts)})"


def format_counts(*counts: str) -> str:
    """Join counts with slashes, e.g. `3/8`, treating nulls as 0."""
    return join_with_slash(*(f"string(coalesce({count}, 0))" for count in counts))
