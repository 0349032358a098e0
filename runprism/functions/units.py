"""SQL expressions that parse timestamps, sizes and numbers from Spark monitoring API strings."""

from runprism.functions.columns import literal, lookup

KB = 1024
MB = 1024 * KB
GB = 1024 * MB
TB = 1024 * GB

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

# Unit suffixes for memory settings. Values without a suffix are in megabytes.
MEMORY_SUFFIXES = {
    "": MB,
    "b": 1,
    "k": KB,
    "kb": KB,
    "m": MB,
    "mb": MB,
    "g": GB,
    "gb": GB,
    "t": TB,
    "tb": TB,
}

# Units used in formatted SQL metric values.
BYTE_UNITS = {"B": 1, "KiB": KB, "MiB": MB, "GiB": GB, "TiB": TB}
TIME_UNITS = {"ms": 1, "s": SECOND, "m": MINUTE, "h": HOUR}

_TIMESTAMP_PATTERN = literal(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}GMT\z")
_DIGITS_PATTERN = literal(r"\A\d+\z")
_INTEGER_PATTERN = literal(r"\A-?\d+\z")
_MEMORY_SIZE_PATTERN = literal(r"\A(\d+)([a-z]*)\z")
_METRIC_PATTERN = literal(
    rf"\A(-?[\d,]+(?:\.\d+)?)(?: ({'|'.join([*BYTE_UNITS, *TIME_UNITS])}))?(?:\z| \()"
)


def parse_time(text: str) -> str:
    """The timestamp in a time text such as `2026-03-05T17:13:28.071GMT`; null for anything else."""
    return f"IF({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS timestamp), NULL)"


def format_utc_datetime(epoch_ms: str) -> str:
    """`2026-03-05 17:13:28` for an epoch in milliseconds, whatever the session's time zone."""
    return f"string(timestampadd(SECOND, ({epoch_ms}) DIV 1000, TIMESTAMP_NTZ '1970-01-01'))"


def format_time(timestamp: str) -> str:
    """Format a timestamp as a monitoring API string. This is the inverse of `parse_time`."""
    epoch_ms = f"unix_millis({timestamp})"
    return f"concat(replace({format_utc_datetime(epoch_ms)}, ' ', 'T'), '.', lpad({epoch_ms} % 1000, 3, '0'), 'GMT')"


def parse_flag(text: str) -> str:
    return f"CASE lower(trim({text})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_count(text: str) -> str:
    return f"IF(trim({text}) RLIKE {_DIGITS_PATTERN}, try_cast({text} AS bigint), NULL)"


def parse_integer(text: str) -> str:
    """Parse `text` as a bigint. Return null unless the entire string is an integer."""
    return (
        f"try_cast(nullif(regexp_extract({text}, {_INTEGER_PATTERN}, 0), '') AS bigint)"
    )


def parse_memory(text: str) -> str:
    """Convert a memory setting such as `8g` to bytes. Return null if it is invalid."""
    digits, suffix = (
        f"regexp_extract(lower(trim({text})), {_MEMORY_SIZE_PATTERN}, {group})"
        for group in (1, 2)
    )
    return (
        f"try_multiply(try_cast({digits} AS bigint), {lookup(suffix, MEMORY_SUFFIXES)})"
    )


def _metric_part(text: str, group: int) -> str:
    return f"regexp_extract(substring_index({text}, '\\n', -1), {_METRIC_PATTERN}, {group})"


def parse_metric_value(text: str) -> str:
    """Parse the total of a formatted metric as a count, bytes or milliseconds. Return null if there is none.

    The total is the first value on the last line, e.g. `1,204`, `8.2 MiB` or `2.8 s (0 ms, 316 ms, 949 ms)`.
    """
    number = (
        f"try_cast(nullif(replace({_metric_part(text, 1)}, ','), '') AS decimal(28, 9))"
    )
    factors = ", ".join(
        f"'{unit}', {factor}L"
        for unit, factor in {"": 1, **BYTE_UNITS, **TIME_UNITS}.items()
    )
    factor = f"CAST(map({factors})[{_metric_part(text, 2)}] AS decimal(13, 0))"
    return f"try_cast(round({number} * {factor}) AS bigint)"


def parse_metric_unit(text: str) -> str:
    """Return the metric's unit: 'bytes', 'ms' or 'count'. Only meaningful when `parse_metric_value` is non-null."""
    suffix = _metric_part(text, 2)
    return f"CASE right({suffix}, 1) WHEN '' THEN 'count' WHEN 'B' THEN 'bytes' ELSE 'ms' END"
