"""Parse event log lines into typed events.

The input has `file_path`, `line_no` and `line_text` columns. The `events_<n>_...` files in a folder
form one rolling log, identified by the folder; any other file is a standalone log. Lines within a log
are ordered by `position`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.eventlog.shapes import EVENT_SCHEMAS
from runprism.functions.columns import let, literal, literals, named_exprs, with_columns
from runprism.functions.json_shapes import TEXT, Record, parse, parse_complete

LINE_COLUMNS = ("log_id", "roll_no", "file_path", "line_no", "event_type", "line_text")

POSITION = "struct(roll_no, file_path, line_no)"
LINES_PER_CHUNK = 1024

# With this sort order, a scan for one event type can skip the others using Parquet statistics.
STORAGE_SORT_COLUMNS = ("event_type", "file_path", "line_no")

IS_REJECTED = "event_type IS NULL AND trim(line_text) != ''"

_ENVELOPE = Record(event_name=("Event", TEXT))
_ROLLED_FILE_PATTERN = literal(r"\Aevents_(\d+)_")
_UNICODE_ESCAPE = "\\u00"


def _roll_digits(path: str) -> str:
    return f"regexp_extract(substring_index({path}, '/', -1), {_ROLLED_FILE_PATTERN})"


def log_id_from_path(path: str) -> str:
    """Build a SQL expression for the ID of the log that the file at `path` belongs to."""
    folder_expr = (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )
    return f"IF({_roll_digits(path)} = '', {path}, {folder_expr})"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add `log_id`, `roll_no` and `event_type`.

    `event_type` is null unless the line is one complete JSON object with a string `Event` field. It is
    produced by a generator (`explode`) so that filters on it do not parse the line again.
    """
    event_name_expr = let(
        "envelope",
        parse_complete("line_text", _ENVELOPE),
        _ENVELOPE.columns("envelope")["event_name"],
    )
    event_type_expr = f"regexp_replace(substring_index({event_name_expr}, '.', -1), '^SparkListener', '')"
    return with_columns(
        lines_df.selectExpr("*", f"explode(array({event_type_expr})) AS event_type"),
        log_id=log_id_from_path("file_path"),
        roll_no=f"try_cast(concat('0', {_roll_digits('file_path')}) AS bigint)",
    )


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return non-blank lines that are not valid events, with the rejection `reason`."""
    reason_expr = f"""CASE WHEN NOT startswith(ltrim(line_text), '{{') THEN 'not a JSON object'
                      WHEN {parse_complete("line_text", _ENVELOPE)} IS NULL THEN 'cut off or malformed JSON'
                      ELSE 'no event name' END"""
    return with_columns(classified_df.filter(IS_REJECTED), reason=reason_expr).drop(
        "event_type"
    )


def read_events(
    classified_df: DataFrame,
    event_types: Sequence[str],
    *columns: str,
    keep_text: bool = False,
) -> DataFrame:
    """Parse events of the given types into `log_id`, `position`, `event_type`, their IDs and `columns`.

    Only these fields are parsed. A column is null for event types whose schema does not declare it.
    """
    schemas = {event_type: EVENT_SCHEMAS[event_type] for event_type in event_types}
    selected_cols = dict.fromkeys(
        [*(name for schema in schemas.values() for name in schema.ids), *columns]
    )
    merged_schema = Record(
        **{
            f"{event_type}.{name}": schema.fields[name]
            for event_type, schema in schemas.items()
            for name in selected_cols
            if name in schema.fields
        }
    )
    field_exprs = merged_schema.columns("document")

    def build_column_expr(name: str) -> str:
        exprs_by_type = {
            event_type: field_exprs[f"{event_type}.{name}"]
            for event_type in schemas
            if f"{event_type}.{name}" in field_exprs
        }
        if len(exprs_by_type) == len(schemas) and len(set(exprs_by_type.values())) == 1:
            return exprs_by_type[event_types[0]]
        return f"CASE event_type {' '.join(f'WHEN {event_type!r} THEN {expr}' for event_type, expr in exprs_by_type.items())} END"

    # A cheap substring prefilter avoids parsing most other lines. Only a Unicode escape could hide a type name.
    prefilter = " OR ".join(
        f"contains(line_text, {literal(text)})" for text in [*schemas, _UNICODE_ESCAPE]
    )
    has_ids = " OR ".join(
        " AND ".join(
            [
                f"event_type = '{event_type}'",
                *(f"{name} IS NOT NULL" for name in schema.ids),
            ]
        )
        for event_type, schema in schemas.items()
    )
    return (
        classified_df.filter(f"({prefilter}) AND event_type IN ({literals(schemas)})")
        .selectExpr(
            "*", f"explode(array({parse('line_text', merged_schema)})) AS document"
        )
        .select(
            "log_id",
            "event_type",
            *(["line_text"] if keep_text else []),
            *named_exprs(
                position=POSITION,
                **{name: build_column_expr(name) for name in selected_cols},
            ),
        )
        .filter(has_ids)
    )


def last_event_value(value: str, *event_types: str) -> str:
    """Build an aggregate expression for `value` from the group's last event of any of the given types."""
    return f"(max_by({value}, position) FILTER (WHERE event_type IN ({literals(event_types)})))"


def chunk_key(position: str) -> str:
    """Build a key for the chunk of up to `LINES_PER_CHUNK` consecutive lines at `position`; keys sort in log order."""
    return f"struct({position}.roll_no, {position}.file_path, {position}.line_no DIV {LINES_PER_CHUNK} AS part)"
