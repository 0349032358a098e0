"""Parse plan text to extract adaptive plan sections, operators, filter conditions, scans and shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.functions.arrays import length
from runprism.functions.columns import let, literal, literals, named_exprs, with_columns
from runprism.operators.fence import optimizer_barrier
from runprism.operators.filters import validate_choice
from runprism.tables import EXECUTION_KEY

VIEWS = ("full", "initial", "final")

# A marker line such as `+- == Final Plan ==` starts a section. The pattern must not match across newlines.
_BLANKS = r"[^\S\n]*"
_MARKER = rf"=={_BLANKS}(Initial|Final) Plan{_BLANKS}=="
_TOP_LEVEL_INDENT = rf"\+?-?{_BLANKS}"
_ANY_INDENT = r"[ :+-]*+"

# The prefix before an operator name: tree-drawing characters and an optional codegen stage ID such as `*(2) `.
_LINE_START = rf"(?md)^{_ANY_INDENT}(?:\*\(\d+\) )?"
_OPERATOR = literal(rf"{_LINE_START}([A-Za-z0-9]+)")
_CONDITION = literal(rf"{_LINE_START}Filter(?:ExecTransformer)? (.*)")
_SCAN = literal(rf"{_LINE_START}FileScan(?:Transformer)? [^ \n]+ ([^\[\n]*\[.*)")
_FILTER_LIST = literal(r"(?:Data|Partition)Filters: \[([^\]]*)")
_COLUMN = literal(r"(?U)(?<!\w)(\w++)#")
_BATCH_SCAN = literal(rf"{_LINE_START}BatchScan (.*)")
_SOURCE_FILTERS = literal(r"(?d)\[filters=(.*?), groupedBy=")
_QUOTED_TEXT = literal("'[^']*'")
_ICEBERG_WRITE = literal(r"IcebergWrite\(table=([^,]*),")
_WHOLE_LINE = literal(rf"(?md)^({_ANY_INDENT})(?:\*\(\d+\) )?([A-Za-z0-9]+)(.*)")
_SHUFFLE_KEYS = literal(r"(?d)\A hashpartitioning\((.*), \d+\)")


def _with_sections(executions: DataFrame, nested: bool = False) -> DataFrame:
    """Return each execution's `full_text` and `sections`, an array of (kind, text) structs."""
    marker = (_ANY_INDENT if nested else _TOP_LEVEL_INDENT) + _MARKER
    split_pattern = literal(rf"\n(?={marker})")
    header_pattern = literal(rf"\A{marker}")
    kind = f"lower(regexp_extract(piece, {header_pattern}, 1))"
    segments = f"transform(split(full_text, {split_pattern}), piece -> struct({kind} AS kind, piece AS text))"
    plan_texts = executions.select(
        *EXECUTION_KEY, *named_exprs(full_text="coalesce(plan_description, '')")
    )
    return optimizer_barrier(
        with_columns(
            plan_texts, sections=f"filter({segments}, piece -> piece.kind != '')"
        )
    )


def _section_texts(kind: str) -> str:
    return f"filter(sections, section -> section.kind = {kind}).text"


def _view_text(view: str) -> str:
    """Build an expression that joins the sections matching `view` with blank lines, falling back to the full text."""
    return (
        f"coalesce(nullif(array_join({_section_texts(view)}, '\\n\\n'), ''), full_text)"
    )


_NUMBERED_SECTIONS = """transform(sections, (section, place) -> struct(
    section.kind AS kind,
    bigint(size(filter(slice(sections.kind, 1, place + 1), other -> other = section.kind))) AS ordinal,
    section.text AS text))"""


def sections(executions: DataFrame, nested: bool = False) -> DataFrame:
    """Return one row per initial or final plan section. If `nested`, also split on indented subquery markers."""
    return (
        _with_sections(executions, nested)
        .selectExpr(*EXECUTION_KEY, f"inline({_NUMBERED_SECTIONS})")
        .select(
            *EXECUTION_KEY,
            "kind",
            "ordinal",
            *named_exprs(
                line_count="octet_length(text) - octet_length(replace(text, '\\n')) + 1L",
                section_text="text",
            ),
        )
    )


def views(executions: DataFrame, view_names: Sequence[str] = VIEWS) -> DataFrame:
    """Return one row per execution and plan view. The full view also includes the numbered `sections`."""
    selected_views = dict.fromkeys(
        validate_choice(name, VIEWS, "view") for name in view_names
    )
    return (
        _with_sections(executions)
        .selectExpr("*", f"explode(array({literals(selected_views)})) AS plan_view")
        .select(
            *EXECUTION_KEY,
            "plan_view",
            *named_exprs(
                plan_text=_view_text("plan_view"),
                section_count=length("sections"),
                is_adaptive="size(sections) > 0",
                sections=f"IF(plan_view = 'full', {_NUMBERED_SECTIONS}, NULL)",
            ),
        )
    )


def adaptive_changes(executions: DataFrame) -> DataFrame:
    """Summarize AQE plan changes for executions that have both an initial and a final plan."""

    def extract_operators(kind: str) -> str:
        return f"flatten(transform({_section_texts(literal(kind))}, text -> regexp_extract_all(text, {_OPERATOR})))"

    operator_predicates = {
        "merge_joins": "operator = 'SortMergeJoin'",
        "broadcast_joins": "startswith(operator, 'BroadcastHashJoin')",
        "exchanges": "operator IN ('Exchange', 'ColumnarExchange')",
    }
    count_exprs = {
        f"{kind}_{category}": length(f"filter({kind}, operator -> {predicate})")
        for category, predicate in operator_predicates.items()
        for kind in ("initial", "final")
    }
    operator_counts = (
        _with_sections(executions)
        .filter(
            "array_contains(sections.kind, 'initial') AND array_contains(sections.kind, 'final')"
        )
        .select(
            *EXECUTION_KEY,
            *named_exprs(
                initial=extract_operators("initial"), final=extract_operators("final")
            ),
        )
        .select(
            *EXECUTION_KEY,
            *named_exprs(
                **count_exprs,
                adaptive_reads=length(
                    "filter(final, operator -> operator = 'AQEShuffleRead')"
                ),
            ),
        )
    )
    join_switched = "final_merge_joins < initial_merge_joins AND final_broadcast_joins > initial_broadcast_joins"
    return with_columns(
        operator_counts,
        join_switched=join_switched,
        helped=f"({join_switched}) OR final_exchanges < initial_exchanges OR adaptive_reads > 0",
    )


def _extract_from_final_plan(pattern: str) -> str:
    return f"regexp_extract_all({_view_text(literal('final'))}, {pattern})"


def condition_lengths(executions: DataFrame) -> DataFrame:
    """Return the `lengths` of the distinct filter conditions in each execution's final plan."""
    lengths = f"transform(array_distinct({_extract_from_final_plan(_CONDITION)}), condition -> bigint(length(condition)))"
    return optimizer_barrier(
        _with_sections(executions).select(*EXECUTION_KEY, *named_exprs(lengths=lengths))
    )


def file_scans(executions: DataFrame) -> DataFrame:
    """Return one row per file scan in each final plan, with its table name and lowercased filter columns."""
    filters = f"lower(array_join(regexp_extract_all(scan, {_FILTER_LIST}), ' '))"
    return (
        _with_sections(executions)
        .selectExpr(
            *EXECUTION_KEY, f"explode({_extract_from_final_plan(_SCAN)}) AS scan"
        )
        .select(
            *EXECUTION_KEY,
            *named_exprs(
                table_name="substring_index(scan, '[', 1)",
                filter_columns=f"regexp_extract_all({filters}, {_COLUMN})",
            ),
        )
    )


def batch_scans(executions: DataFrame) -> DataFrame:
    """Like `file_scans`, but for DataSource V2 scans that list their filters. String literals are ignored."""
    runtime_filters = f"regexp_extract(scan, {literal('(?d)RuntimeFilters:(.*)')})"
    filters_without_literals = (
        f"regexp_replace({filters}, {_QUOTED_TEXT}, ' ')"
        for filters in (f"regexp_extract(scan, {_SOURCE_FILTERS})", runtime_filters)
    )
    tokens = f"regexp_extract_all(concat_ws(' ', {', '.join(filters_without_literals)}), '([A-Za-z0-9_]+)')"
    return (
        _with_sections(executions)
        .selectExpr(
            *EXECUTION_KEY, f"explode({_extract_from_final_plan(_BATCH_SCAN)}) AS scan"
        )
        .filter(f"scan RLIKE {_SOURCE_FILTERS}")
        .select(
            *EXECUTION_KEY,
            *named_exprs(
                table_name="substring_index(scan, '[', 1)",
                filter_columns=f"transform({tokens}, w -> lower(w))",
            ),
        )
    )


def rewritten_tables(executions: DataFrame) -> DataFrame:
    """Return the `table_name` of each execution's first Iceberg write, or '' if there is none."""
    table_name = f"regexp_extract({_view_text(literal('final'))}, {_ICEBERG_WRITE})"
    return _with_sections(executions).select(
        *EXECUTION_KEY, *named_exprs(table_name=table_name)
    )


def hash_shuffles(executions: DataFrame) -> DataFrame:
    """Return one row per hash-partitioned shuffle in each final plan, with its `shuffle_keys`.

    `is_redundant` is true if the input comes from a shuffle on the same keys with no other exchange in between.
    Each section is traversed in a single pass, with the current line's ancestor exchanges on the `above` stack.
    """
    indent, operator, detail = (
        f"regexp_extract(line, {_WHOLE_LINE}, {group})" for group in (1, 2, 3)
    )
    shuffle_keys = f"""IF({operator} IN ('Exchange', 'ColumnarExchange') AND {detail} RLIKE {_SHUFFLE_KEYS},
                  regexp_extract({detail}, {_SHUFFLE_KEYS}), NULL)"""
    nodes = f"""transform(regexp_extract_all(section, {_WHOLE_LINE}, 0), (line, place) -> struct(
        place AS place, length({indent}) AS depth, endswith({operator}, 'Exchange') AS is_exchange, {shuffle_keys} AS keys))"""
    next_state = let(
        "above",
        "filter(walk.above, other -> other.depth < step.depth)",
        """struct(IF(step.is_exchange, array_prepend(above, step), above) AS above,
                  IF(get(above, 0).keys = step.keys, array_append(walk.found, above[0].place), walk.found) AS found)""",
    )
    initial_state = "struct(filter(steps, step -> false) AS above, CAST(array() AS array<int>) AS found)"
    split_pattern = literal(rf"\n(?={_TOP_LEVEL_INDENT}{_MARKER})")
    nodes_type = (
        "array<struct<place: int, depth: int, is_exchange: boolean, keys: string>>"
    )
    return (
        _with_sections(
            executions.filter("contains(plan_description, ' hashpartitioning(')")
        )
        .selectExpr(
            *EXECUTION_KEY,
            f"explode(split({_view_text(literal('final'))}, {split_pattern})) AS section",
        )
        .selectExpr(
            *EXECUTION_KEY, f"explode(array(CAST({nodes} AS {nodes_type}))) AS steps"
        )
        .selectExpr(
            "*",
            f"aggregate(steps, {initial_state}, (walk, step) -> {next_state}).found AS redundant",
        )
        .selectExpr(
            *EXECUTION_KEY,
            "redundant",
            "inline(filter(steps, step -> step.keys IS NOT NULL))",
        )
        .select(
            *EXECUTION_KEY,
            *named_exprs(
                shuffle_keys="keys", is_redundant="array_contains(redundant, place)"
            ),
        )
    )
