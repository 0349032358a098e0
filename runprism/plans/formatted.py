"""Parsing of plans printed in Spark's `formatted` mode, the default for `spark.sql.ui.explainMode`.

This mode prints a tree of lines such as `+- * Filter (3)`, followed by one numbered detail block per
node. The text analyses expect details on the node's own line, so the ones they need are inlined there.
"""

from runprism.functions.columns import let, literal

_DETAILS_NUMBER = literal(r"\A\n*\((\d+)\) ")
_TREE_LINE = literal(r"\A([ :+-]*+)(?:[*^] )?(.*?) \((\d+)\)(?:, Statistics\(.*)?\z")
_PUSHED_COLUMN = literal(r"(?U)\((\w+)[,)]")
_ATTRIBUTE = literal(r"(?U)(?<!\w)(\w++#\d+)")
_OUTPUT = r"Output(?: \[\d+\])?"
_CONDITION = "(?:Condition|Arguments)"
_SOURCE_FILTERS = literal(r"(?d)\[filters=.*")


def _extract_detail(label: str, details: str = "step.details") -> str:
    pattern = literal(rf"(?md)^{label} ?: (.*)")
    return f"coalesce(regexp_extract({details}, {pattern}), '')"


def _data_filters() -> str:
    """Build an expression listing the columns that a scan is filtered on.

    A scan's detail block shows only pushed-down filters, but its parent Filter may reference more of its output columns.
    """
    parent = "get(steps, place - IF(endswith(get(steps, place - 1).node, 'ColumnarToRow'), 2, 1))"
    condition = f"IF(startswith(above.node, 'Filter'), {_extract_detail(_CONDITION, 'above.details')}, NULL)"
    pushed_columns = f"transform(regexp_extract_all({_extract_detail('PushedFilters')}, {_PUSHED_COLUMN}), name -> name || '#')"
    filter_columns, output_columns = (
        f"regexp_extract_all({text}, {_ATTRIBUTE})"
        for text in (let("above", parent, condition), _extract_detail(_OUTPUT))
    )
    return f"concat_ws(', ', {pushed_columns}, array_intersect({filter_columns}, {output_columns}))"


def _lookup_details(node_number: str) -> str:
    """Build an expression that looks up a node's detail block in `numbered`.

    Spark numbers the blocks sequentially from 1, so a linear search is only needed when the numbering has gaps.
    """
    expected_index = "try_cast(number AS int) - 1"
    fallback_index = "int(array_position(numbered.number, number)) - 1"
    index = f"IF(get(numbered, {expected_index}).number = number, {expected_index}, {fallback_index})"
    return let(
        "number", node_number, f"IF(number = '', NULL, get(numbered, {index}).part)"
    )


def with_inline_details(plan_text: str) -> str:
    """Build an expression that inlines filter, scan and exchange details into the tree lines of `plan_text`.

    A plan without numbered detail blocks already has its details inline and is returned unchanged.
    """
    node_description = f"""CASE
        WHEN step.node IN ('Filter', 'FilterExecTransformer') THEN concat(step.node, ' ', {_extract_detail(_CONDITION)})
        WHEN step.node IN ('Exchange', 'ColumnarExchange') THEN concat(step.node, ' ', {_extract_detail("Arguments")})
        WHEN startswith(step.node, 'Scan hive ') THEN step.node
        WHEN split_part(step.node, ' ', 1) IN ('Scan', 'ScanTransformer') THEN concat(
            'File', step.node, '[] DataFilters: [', {_data_filters()},
            '], PartitionFilters: [', translate({_extract_detail("PartitionFilters")}, '[]', ''), ']')
        WHEN startswith(step.node, 'BatchScan ')
            THEN concat_ws(' ', step.node || '[]', regexp_extract(step.details, {_SOURCE_FILTERS}, 0))
        ELSE step.node END"""
    indent, node, node_number = (
        f"regexp_extract(line, {_TREE_LINE}, {group})" for group in (1, 2, 3)
    )
    tree_lines = "split(array_join(filter(paragraphs, each -> each.number = '').part, '\\n'), '\\n')"
    step = f"struct(line AS line, {indent} AS indent, {node} AS node, {_lookup_details(node_number)} AS details)"
    steps = let(
        "numbered",
        "filter(paragraphs, each -> each.number != '')",
        f"transform({tree_lines}, line -> {step})",
    )
    lines = f"transform(steps, (step, place) -> IF(step.node = '', step.line, step.indent || {node_description}))"
    block = f"struct(regexp_extract(part, {_DETAILS_NUMBER}) AS number, part AS part)"
    blocks = f"transform(split({plan_text}, '\\n\\n'), part -> {block})"
    inlined_lines = let("paragraphs", blocks, let("steps", steps, lines))
    return f"IF(contains({plan_text}, '\\n\\n(1) '), array_join({inlined_lines}, '\\n'), {plan_text})"
