"""Export query plans as text, JSON and Graphviz documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.functions.columns import literal, literals, named_exprs, with_columns
from runprism.plans import graph, text
from runprism.sinks.documents import path_segment, write_documents
from runprism.sinks.exports import export
from runprism.tables import EXECUTION_KEY, RUN_KEY

# The graph, node and edge attributes at the top of every DOT document.
DOT_STYLE = (
    "rankdir=TB;",
    'node [shape=box, style="rounded,filled", fillcolor="#e8f4fd", fontname="Helvetica", fontsize=10];',
    'edge [color="#666666"];',
)
MAX_LABEL_LENGTH = 80

_RUN_FOLDER = f"concat_ws('/', {path_segment('app_id')}, {path_segment('attempt_id')})"


def dot_documents(executions_df: DataFrame) -> DataFrame:
    """Render each execution's plan graph as Graphviz DOT in the `dot_text` column."""
    quote = literal('"')
    escaped_quote = literal('\\"')
    name = f"replace(coalesce(node.node_name, concat('node_', node.node_id)), {quote}, {escaped_quote})"
    label = f"IF(length({name}) > {MAX_LABEL_LENGTH}, concat(left({name}, {MAX_LABEL_LENGTH - 3}), '...'), {name})"
    dot_expr = f"""concat_ws('\\n',
        concat('digraph "SQL ', execution_id, '" {{'),
        {literals(f"  {line}" for line in DOT_STYLE)},
        '',
        transform(nodes, node -> concat('  n', node.node_id, ' [label="', {label}, ' (#', node.node_id, ')"];')),
        '',
        array_distinct(transform(edges, edge -> concat('  n', edge.from_id, ' -> n', edge.to_id, ';'))),
        '}}')"""
    return graph.graphs(executions_df).select(
        *EXECUTION_KEY, *named_exprs(dot_text=dot_expr)
    )


def write_dot(executions_df: DataFrame, folder: str) -> None:
    """Write `app_id=<app>/attempt_id=<attempt>/<execution>.dot` documents."""
    path = f"concat({_RUN_FOLDER}, '/', execution_id, '.dot')"
    write_documents(
        with_columns(dot_documents(executions_df), path=path), "dot_text", folder
    )


def write_texts(
    executions_df: DataFrame, folder: str, views: Sequence[str] = text.VIEWS
) -> None:
    """Write `app_id=<app>/attempt_id=<attempt>/<execution>-<view>.txt` documents."""
    path = f"concat({_RUN_FOLDER}, '/', execution_id, '-', plan_view, '.txt')"
    write_documents(
        with_columns(text.views(executions_df, views).drop("sections"), path=path),
        "plan_text",
        folder,
    )


def write_json(
    executions_df: DataFrame, folder: str, views: Sequence[str] = text.VIEWS
) -> None:
    """Write one JSON document per execution and view, as JSON Lines."""
    documents_df = text.views(executions_df, views).select(
        *RUN_KEY,
        *named_exprs(
            view="plan_view",
            executionId="execution_id",
            isAdaptive="is_adaptive",
            sectionCount="section_count",
            plan="plan_text",
        ),
        "sections",
    )
    export(documents_df, folder, "json")
