"""SQL expressions for rendering Markdown."""

from collections.abc import Mapping

from runprism.functions.columns import literal, format_template

_LINE_BREAKS = literal(r"\R+")
_ESCAPED_PIPE = literal(r"\|")


def escape_inline(text: str) -> str:
    """Replace line breaks with spaces and escape pipes so `text` is safe inline or in a table cell."""
    return f"replace(regexp_replace({text}, {_LINE_BREAKS}, ' '), '|', {_ESCAPED_PIPE})"


def _join_texts(texts: str, separator: str, if_empty: str, header: str = "") -> str:
    joined = f"nullif(array_join({texts}, {literal(separator)}), '')"
    return f"coalesce(concat({literal(header)}, {joined}), {literal(if_empty)})"


def blocks(texts: str, if_empty: str) -> str:
    """Join an array of strings, separating them with blank lines."""
    return _join_texts(texts, "\n\n", if_empty)


def numbered_list(texts: str, if_empty: str) -> str:
    return _join_texts(
        f"transform({texts}, (text, place) -> concat(place + 1, '. ', text))",
        "\n",
        if_empty,
    )


def table(rows: str, columns: Mapping[str, str], if_empty: str) -> str:
    """Render the `rows` array as a Markdown table. `columns` maps each header to a SQL expression over `row`."""
    header = f"| {' | '.join(columns)} |\n|{' --- |' * len(columns)}\n"
    row_expr = format_template(f"|{' {} |' * len(columns)}", *columns.values())
    return _join_texts(f"transform({rows}, row -> {row_expr})", "\n", if_empty, header)
