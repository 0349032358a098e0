"""Declarative schemas for JSON documents.

A `Shape` provides the DDL schema for `from_json` and maps source fields to column names, so the field
names in Spark event logs and API responses are declared only once. A value of the wrong type is parsed
as null. A numeric array containing any non-numeric element is parsed as null in its entirety.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from runprism.functions.columns import let, literal, literals

# Accept only standard JSON, and raise the nesting limit to support deeply nested query plans.
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": "100000",
}
_OPTIONS = f"map({', '.join(literals(option) for option in _READ_OPTIONS.items())})"
_END_MARKER = uuid.uuid4().hex


@dataclass(frozen=True)
class Scalar:
    """A scalar value parsed by `from_json` with no further conversion."""

    ddl: str

    def read(self, value: str) -> str:
        return value


class Text:
    """A JSON string, parsed as a variant because a string column would accept any JSON type."""

    ddl = "variant"

    def read(self, value: str) -> str:
        return (
            f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"
        )


@dataclass(frozen=True)
class ListOf:
    element: Shape

    @property
    def ddl(self) -> str:
        return f"array<{self.element.ddl}>"

    def read(self, value: str) -> str:
        element_expr = self.element.read("element")
        return (
            value
            if element_expr == "element"
            else f"transform({value}, element -> {element_expr})"
        )


@dataclass(frozen=True)
class EntriesOf:
    """A JSON object with arbitrary keys, parsed as (key, value) structs in document order, including duplicates."""

    value: Shape

    @property
    def ddl(self) -> str:
        return f"map<string, {self.value.ddl}>"

    def read(self, value: str) -> str:
        entries = f"map_entries({value})"
        if isinstance(self.value, Text):
            is_string_or_null = (
                "coalesce(schema_of_variant(entry.value), 'VOID') IN ('STRING', 'VOID')"
            )
            entries = f"filter({entries}, entry -> {is_string_or_null})"
        entry_expr = (
            f"named_struct('key', entry.key, 'value', {self.value.read('entry.value')})"
        )
        return f"transform({entries}, entry -> {entry_expr})"


class Record:
    """A JSON object with fields declared as `column_name=("Path/To/Field", schema)`."""

    def __init__(self, **fields: tuple[str, Shape]):
        self.fields = fields

    @property
    def ddl(self) -> str:
        json_fields: dict[str, Shape] = {}
        for name, (path, schema) in self.fields.items():
            json_key, _, subpath = path.partition("/")
            if subpath:
                json_fields.setdefault(json_key, Record()).fields[name] = (
                    subpath,
                    schema,
                )
            else:
                json_fields[json_key] = schema
        return f"struct<{', '.join(f'`{json_key}`: {schema.ddl}' for json_key, schema in json_fields.items())}>"

    def columns(self, document: str) -> dict[str, str]:
        """Return the SQL expression that extracts each declared column from a parsed `document`."""
        return {
            name: schema.read(f"{document}.`{path.replace('/', '`.`')}`")
            for name, (path, schema) in self.fields.items()
        }

    def read(self, value: str) -> str:
        struct_args = ", ".join(
            f"'{name}', {column}" for name, column in self.columns(value).items()
        )
        return f"IF({value} IS NULL, NULL, named_struct({struct_args}))"


Shape = Scalar | Text | ListOf | EntriesOf | Record

TEXT = Text()
BOOLEAN = Scalar("boolean")
INT = Scalar("int")
LONG = Scalar("bigint")
DOUBLE = Scalar("double")
RAW_JSON = Scalar("string")


def parse(text: str, schema: Shape) -> str:
    """Parse `text` as JSON using `schema`. Parsing is permissive, so truncated input can yield partial results."""
    return f"from_json({text}, '{schema.ddl}', {_OPTIONS})"


def parse_complete(text: str, schema: Record | Scalar) -> str:
    """Like `parse`, but return null unless `text` is exactly one complete JSON value.

    `from_json` ignores anything after the first value. Wrapping the input as the first element of a two-element
    array makes trailing or missing characters invalidate the array. The second element is a random sentinel that
    the input cannot forge. `schema` must be able to hold it, so it must be RAW_JSON or a record whose first
    field is TEXT.
    """
    sentinel = _END_MARKER
    parsed_sentinel = "get(pair, 1)"
    if isinstance(schema, Record):
        name, (json_key, _) = next(iter(schema.fields.items()))
        sentinel = {json_key: sentinel}
        parsed_sentinel = schema.columns(parsed_sentinel)[name]
    pair = parse(
        f"concat('[', {text}, {literal(f',{json.dumps(sentinel)}]')})", ListOf(schema)
    )
    return let(
        "pair",
        pair,
        f"IF(array_size(pair) = 2 AND {parsed_sentinel} = '{_END_MARKER}', get(pair, 0), NULL)",
    )
