"""Run configuration properties. Pairs with a null key or value are ignored; duplicate keys use the last value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runprism.functions.arrays import last_per_key
from runprism.functions.columns import literal
from runprism.operators.filters import validate_choice
from runprism.tables import RUN_KEY
from runprism.telemetry import Telemetry

# SQL expressions for the [key, value] pairs in each section of the environments table.
SECTIONS = {
    "runtime": """array(array('Java Version', coalesce(runtime.java_version, '')),
                        array('Java Home', coalesce(runtime.java_home, '')),
                        array('Scala Version', coalesce(runtime.scala_version, '')))""",
    "spark": "spark_properties",
    "hadoop": "hadoop_properties",
    "system": "system_properties",
    "metrics": "metrics_properties",
    "classpath": "classpath_entries",
}


def spark_property(key: str, default: str | None = None) -> str:
    """Build a SQL expression that looks up a Spark property in the environments table."""
    pairs = f"filter(spark_properties, pair -> get(pair, 0) = {literal(key)} AND get(pair, 1) IS NOT NULL)"
    value = f"get(try_element_at({pairs}, -1), 1)"
    return value if default is None else f"coalesce({value}, {literal(default)})"


def entries(pairs: str) -> str:
    """Build a SQL expression that converts an array of pairs to non-null (key, value) structs, deduplicated by key."""
    structs = f"transform({pairs}, pair -> struct(get(pair, 0) AS key, get(pair, 1) AS value))"
    return last_per_key(f"filter({structs}, entry -> entry.value IS NOT NULL)", "key")


def get_properties(
    telemetry: Telemetry, sections: Sequence[str] = tuple(SECTIONS)
) -> DataFrame:
    """Return configuration properties as one row per run, section and key."""
    selected_sections = dict.fromkeys(
        validate_choice(section, SECTIONS, "section") for section in sections
    )
    map_args = ", ".join(
        f"{literal(section)}, {SECTIONS[section]}" for section in selected_sections
    )
    return telemetry.environments.selectExpr(
        *RUN_KEY, f"explode(map({map_args})) AS (section, pairs)"
    ).selectExpr(
        *RUN_KEY,
        "section",
        f"inline({entries('pairs')}) AS (property_key, property_value)",
    )
