"""SQL expressions for null handling and deduplication of arrays within a single document."""

from runprism.functions.columns import let


def or_empty(array: str) -> str:
    return f"coalesce({array}, array())"


def length(array: str) -> str:
    """Return the array size as a bigint, or 0 if the array is null."""
    return f"bigint(coalesce(array_size({array}), 0))"


def id_set(*arrays: str) -> str:
    """Return the distinct non-null IDs across all arrays, sorted in ascending order."""
    return f"sort_array(array_distinct(array_compact(concat({', '.join(map(or_empty, arrays))}))))"


def first_per_key(structs: str, key: str) -> str:
    """Deduplicate an array of structs by `key`, keeping the first occurrence and preserving order.

    Structs with a null key are dropped, and the result is never null. Nearly all arrays have no
    duplicates and take a fast path that skips the search for first occurrences.
    """
    deduplicated = f"""IF(array_size(array_distinct(array_compact(items.{key}))) = array_size(items), items,
                    filter(items, (item, place) -> array_position(items.{key}, item.{key}) = place + 1))"""
    return or_empty(let("items", structs, deduplicated))


def last_per_key(structs: str, key: str) -> str:
    """Deduplicate like `first_per_key`, but keep the last occurrence of each key."""
    return f"reverse({first_per_key(f'reverse({structs})', key)})"
