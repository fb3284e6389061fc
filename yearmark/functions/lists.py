"""Column expressions for arrays."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_size(items: Column | str) -> Column:
    """Return the array size, including duplicates and nulls, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def joined(items: Column | str, separator: str = ",") -> Column:
    """Join an array's non-null elements, or convert a scalar to a string. Null input returns ''."""
    return F.concat_ws(separator, items)


def without(items: Column | str, excluded: Collection[str]) -> Column:
    """Remove the `excluded` values from an array, preserving order and duplicates."""
    return F.filter(items, lambda item: ~item.isin(list(excluded)))


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def tally(items: Column) -> Column:
    """Count each distinct non-null element of an array, returning (item, n) structs sorted by item."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = F.transform(
            sorted_items,
            lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
        )
        return let(
            F.array_compact(run_ends),
            lambda ends: F.transform(
                ends,
                lambda end, i: F.struct(
                    sorted_items[end].alias("item"),
                    (end - F.coalesce(F.get(ends, i - 1), F.lit(-1))).alias("n"),
                ),
            ),
        )

    return let(F.sort_array(F.array_compact(items)), run_length_encode)
