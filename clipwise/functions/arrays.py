"""Column expressions for arrays and dense vectors."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    collect_list,
    concat,
    exists,
    lit,
    named_struct,
    sort_array,
    split,
    sqrt,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    An expression referenced directly in a higher-order function's lambda would be re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def array_literal(values: Iterable[float | str], element_type: str) -> Column:
    """Build an array literal of numbers or single words, cast to the SQL type ``element_type``.

    The values are passed as one string because ``F.lit`` would make a JVM call per value.
    """
    return array_remove(split(lit(" ".join(map(str, values))), " "), "").cast(
        f"array<{element_type}>"
    )


def zeros(size: int) -> Column:
    return array_repeat(lit(0.0), size)


def coalesce_empty(values: Column | str) -> Column:
    return coalesce(values, array())


def take_first(values: Column | str, count: int) -> Column:
    """Return up to the first ``count`` elements, or an empty array if the input is null."""
    return F.slice(coalesce_empty(values), 1, count)


def resize_vector(vector: Column | str, size: int) -> Column:
    """Truncate or zero-pad ``vector`` to ``size`` elements."""
    return F.slice(concat(coalesce_empty(vector), zeros(size)), 1, size)


def has_size(vector: Column | str, size: int) -> Column:
    """Return whether ``vector`` has exactly ``size`` elements (false if it is null)."""
    return array_size(vector).eqNullSafe(size)


def is_nonzero(vector: Column | str) -> Column:
    return exists(vector, lambda value: value != 0)


def norm(vector: Column | str) -> Column:
    """Return the L2 norm of ``vector``."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector: Column) -> Column:
    """Scale ``vector`` to unit L2 norm. Zero vectors are returned unchanged."""

    def divide_by_norm(values: Column) -> Column:
        return bind(
            norm(values),
            lambda n: when(n > 0, transform(values, lambda v: v / n)).otherwise(values),
        )

    return bind(vector, divide_by_norm)


def collect_by_rank(value: Column | str) -> Column:
    """Aggregate the rows of a top-k list into an array of ``value``, ordered by ``rank_no``."""
    entry = named_struct(lit("rank_no"), "rank_no", lit("value"), value)
    return sort_array(collect_list(entry))["value"]
