"""Checks for missing and non-finite values, and helpers for building column expressions."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain spaces, dots and brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_names(
    names: Iterable[str], fold: Callable[[str], str] = str.lower
) -> list[str]:
    """Suffix duplicate names with ``.1``, ``.2``, etc., using ``fold`` as the comparison key."""
    names_by_key = {}
    for name in names:
        candidates = chain([name], (f"{name}.{suffix}" for suffix in count(1)))
        unique_name = next(
            candidate for candidate in candidates if fold(candidate) not in names_by_key
        )
        names_by_key[fold(unique_name)] = unique_name
    return list(names_by_key.values())


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)


def all_finite(column_names: Iterable[str]) -> Column:
    return all_of(is_finite(column(name)) for name in column_names)


def any_missing(column_names: Iterable[str]) -> Column:
    """Check whether any of the given floating-point columns is null or NaN."""
    return any_of(
        value.isNull() | F.isnan(value) for value in map(column, column_names)
    )


def any_infinite(column_names: Iterable[str]) -> Column:
    return any_of(F.abs(column(name)).eqNullSafe(math.inf) for name in column_names)


def is_sampled(row_hash: Column, fraction: float) -> Column:
    """Return true for about ``fraction`` of 64-bit hashes, to sample independently of row order."""
    return row_hash <= min(int(2**64 * fraction), 2**64 - 1) - 2**63


def first_matching_case(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the name of the first case whose condition is true."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    name_arrays = [
        F.when(condition, F.array(F.lit(name))).otherwise(F.array())
        for name, condition in conditions.items()
    ]
    return F.concat(F.array().cast("array<string>"), *name_arrays)


def build_struct(**fields: Column | str | float | None) -> Column:
    """Build a struct from named fields, wrapping Python values as literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
