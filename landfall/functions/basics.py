"""Common helpers shared by the other column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def is_true(condition: Column | str) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def or_default(value: Column | str, default: object) -> Column:
    """Return `value`, replacing null with the literal `default`."""
    return F.coalesce(value, F.lit(default))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding toward positive infinity."""
    return F.negative(floor_div(F.negative(value), divisor))


def integer_range(start: Column, stop: Column) -> Column:
    """Return a possibly empty array of the integers from `start` (inclusive) to `stop` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a select expression that the optimizer cannot inline into downstream filters.

    Predicate pushdown inlines projected expressions into filters, which would parse a payload once
    per reference. Filters are never pushed below the generator that produces their input.
    """
    return F.explode(F.array(value))
