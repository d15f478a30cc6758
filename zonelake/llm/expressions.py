"""Building blocks for array expressions that must stay linear in the length of a text."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A column that is merely named inside a lambda can be computed anew for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct_once(record: Column) -> Column:
    """The fields of a costly struct as columns. Filters on them are not pushed into the struct."""
    return F.inline(F.array(record))


def total(numbers: Column) -> Column:
    """The sum of an array of integers; 0 if it is empty."""
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda so_far, number: so_far + number
    )


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array of integers."""
    return prefix_scan(numbers, operator.add)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each non-negative integer combined with all before it, in a logarithmic number of passes."""

    def with_earlier(values: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            values, lambda x, i: combine(x, F.zeroifnull(F.get(values, i - reach)))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, with_earlier)

    return let(numbers.cast("array<bigint>"), scan)
