"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    get,
    length,
    lit,
    sequence,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def binary_search(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array, using binary search."""

    def advance(position: Column, bit: Column) -> Column:
        candidate = position + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            position
        )

    highest_bit = length(F.bin(array_size(sorted_array))) - 1
    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance)
