"""Array expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark may re-evaluate it in lambdas."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative ``combine`` function.

    Takes O(log n) passes, doubling the stride on each pass.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        strides = transform(passes, lambda pass_index: F.pow(2, pass_index).cast("int"))
        return aggregate(strides, array, scan_step)

    return evaluate_once(values, scan)
