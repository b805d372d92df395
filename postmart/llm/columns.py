"""Array expressions that run in near-linear time in the size of a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values`` with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2.0, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return bind(values, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each (start, end) span of code point offsets."""

    def extract(chars: Column, span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return F.array_join(F.slice(chars, start.cast("int"), length.cast("int")), "")

    return bind(
        F.split(text, ""),
        lambda chars: F.transform(spans, lambda span: extract(chars, span)),
    )
