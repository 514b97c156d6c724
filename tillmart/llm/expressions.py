"""Array expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it at every reference, even inside a loop.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an associative operation in O(n log n).

    Building the result by appending to an array would be O(n^2).
    """
    exponents = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return F.aggregate(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        scan_step,
    )


def extent(text: Column) -> Column:
    """Pack a text's code point and byte lengths into one bigint, so a single sum computes both offsets."""
    return F.shiftleft(F.length(text).cast("bigint"), 32) + F.octet_length(text)


def ends(segments: Column) -> Column:
    """Return the end offset of each consecutive text segment as a cumulative :func:`extent`."""
    return prefix_scan(F.transform(segments, extent), lambda left, right: left + right)


def code_point_count(packed_extent: Column) -> Column:
    """Extract the code point count from an :func:`extent`."""
    return F.shiftright(packed_extent, 32).cast("int")


def byte_count(packed_extent: Column) -> Column:
    """Extract the byte count from an :func:`extent`."""
    return packed_extent.bitwiseAND(0xFFFFFFFF).cast("int")


def cut(encoded: Column, start: Column, end: Column) -> Column:
    """Return the substring between two byte offsets. Slicing by code point would rescan from the start every time."""
    return F.substring(encoded, start + 1, end - start).cast("string")
