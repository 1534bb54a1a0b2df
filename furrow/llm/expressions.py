"""Shared column expressions for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRIDE = 128


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), func)[0]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def utf8_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def optional_column(df: DataFrame, col_name: str, data_type: str) -> Column:
    """Return a column converted with `try_cast`, or typed nulls if it is missing from `df`."""
    return (F.col(col_name) if col_name in df.columns else F.lit(None)).try_cast(
        data_type
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so sums are computed in small chunks, each offset by the preceding running total.
    """

    def accumulate(values: Column, offset: Column) -> Column:
        initial = F.array(offset).cast("array<int>")
        return F.aggregate(
            values,
            initial,
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_STRIDE))
        return F.transform(starts, lambda start: F.slice(values, start, _STRIDE))

    def accumulate_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(accumulate(totals, F.lit(0)), 1, F.size(chunks))
        sums = F.zip_with(
            chunks,
            offsets,
            lambda chunk, offset: F.slice(accumulate(chunk, offset), 2, _STRIDE),
        )
        return F.flatten(sums)

    return evaluate_once(evaluate_once(numbers, split_into_chunks), accumulate_chunks)
