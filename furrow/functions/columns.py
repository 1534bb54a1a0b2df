"""Small general-purpose column expressions."""

import math
import operator
from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first unused name among `name`, `name_2`, `name_3` and so on. Case-insensitive, like Spark."""
    existing_lower = {existing.lower() for existing in existing_names}
    candidates = (name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1))
    return next(
        candidate for candidate in candidates if candidate.lower() not in existing_lower
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since sensors use both for missing values."""
    return F.nanvl(column, F.lit(None))


def cast_to_string(column: Column, data_type: DataType) -> Column:
    """Cast a column of any type to string, converting nested types to JSON and NaN to null."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(column)
    return (
        nan_to_null(column)
        if isinstance(data_type, (FloatType, DoubleType))
        else column
    ).cast("string")


def is_finite(column: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN, which Spark orders above infinity, and null for null."""
    return F.abs(column) < math.inf


def finite_or(column: Column, fallback: Column | float | None) -> Column:
    """Return `column` where it is finite, otherwise `fallback`."""
    return F.when(is_finite(column), column).otherwise(fallback)


def clamp(column: Column, limit: float) -> Column:
    """Clamp `column` to the range `[-limit, limit]`, preserving nulls."""
    return F.when(column > limit, limit).when(column < -limit, -limit).otherwise(column)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, on a scale of 0 to 100."""
    return F.try_divide(part * 100.0, total)
