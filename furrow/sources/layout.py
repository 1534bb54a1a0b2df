"""Schema merging for files whose columns differ in order, number and type.

Each distinct pair of column name and type is read under its own *alias* (`slot_<n>`), which is null for rows from
files without that column. A *layout* then merges the aliased columns into the output columns.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import PySparkTypeError
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type

from furrow.functions.columns import cast_to_string, nan_to_null, make_unique_name
from furrow.functions.times import floor_div, from_epoch, zoned_to_instant
from furrow.schema import (
    BATCH,
    MEASURE_COLUMNS,
    NATIVE_TIME,
    READING_COLUMNS,
    READING_SCHEMA,
    AUXILIARY_COLUMNS,
    TEXT_MEASURES,
)

# "number" covers the numeric types that are neither integers nor 32- or 64-bit floats.
NUMERIC_FAMILIES = ("real", "integer", "number")

STORED_COLUMNS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "family": pa.string(), "field_json": pa.string()})
)

# Spark types used to read Parquet unsigned integers, keyed by bit width.
_UNSIGNED_TYPES = {
    8: ShortType(),
    16: IntegerType(),
    32: LongType(),
    64: DecimalType(20, 0),
}


class StoredColumn(NamedTuple):
    """A top-level column of a file: its name, its type family and the Spark field used to read it."""

    name: str
    family: str
    field_json: str

    @property
    def field(self) -> StructField:
        """The Spark field to read. Spark does not support nanosecond timestamps, so those are read as integers."""
        return StructField.fromJson(json.loads(self.field_json))

    @property
    def has_zone(self) -> bool:
        """Whether the column holds timezone-aware timestamps, which are already normalized to UTC."""
        return bool(self.field.metadata.get("has_zone"))


def get_stored_columns(schema: pa.Schema) -> list[StoredColumn]:
    """Return a `StoredColumn` for each field in a file's Arrow schema."""
    return [_to_stored_column(field.name, field.type) for field in schema]


# Cached because resolving a column's type costs more than decoding it in a small file, and most files share columns.
@lru_cache(maxsize=4096)
def _to_stored_column(name: str, declared: pa.DataType) -> StoredColumn:
    arrow_type = declared.value_type if pa.types.is_dictionary(declared) else declared
    metadata = (
        {"has_zone": True}
        if pa.types.is_timestamp(arrow_type) and arrow_type.tz
        else None
    )
    spark_field = StructField(name, _to_spark_type(arrow_type), metadata=metadata)
    return StoredColumn(name, _get_type_family(arrow_type), spark_field.json())


def _get_type_family(arrow_type: pa.DataType) -> str:
    if arrow_type in (pa.string(), pa.large_string(), pa.string_view()):
        return "text"
    if arrow_type in (pa.float32(), pa.float64()):
        return "real"
    if pa.types.is_integer(arrow_type):
        return "integer"
    if pa.types.is_decimal(arrow_type) or pa.types.is_floating(arrow_type):
        return "number"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else "other"


def _to_spark_type(arrow_type: pa.DataType) -> DataType:
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        return LongType()
    if pa.types.is_unsigned_integer(arrow_type):
        return _UNSIGNED_TYPES[arrow_type.bit_width]
    if pa.types.is_null(arrow_type):
        return IntegerType()
    if pa.types.is_float16(arrow_type):
        return FloatType()
    try:
        return (
            StringType()
            if pa.types.is_time(arrow_type)
            else from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
        )
    except PySparkTypeError:
        return StringType()


def assign_column_aliases(columns: Iterable[StoredColumn]) -> dict[StoredColumn, str]:
    """Assign a positional alias to each distinct stored column, in order of first appearance."""
    return {
        column: f"slot_{position}"
        for position, column in enumerate(dict.fromkeys(columns))
    }


def build_alias_schema(aliases: Mapping[StoredColumn, str]) -> StructType:
    """Build a Spark schema with one field per column alias."""
    return StructType(
        [StructField(alias, column.field.dataType) for column, alias in aliases.items()]
    )


class _ColumnSource(NamedTuple):
    """One of the source expressions merged into the output column `target`."""

    target: str
    values: Column
    data_type: DataType


Layout = Callable[[Mapping[StoredColumn, str]], list[Column]]


def merge_by_name_layout(aliases: Mapping[StoredColumn, str]) -> list[Column]:
    """Merge the files' columns by name. On a type conflict, widen numeric types and cast anything else to string.

    An integer or decimal that loses precision when widened is also preserved as a string in `_exact_<column name>`.
    """
    return _merge_sources(
        _decode_column(column, alias) for column, alias in aliases.items()
    )


def readings_layout(aliases: Mapping[StoredColumn, str]) -> list[Column]:
    """Return the columns of `READING_SCHEMA`, followed by any extra columns.

    To avoid data loss, native timestamps are formatted as strings and also preserved in an auxiliary column, as are
    non-numeric measures. Extra columns are merged as in `merge_by_name_layout`.
    """
    return _merge_sources(
        [
            *_build_null_sources(),
            *(
                source
                for column, alias in aliases.items()
                for source in _build_reading_sources(column, alias)
            ),
        ]
    )


def stored_readings_layout(aliases: Mapping[StoredColumn, str]) -> list[Column]:
    """Return the columns for batches written with `readings_layout`, whose auxiliary columns can be trusted as is."""
    return _merge_sources(
        [
            *_build_null_sources(),
            *(_decode_column(column, alias) for column, alias in aliases.items()),
        ]
    )


def _build_null_sources() -> list[_ColumnSource]:
    return [
        _ColumnSource(field.name, F.lit(None), field.dataType)
        for field in READING_SCHEMA
    ]


def _is_nanoseconds(column: StoredColumn) -> bool:
    return column.family == "timestamp" and column.field.dataType == LongType()


def _decode_column(column: StoredColumn, alias: str) -> _ColumnSource:
    if _is_nanoseconds(column):
        return _ColumnSource(
            column.name,
            from_epoch("MICROSECOND", floor_div(F.col(alias), 1000)),
            TimestampNTZType(),
        )
    return _ColumnSource(column.name, F.col(alias), column.field.dataType)


def _to_timestamp_ntz(source: _ColumnSource) -> _ColumnSource:
    if source.data_type != TimestampType():
        return source
    return _ColumnSource(
        source.target, zoned_to_instant(source.values), TimestampNTZType()
    )


def _build_reading_sources(column: StoredColumn, alias: str) -> Iterator[_ColumnSource]:
    source = _decode_column(column, alias)
    if column.name not in READING_COLUMNS:
        source = source._replace(
            target=make_unique_name(column.name, AUXILIARY_COLUMNS)
        )
        # Serialize maps to JSON because cleaning compares entire rows and Spark cannot compare maps.
        contains_map = "map<" in source.data_type.simpleString()
        yield (
            _ColumnSource(source.target, F.to_json(source.values), StringType())
            if contains_map
            else source
        )
        return
    values = _to_timestamp_ntz(source).values
    if column.name in MEASURE_COLUMNS and column.family in NUMERIC_FAMILIES:
        yield _ColumnSource(
            column.name, nan_to_null(values.cast("double")), DoubleType()
        )
    elif column.name == "timestamp" and column.family == "timestamp":
        text = values.cast("string")
        if _is_nanoseconds(column):
            text = F.concat(
                F.substring(text, 1, 19),
                F.format_string(".%09d", F.pmod(alias, F.lit(10**9))),
            )
        zone_suffix = "Z" if column.has_zone else ""
        yield _ColumnSource(
            column.name, F.concat(text, F.lit(zone_suffix)), StringType()
        )
        yield _ColumnSource(NATIVE_TIME, values, TimestampNTZType())
    else:
        values = nan_to_null(values) if column.family == "real" else values
        yield _ColumnSource(
            TEXT_MEASURES.get(column.name, column.name),
            values.cast("string"),
            StringType(),
        )


def _merge_sources(sources: Iterable[_ColumnSource]) -> list[Column]:
    sources_by_target = defaultdict(list)
    for source in sources:
        sources_by_target[source.target].append(source)
    for column_sources in list(sources_by_target.values()):
        for exact_source in _preserve_exact_numbers(column_sources):
            sources_by_target[exact_source.target].append(exact_source)

    columns = []
    output_names = _disambiguate_column_names(sources_by_target)
    for target, column_sources in sources_by_target.items():
        if len({src.data_type for src in column_sources}) > 1:
            column_sources = [_to_timestamp_ntz(src) for src in column_sources]
        common_type = _find_common_type({src.data_type for src in column_sources})
        is_string = common_type == StringType()
        values = (
            (
                cast_to_string(src.values, src.data_type)
                if is_string
                else src.values.cast(common_type)
            )
            for src in column_sources
        )
        columns.append(F.coalesce(*values).alias(output_names[target]))
    return columns


def _preserve_exact_numbers(sources: list[_ColumnSource]) -> Iterator[_ColumnSource]:
    """Preserve numbers that lose precision as doubles in string form, so rows differing only in them stay distinct."""
    if _find_common_type({source.data_type for source in sources}) == DoubleType():
        for target, values, data_type in sources:
            if isinstance(data_type, (LongType, DecimalType)):
                is_lossless = (
                    values.cast("double").try_cast(data_type).eqNullSafe(values)
                )
                yield _ColumnSource(
                    f"_exact_{target}",
                    F.when(~is_lossless, values.cast("string")),
                    StringType(),
                )


def _find_common_type(types: set[DataType]) -> DataType:
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return LongType()
    return (
        DoubleType()
        if all(isinstance(data_type, NumericType) for data_type in types)
        else StringType()
    )


def _disambiguate_column_names(targets: Iterable[str]) -> dict[str, str]:
    """Resolve name collisions. Spark is case-insensitive, so `Firmware` becomes `Firmware_2` if `firmware` exists."""
    targets = sorted(targets, key=lambda target: target != target.lower())
    output_names = {}
    for target in targets:
        used_names = [BATCH, *output_names.values()]
        is_unique = make_unique_name(target, used_names) == target
        output_names[target] = (
            target if is_unique else make_unique_name(target, [*used_names, *targets])
        )
    return output_names
