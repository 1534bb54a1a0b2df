"""Column names and types shared by all jobs."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# A batch is one source file, identified by its filename stem. Batch ids are always compared as strings.
BATCH = "batch_id"

# A series is one sensor with one reading type. It is expected to report hourly.
SERIES_KEYS = ("sensor_id", "reading_type")

READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("reading_type", StringType()),
        StructField("value", DoubleType()),
        StructField("battery_level", DoubleType()),
    ]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

# A row missing any of these is incomplete. The battery level is null for mains-powered sensors.
CRITICAL_COLUMNS = ("sensor_id", "timestamp", "reading_type", "value")
MEASURE_COLUMNS = ("value", "battery_level")

# Auxiliary columns that preserve source values whose type differs from READING_SCHEMA.
NATIVE_TIME = "_timestamp_as_delivered"
TEXT_MEASURES = {
    "value": "_value_as_delivered",
    "battery_level": "_battery_level_as_delivered",
}

# Auxiliary column in the published dataset that stores a sensor id too long to be a folder name.
LONG_SENSOR_ID = "sensor_id_in_full"

# Readers rename source columns with these reserved names to avoid collisions with the auxiliary columns.
AUXILIARY_COLUMNS = (NATIVE_TIME, *TEXT_MEASURES.values(), LONG_SENSOR_ID)

MAIN_TYPES = ("temperature", "humidity", "soil_moisture", "light_intensity")
