"""A small synthetic archive with many edge cases that are rare in real feeds."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import TABLE_SCHEMA, make_reading

# The readings span the start of daylight saving time in the test session's time zone.
FIRST_HOUR = datetime(2026, 3, 7)
HOURS = 230

SENSORS = [
    "",
    "~",
    "007",
    "7",
    "s1",
    "S1",
    "s1 ",
    "a/b=c:d%20",
    "é",
    "é",
    "__HIVE_DEFAULT_PARTITION__",
]
TYPES = (
    ["temperature"] * 6
    + ["humidity"] * 4
    + ["soil_moisture", "light_intensity", "Temperature", "", None]
)
BATCHES = ["007", "20260308", "20260308_2", "20260311", "7", "a b+c%41", "x/y=z"]
OFFSETS = [
    ("", 0),
    ("Z", 0),
    ("+0530", 330),
    ("-03:00", -180),
    ("-0030", -30),
    ("+18:00", 1080),
]
EDGE_CASE_VALUES = [None, math.nan, -999.0, 6553.5, 0.0, -0.0, 15.0, 40.0, 10.0, 90.0]
INVALID_TIMES = [
    "",
    "soon",
    "2026-02-30 10:00:00",
    "2026-03-08 24:00:00",
    "2026-03-08 10:00:00+19:00",
    "2026-03-08",
]


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str:
    suffix, offset_minutes = rng.choice(OFFSETS)
    formatted = (timestamp + timedelta(minutes=offset_minutes)).isoformat(
        rng.choice(" T")
    )
    return formatted + ("789" if timestamp.microsecond else "") + suffix


def _generate_reading(rng: random.Random, batch_ids: list[str]) -> dict:
    """Generate a random reading with a skewed sensor distribution.

    One sensor produces a third of the rows, at arbitrary times. The others report on half-hour boundaries, so their
    timestamps often collide.
    """
    is_hot_key = rng.random() < 1 / 3
    hours = (
        rng.uniform(0, HOURS)
        if is_hot_key
        else rng.randrange(HOURS) + rng.choice([0, 0, 0, 0.5])
    )
    return {
        "batch_id": rng.choice(batch_ids),
        "sensor_id": "mast" if is_hot_key else rng.choice([*SENSORS, None]),
        "timestamp": (
            _random_timestamp_string(rng, FIRST_HOUR + timedelta(hours=hours))
            if rng.random() > 0.02
            else None
        ),
        "reading_type": rng.choice(TYPES),
        "value": (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.1
            else round(rng.gauss(28, 7), 1)
        ),
        "battery_level": rng.choice([None, math.nan, 20.0, 40.0, 60.5, 90.0]),
    }


def _generate_raw_readings(rng: random.Random) -> list[dict]:
    rows = [_generate_reading(rng, BATCHES) for _ in range(3000)]
    rows += rng.choices(rows, k=300) + [
        {**row, "batch_id": "7"} for row in rng.choices(rows, k=100)
    ]
    rows += [
        {**rows[0], "batch_id": "20260311", "sensor_id": "s1", "timestamp": time}
        for time in INVALID_TIMES
    ]
    rows += [
        make_reading(value=None, batch_id=batch, timestamp="soon")
        for batch in ("007", "1", "20260309", "zz")
    ]
    rows += [
        make_reading(
            hour, math.inf if hour == 3 else hour, batch_id="7", reading_type="wind"
        )
        for hour in range(15)
    ]
    rows += [
        make_reading(hour, 4.0, batch_id="007", sensor_id="stuck") for hour in range(7)
    ] * 40
    rows += [
        make_reading(batch_id="007", sensor_id="old", timestamp=time)
        for time in (
            "1969-12-31 20:00:00.5",
            "1969-12-31T23:59:59.999999999Z",
            "1970-01-01 03:00:00",
        )
    ]
    # Three transitively linked sensors: each shares two outages with the next, but the first and last share none.
    for sensor, outage_starts in {
        "relay-a": (2, 10),
        "relay-b": (2, 10, 20, 30),
        "relay-c": (20, 30),
    }.items():
        outage_hours = {start + hour for start in outage_starts for hour in range(3)}
        rows += [
            make_reading(hour, hour, batch_id="7", sensor_id=sensor)
            for hour in range(40)
            if hour not in outage_hours
        ]
    rng.shuffle(rows)
    return rows


def _generate_resent_readings(
    rng: random.Random, raw_readings: list[dict]
) -> list[dict]:
    rows = [_generate_reading(rng, ["20260308", "20260311", "new"]) for _ in range(200)]
    resent_rows = rng.choices(raw_readings, k=60)
    rows += [
        {**row, "batch_id": "20260308"}
        for row in resent_rows
        if row["timestamp"] not in INVALID_TIMES
    ]
    return [
        *rows,
        make_reading(value=None, batch_id="007"),
        make_reading(batch_id="7"),
        make_reading(batch_id="7", timestamp="soon"),
    ]


def _generate_event(
    rng: random.Random,
) -> tuple[str | None, str | None, datetime | None]:
    timestamp = FIRST_HOUR + timedelta(minutes=15 * rng.randrange(-20, 4 * HOURS + 20))
    sensor = rng.choice([*SENSORS, "mast", "unknown", None])
    return sensor, rng.choice(TYPES), rng.choice([timestamp] * 20 + [None])


def _generate_logger_readings(rng: random.Random) -> pa.Table:
    sensors, types, times = zip(
        *(_generate_event(rng) for _ in range(600)), strict=True
    )
    return pa.table(
        {
            "batch_id": rng.choices(["1_card", "2_card"], k=600),
            "timestamp": times,
            "sensor_id": sensors,
            "reading_type": types,
            "battery_level": rng.choices([None, 50, 51], k=600),
            "value": pa.array(
                rng.choices([*EDGE_CASE_VALUES, math.inf, 21.3], k=600), pa.float32()
            ),
            "radio": pa.array(
                rng.choices([None, {"rssi": -70, "hops": None}], k=600),
                pa.struct({"rssi": pa.int32(), "hops": pa.int32()}),
            ),
            "note": rng.choices([None, "", "größer"], k=600),
        }
    )


def _generate_reference_checks(rng: random.Random) -> pa.Table:
    sensors, types, times = zip(
        *(_generate_event(rng) for _ in range(900)), strict=True
    )
    values = [rng.choice([rng.gauss(28, 7)] * 8 + [None, math.nan]) for _ in times]
    columns = {
        "sensor_id": sensors,
        "reading_type": types,
        "checked_at": times,
        "reference_value": values,
    }
    checks = pa.table({"check_id": range(len(times)), **columns})
    return pa.concat_tables([checks, checks.slice(0, 200)])


def write_edge_case_archive(folder: Path) -> str:
    """Write the archive's tables into `folder`."""
    rng = random.Random(7)
    raw_readings = _generate_raw_readings(rng)
    arrival_days = {
        "1": 0,
        "20260308": 1,
        "zz": 1,
        "007": 2,
        "20260309": 2,
        "only listed": 4,
        "7": 9,
        "20260311": 12,
    }
    arrival_times = [FIRST_HOUR + timedelta(days=day) for day in arrival_days.values()]
    tables = {
        "raw_readings": pa.Table.from_pylist(raw_readings, TABLE_SCHEMA),
        "resent_readings": pa.Table.from_pylist(
            _generate_resent_readings(rng, raw_readings), TABLE_SCHEMA
        ),
        "logger_readings": _generate_logger_readings(rng),
        "reference_checks": _generate_reference_checks(rng),
        "batch_arrivals": pa.table(
            {"batch_id": list(arrival_days), "arrived_at": arrival_times}
        ),
        "ingest_marks": pa.table({"feed": ["raw_readings"], "last_batch_id": ["1"]}),
        "type_profiles": pa.table(
            {
                "reading_type": [
                    "temperature",
                    "humidity",
                    "",
                    "wind",
                    "soil_moisture",
                ],
                "multiplier": [2.0, math.nan, None, math.inf, 1.0],
                "value_offset": [None, 1.0, math.inf, 1.0, 0.0],
                "expected_range": [
                    {"low": 15.0, "high": math.nan},
                    {"low": math.nan, "high": 30.0},
                    None,
                    {"low": None, "high": 5.0},
                    {"low": 30.0, "high": 25.0},
                ],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
