"""Physical plan tests for the operators that process the most data."""

import re
from datetime import timedelta

import pytest

from furrow.operators.cleaning import clean
from furrow.operators.enrichment import enrich
from furrow.operators.health import rank_by_outlier_share
from furrow.operators.rolling import rolling_average
from furrow.operators.runs import battery_cycles, stuck_runs
from furrow.session import session_settings
from furrow.sources.tables import read_readings
from tests.builders import frame
from tests.comparison import get_physical_plan


@pytest.fixture
def readings(spark, archive):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield read_readings(spark, archive)


def weekly_average(rows):
    return rolling_average(rows, timedelta(days=7))


@pytest.mark.parametrize(
    "operator",
    [clean, enrich, rolling_average, weekly_average, stuck_runs, battery_cycles],
)
def test_unskewed_groups_use_one_shuffle_and_no_python_udfs_or_joins(
    readings, operator
):
    plan = get_physical_plan(operator(readings))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_ranking_applies_limit_before_shuffle(readings):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(rank_by_outlier_share(clean(readings))),
    )
