from pathlib import Path

import pyarrow as pa
import pytest

from furrow.cli import main
from furrow.session import session_settings
from tests.builders import collect_column, write_batch_file, make_reading, collect_rows


def read_warehouse_outputs(spark, warehouse):
    table_paths = (
        warehouse.cleaned,
        warehouse.transformed,
        warehouse.consolidated,
        warehouse.partitioned,
    )
    tables = [
        collect_rows(spark.read.parquet(path))
        for path in (*table_paths, warehouse.findings)
    ]
    return tables, Path(warehouse.report, "report.csv").read_text()


def simulate_cluster_failure(*args, **kwargs):
    raise InterruptedError("stopped")


@pytest.fixture
def command_line(spark):
    """Yield a CLI runner that uses the test session, then restore the session time zone, which the CLI changes."""
    time_zone_key = "spark.sql.session.timeZone"
    with session_settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
        yield lambda *args: main([str(arg) for arg in args])


def test_cli_runs_all_steps_with_given_options(spark, raw, warehouse, command_line):
    write_batch_file(raw, "1", [make_reading(value=25.5)])
    assert (
        command_line(
            "run",
            raw,
            warehouse.root,
            "--small-files",
            "--profile=extended",
            "--iso-offset=+05:30",
        )
        == 0
    )
    published_row = spark.read.parquet(warehouse.partitioned).first()
    assert (published_row.normalized_value, published_row.timestamp_iso) == (
        pytest.approx(26.51),
        "2025-06-05T15:30:00+0530",
    )


def test_type_mismatch_fails_run_before_publishing(
    raw, warehouse, command_line, caplog
):
    Path(warehouse.transformed).mkdir(parents=True)
    write_batch_file(
        Path(warehouse.transformed), "1", [make_reading()], timestamp_iso=pa.array([1])
    )
    assert command_line("run", raw, warehouse.root) == 1
    assert (
        "The validate step failed: timestamp_iso must be text but is bigint"
        in caplog.text
    )
    assert not Path(warehouse.consolidated).exists()


def test_cli_lists_and_runs_queries(spark, archive, tmp_path, command_line, capsys):
    assert command_line("queries") == 0
    assert "raw_missing_rates: The share of missing fields" in capsys.readouterr().out
    assert (
        command_line(
            "query", "raw_missing_rates", archive, "--output", tmp_path / "rates"
        )
        == 0
    )
    assert "temperature" in collect_column(
        spark.read.parquet(str(tmp_path / "rates")), "reading_type"
    )
