"""Command-line interface. See `python -m furrow --help`."""

import argparse
import logging
import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from furrow.operators.enrichment import Enrichment
from furrow.operators.gaps import Anchor
from furrow.operators.rolling import ROLLING_READINGS
from furrow.operators.schemas import TypeMismatchError
from furrow.plans.ingest import import_mark, ingest
from furrow.plans.publish import publish_stage
from furrow.plans.run import STEPS, RunFailedError, RunOptions, run
from furrow.plans.transform import transform_folder
from furrow.plans.validate import validate
from furrow.plans.warehouse import Warehouse
from furrow.profiles import PROFILES
from furrow.queries.catalog import get_all_queries
from furrow.session import build_session
from furrow.sinks.stages import create_snappy_writer
from furrow.sources.batches import Stage, read_batches, read_stage
from furrow.sources.uploads import read_uploads
from furrow.streaming.aggregates import DailyAverages, QualityCounters, SlidingAverages
from furrow.streaming.filters import DistinctReadings, RangeAlerts
from furrow.streaming.series import LatestReadings, ReportingSessions
from furrow.streaming.source import read_reading_stream
from furrow.streaming.stages import IngestStream, TransformStream

_STREAM_JOBS = {
    "ingest": IngestStream,
    "transform": TransformStream,
    "distinct": DistinctReadings,
    "alerts": RangeAlerts,
    "daily-averages": DailyAverages,
    "sliding-averages": SlidingAverages,
    "quality-counters": QualityCounters,
    "sessions": ReportingSessions,
    "latest": LatestReadings,
}

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("furrow").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.summary}")
        return 0
    try:
        args.handler(build_session(), args)
    except (RunFailedError, TypeMismatchError, AnalysisException, OSError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_enrichment(args: argparse.Namespace) -> Enrichment:
    window_frame = (
        timedelta(days=args.rolling_days) if args.rolling_days else ROLLING_READINGS
    )
    return Enrichment(
        PROFILES[args.profile], window_frame, args.source_zone, args.iso_offset
    )


def _load_stage(spark: SparkSession, args: argparse.Namespace) -> Stage:
    return read_stage(spark, args.stage or args.warehouse.transformed)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = RunOptions(
        args.reader,
        _build_enrichment(args),
        Anchor(args.anchor),
        args.transform_all,
        args.thorough,
    )
    run(spark, args.folder, args.warehouse, options, args.stop_after)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    import_mark(spark, args.warehouse, args.import_mark)
    ingest(spark, args.folder, args.warehouse, args.reader, args.through)


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    transform_folder(
        spark, args.folder, args.warehouse, args.reader, _build_enrichment(args)
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    validate(
        _load_stage(spark, args),
        args.warehouse,
        PROFILES[args.profile],
        Anchor(args.anchor),
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_stage(_load_stage(spark, args), args.warehouse)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _STREAM_JOBS[args.job](args.output)
    rejects_folder = f"{args.output}/rejects" if args.skip_unreadable else None
    readings = read_reading_stream(spark, args.folder, rejects_folder=rejects_folder)
    for query in job.start(readings, args.every):
        query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_all_queries()[args.name].run(spark, args.archive)
    if args.output:
        create_snappy_writer(result).save(args.output)
    else:
        result.show()


def _parse_utc_offset(text: str) -> timedelta:
    if not (match := re.fullmatch(r"([+-])(\d\d):?([0-5]\d)", text)):
        raise argparse.ArgumentTypeError(
            f"expected an offset like +05:30, not {text!r}"
        )
    offset = timedelta(hours=int(match[2]), minutes=int(match[3]))
    return -offset if match[1] == "-" else offset


def _build_parser() -> argparse.ArgumentParser:
    source, warehouse, stage, profile, enrichment, gaps = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("folder", help="the folder of raw <batch_id>.parquet files")
    source.add_argument(
        "--small-files",
        dest="reader",
        action="store_const",
        const=read_uploads,
        default=read_batches,
        help="the folder holds many small uploads rather than large daily files",
    )
    warehouse.add_argument(
        "warehouse", type=Warehouse, help="the root folder of all output and progress"
    )
    stage.add_argument(
        "--stage",
        help="a folder of transformed files to use instead of the warehouse's own",
    )
    profile.add_argument(
        "--profile",
        choices=PROFILES,
        default="default",
        help="calibration factors and valid ranges",
    )
    enrichment.add_argument(
        "--rolling-days",
        type=int,
        help="average over this many days instead of seven readings",
    )
    enrichment.add_argument(
        "--source-zone",
        default="UTC",
        help="the time zone of times that carry no offset",
    )
    enrichment.add_argument(
        "--iso-offset",
        type=_parse_utc_offset,
        default="+00:00",
        help="the offset of timestamp_iso, like --iso-offset=-03:00",
    )
    gaps.add_argument(
        "--anchor",
        choices=[anchor.value for anchor in Anchor],
        default=Anchor.FIRST.value,
        help="expect a reading every hour from a series' first one, or in every clock hour",
    )

    parser = argparse.ArgumentParser(
        prog="furrow", description="Spark jobs for field-sensor readings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_parser = add_command(
        "run",
        _run,
        "ingest, transform, validate and publish",
        source,
        warehouse,
        profile,
        enrichment,
        gaps,
    )
    run_parser.add_argument(
        "--stop-after", choices=STEPS, default=STEPS[-1], help="the last step to run"
    )
    run_parser.add_argument(
        "--transform-all",
        action="store_true",
        help="also redo the files at or below the mark",
    )
    run_parser.add_argument(
        "--thorough",
        action="store_true",
        help="decode every stored file to find silent damage",
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "store the complete rows of the files above the mark",
        source,
        warehouse,
    )
    ingest_parser.add_argument(
        "--through", help="leave the files above this batch id to later runs"
    )
    ingest_parser.add_argument(
        "--import-mark", help="the last batch id that an earlier system accepted"
    )

    add_command(
        "transform",
        _transform,
        "clean and enrich every file of a folder",
        source,
        warehouse,
        profile,
        enrichment,
    )
    add_command(
        "validate",
        _validate,
        "check column types and write the quality report",
        warehouse,
        stage,
        profile,
        gaps,
    )
    add_command(
        "publish",
        _publish,
        "write the consolidated and the partitioned copy",
        warehouse,
        stage,
    )

    stream_parser = add_command(
        "stream", _stream, "run a streaming job on the files that land in a folder"
    )
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("folder", help="the folder in which files land")
    stream_parser.add_argument(
        "output", help="the job's own folder for output and checkpoints"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--skip-unreadable",
        action="store_true",
        help="go on past damaged or wrongly typed files",
    )

    query_parser = add_command("query", _query, "run a ready-made query on an archive")
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    query_parser.add_argument(
        "archive",
        help="the folder that holds raw_readings.parquet and the other tables",
    )
    query_parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing a few",
    )

    add_command("queries", None, "list the ready-made queries")
    return parser
