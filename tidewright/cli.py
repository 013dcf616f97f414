"""Command-line interface. Run ``python -m tidewright <command>``, or pass the same arguments via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewright import schemas
from tidewright.analytics import coverage
from tidewright.catalog import MAX_FEEDS, CatalogError
from tidewright.drift.tracks import run_drift
from tidewright.ingest.backlog import BACKFILL_DAYS, Backlog
from tidewright.ingest.bulk import import_observations
from tidewright.ingest.collector import Collector, dry_run
from tidewright.ingest.ledger import TimeRangeIndex
from tidewright.ingest.repair import repair_from_folder
from tidewright.lookups import jobs
from tidewright.operators.filters import Box
from tidewright.plans import all_jobs
from tidewright.session import get_or_create_session
from tidewright.sources.archive import Archive
from tidewright.sources.folders import HadoopFolder
from tidewright.sources.grid_csv import read_grid_files
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.outputs import OutputStore
from tidewright.sources.tables import read_catalog, read_table
from tidewright.sources.tile_counts import TileCounts, list_orphaned_count_folders
from tidewright.streaming.ingest import (
    BATCH_BYTES,
    RECHECK_SECONDS,
    LandingFileIngestor,
)
from tidewright.streaming.running import StreamConfig

Action = Callable[[SparkSession, argparse.Namespace], None]

_PATH_OPTION_HELP = {
    "archive": "folder of the archive",
    "catalog": "the feed catalog, as Parquet or as a .csv file",
    "checkpoint": "folder in which the stream saves its progress",
    "data": "data folder that holds the input tables",
    "landing": "folder with one subfolder of grid .csv files per dataset",
    "log": "folder of the ingest log",
    "observations": "Parquet table of observations",
    "output": "folder for the results",
    "requests": "Parquet table of requests",
}

_LOOKUPS = {
    "point": (schemas.POINT_REQUESTS, jobs.run_point_lookup),
    "series": (schemas.SERIES_REQUESTS, jobs.run_series_lookup),
    "area": (schemas.AREA_REQUESTS, jobs.run_area_lookup),
}

# Command-line parsers for built-in job parameters, keyed by type annotation.
_PARAMETER_TYPES = {
    "int": int,
    "float": float,
    "str": str,
    "datetime": datetime.fromisoformat,
    "Box": lambda bounds: Box(*map(float, bounds.split(","))),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="tidewright", description="Archive and query gridded sea-surface currents."
    )
    commands = _CommandGroup(parser, "command")
    _add_ingest_commands(commands)
    _add_maintenance_commands(commands)
    _add_lookup_commands(commands)
    _add_builtin_job_commands(commands)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidewright").setLevel(logging.INFO)
    _run_command(get_or_create_session(f"tidewright {options.command}"), options)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected command. User errors exit with a one-line message; other errors propagate with a traceback."""
    output_path = getattr(options, "output", None)
    if output_path and HadoopFolder(spark, output_path).glob("*"):
        raise SystemExit(
            f"tidewright: {output_path} already holds results; name a new folder"
        )
    try:
        options.action(spark, options)
    except CatalogError as error:
        raise SystemExit(f"tidewright: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(
            f"tidewright: {error.getMessageParameters()['path']} does not exist"
        ) from error


class _CommandGroup:
    """A group of argparse subcommands. The selected subcommand's name is stored in the option named by ``dest``."""

    def __init__(self, parser: argparse.ArgumentParser, dest: str) -> None:
        self._parsers = parser.add_subparsers(dest=dest, metavar=dest, required=True)

    def add(
        self, name: str, action: Action, *path_options: str, summary: str = ""
    ) -> argparse.ArgumentParser:
        """Register a subcommand with required path options. Help defaults to the action's first docstring line."""
        summary = summary or _get_docstring_summary(action)
        parser = self._parsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(action=action)
        for path_option in path_options:
            parser.add_argument(
                f"--{path_option}", required=True, help=_PATH_OPTION_HELP[path_option]
            )
        return parser


def _add_ingest_commands(commands: _CommandGroup) -> None:
    plan_parser = commands.add("plan", _plan, "catalog", "log", "output")
    collect_parser = commands.add(
        "collect", _collect, "catalog", "landing", "archive", "log"
    )
    for parser in (plan_parser, collect_parser):
        parser.add_argument("--dataset", help="only this dataset")
        parser.add_argument(
            "--backfill-days",
            type=int,
            default=BACKFILL_DAYS,
            help="where a new dataset starts",
        )
        _add_run_time_option(parser)
    collect_parser.add_argument(
        "--all-files",
        action="store_true",
        help="open every file, whatever the ledger says of it",
    )
    collect_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="report what would be loaded and change nothing",
    )
    collect_parser.add_argument(
        "--skip-staleness-check",
        action="store_true",
        help="write no alert, as during a backfill",
    )
    collect_parser.add_argument("--output", help="folder for the report and any alert")

    follow_parser = commands.add(
        "follow", _follow, "catalog", "landing", "archive", "log", "checkpoint"
    )
    follow_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 hour'",
    )
    follow_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most to load at a time",
    )
    follow_parser.add_argument(
        "--recheck-seconds",
        type=float,
        default=RECHECK_SECONDS,
        help="how often to seek changes",
    )
    commands.add("import", _import, "catalog", "observations", "archive")


def _add_maintenance_commands(commands: _CommandGroup) -> None:
    commands.add("status", _print_status, "catalog", "archive")
    _add_run_time_option(commands.add("compact", _compact, "catalog", "archive"))
    commands.add("unreferenced", _list_unreferenced, "archive")
    repair_parser = commands.add(
        "repair", _repair, "catalog", "landing", "archive", "log"
    )
    repair_parser.add_argument("--dataset", help="only this dataset")


def _add_lookup_commands(commands: _CommandGroup) -> None:
    path_options = ("catalog", "requests", "archive", "output")
    for lookup_type in _LOOKUPS:
        commands.add(
            lookup_type,
            _run_lookup,
            *path_options,
            summary=f"Answer a table of {lookup_type} requests.",
        )
    drift_parser = commands.add("drift", _run_drift, *path_options)
    drift_parser.add_argument(
        "--backward", action="store_true", help="trace back in time"
    )
    drift_parser.add_argument(
        "--radius",
        type=float,
        help="use only readings within this many degrees of the object",
    )


def _add_builtin_job_commands(commands: _CommandGroup) -> None:
    job_commands = _CommandGroup(commands.add("run", _run_job), "job")
    for name, job in all_jobs().items():
        parser = job_commands.add(
            name, _run_job, "data", "output", summary=_get_docstring_summary(job)
        )
        for parameter in _get_optional_parameters(job):
            if parameter.name != "output":
                parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_PARAMETER_TYPES[parameter.annotation.removesuffix(" | None")],
                    default=parameter.default,
                    help="default: %(default)s",
                )


def _add_run_time_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="instead of now",
    )


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the intervals that a downloader still has to fetch."""
    plan = _load_backlog(spark, options).fetch_plan()
    OutputStore(spark, options.output).table(
        "fetch_plan", plan, order=["dataset", "chunk_start"]
    )


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each dataset's outstanding hours from the landed files."""
    ingest_log = IngestLog(spark, options.log)

    def read_pending_lines(backlog: Backlog) -> DataFrame:
        if options.all_files:
            return read_grid_files(spark, options.landing, lines=backlog.may_be_due())
        return TimeRangeIndex(ingest_log, options.landing).due_lines(
            backlog, remember=not options.dry_run
        )

    if options.dry_run:
        backlog = _load_backlog(spark, options)
        report = dry_run(read_pending_lines(backlog), backlog)
    else:
        collector = Collector(
            read_pending_lines,
            Archive(spark, options.archive),
            ingest_log,
            read_catalog(spark, options.catalog),
            options.run_time,
            dataset=options.dataset,
            backfill_days=options.backfill_days,
        )
        report = collector.run(
            OutputStore(spark, options.output),
            check_staleness=not options.skip_staleness_check,
        ).report
    report.show(MAX_FEEDS, truncate=False)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load files as they land or change, late ones included."""
    catalog = read_catalog(spark, options.catalog)
    stream_config = StreamConfig(options.checkpoint, options.every)
    store_paths = options.archive, options.log
    LandingFileIngestor(
        spark,
        options.landing,
        catalog,
        *store_paths,
        stream_config,
        options.batch_bytes,
    ).run(options.recheck_seconds)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a table of observations to the archive."""
    observations = read_table(spark, options.observations, schemas.OBSERVATIONS)
    added_count = import_observations(
        observations,
        Archive(spark, options.archive),
        read_catalog(spark, options.catalog),
    )
    print(f"added {added_count} readings")


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill the snapshots that the collector skipped from the files that landed late."""
    catalog = read_catalog(spark, options.catalog).only(options.dataset)
    stores = Archive(spark, options.archive), IngestLog(spark, options.log)
    appended_readings, skipped_datasets = repair_from_folder(
        options.landing, *stores, catalog
    )
    for dataset in skipped_datasets:
        print(f"skipped {dataset}, which another run is loading")
    print(f"added {appended_readings.count()} readings")


def _print_status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print each tier's time span and rows as JSON."""
    source = _open_source(spark, options)
    spans = (
        source.spans()
        if isinstance(source, Archive)
        else coverage.compute_tier_spans(source)
    )
    status = coverage.compute_tier_status(spans, read_catalog(spark, options.catalog))
    print(coverage.build_status_document(status).first().document)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compress the days that have gone cold, and count the tiles of any rows that have no counts yet."""
    archive = Archive(spark, options.archive)
    catalog = read_catalog(spark, options.catalog)
    compacted_count = archive.compact(catalog, options.run_time)
    TileCounts(archive, catalog).update()
    print(f"compacted {compacted_count} tier-days")


def _list_unreferenced(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the archive's folders that are no longer in use."""
    archive = Archive(spark, options.archive)
    for folder in archive.table.unreferenced_folders() + list_orphaned_count_folders(
        archive
    ):
        print(folder)


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    schema, job = _LOOKUPS[options.command]
    requests = read_table(spark, options.requests, schema)
    job(
        requests,
        _open_source(spark, options),
        read_catalog(spark, options.catalog),
        OutputStore(spark, options.output),
    )


def _run_drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Trace a table of drift requests."""
    run_drift(
        read_table(spark, options.requests, schemas.DRIFT_REQUESTS),
        _open_source(spark, options),
        read_catalog(spark, options.catalog),
        OutputStore(spark, options.output),
        backward=options.backward,
        radius=options.radius,
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder."""
    job = all_jobs()[options.job]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_optional_parameters(job)
    }
    OutputStore(spark, options.output).table(
        "result", job(spark, options.data, **job_kwargs)
    )


def _load_backlog(spark: SparkSession, options: argparse.Namespace) -> Backlog:
    catalog = read_catalog(spark, options.catalog).only(options.dataset)
    return Backlog(
        catalog,
        IngestLog(spark, options.log).read(),
        options.run_time,
        options.backfill_days,
    )


def _open_source(
    spark: SparkSession, options: argparse.Namespace
) -> jobs.ArchiveSource:
    """Open ``--archive`` for reading, falling back to a plain Parquet table if it is not an initialised archive."""
    archive = Archive(spark, options.archive)
    return (
        archive
        if archive.table.is_begun()
        else read_table(spark, options.archive, schemas.OBSERVATIONS)
    )


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
