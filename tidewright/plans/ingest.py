"""Jobs that ingest the landed files in a data directory and audit the ingestion."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from tidewright.functions import times
from tidewright.ingest import audits, late_data, staleness
from tidewright.ingest.backlog import BACKFILL_DAYS, Backlog
from tidewright.ingest.collector import Collector, dry_run
from tidewright.lookups.stored_answers import StoredPointAnswers
from tidewright.plans.stores import RUN_TIME, bootstrap_ingest_log, bootstrap_stores
from tidewright.schemas import TIER_DAY
from tidewright.session import run_concurrently
from tidewright.sources.archive import Archive
from tidewright.sources.grid_csv import good_lines
from tidewright.sources.ingest_log import ENTRY_KEY, IngestLog, build_file_entries
from tidewright.sources.outputs import OutputStore
from tidewright.sources.staging import stage
from tidewright.sources.tables import ARCHIVE_FOLDER, LOG_FOLDER, InputTables

# Default start time of the backfill that overlaps the hourly run.
BACKFILL_TIME = RUN_TIME - timedelta(hours=3)


def collect_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    dataset: str | None = None,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Run the hourly collector: resume each dataset from its high-water mark, append new readings and log each chunk.

    Returns the appended rows.
    """
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    archive, log = bootstrap_stores(tables, out)
    collector = Collector(
        tables.grid_lines,
        archive,
        log,
        tables.catalog,
        run_time,
        dataset=dataset,
        backfill_days=backfill_days,
    )
    return collector.run(out).appended


def collect_first_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    dataset: str | None = None,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Run the initial backfill, creating the archive and ingest log from the last ``backfill_days`` of landed files.

    Returns the ingest log with the stored row count and mean ``u`` for each chunk.
    """
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    archive = Archive(spark, out.path(ARCHIVE_FOLDER))
    log = IngestLog(spark, out.path(LOG_FOLDER))
    collector = Collector(
        tables.grid_lines,
        archive,
        log,
        tables.catalog,
        run_time,
        dataset=dataset,
        backfill_days=backfill_days,
    )
    collector.run(out, check_staleness=False)

    chunked_df = collector.backlog.in_chunks(
        archive.scan().withColumn("dataset", tables.catalog.of_tier("dataset"))
    )
    chunk_stats_df = chunked_df.groupBy("dataset", "chunk_start").agg(
        F.max("obs_time").alias("last_time"),
        count("*").alias("rows_stored"),
        avg("u").alias("mean_u"),
    )
    return log.read().join(chunk_stats_df.drop("chunk_start"), ENTRY_KEY)


def collect_dry_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    dataset: str | None = None,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Report each dataset's resume point and the number of rows the collector would load, without writing."""
    tables = InputTables(spark, data_dir)
    return dry_run(
        tables.grid_lines,
        Backlog(
            tables.catalog.only(dataset), tables.ingest_log, run_time, backfill_days
        ),
    )


def collect_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a collector failure between the archive write and the log update, then recover with a second run.

    The first run stops after writing the coarsest dataset. The second relies only on persisted state.
    Returns archive and log statistics per tier and day, which match those of an uninterrupted run.
    """
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)

    def create_collector(dataset: str | None = None) -> Collector:
        archive, log = bootstrap_stores(tables, out)
        return Collector(
            tables.grid_lines, archive, log, tables.catalog, run_time, dataset=dataset
        )

    create_collector(tables.catalog.datasets[-1]).store()
    recovery_collector = create_collector()
    recovery_collector.run(out)

    log_stats_df = (
        recovery_collector.log.read()
        .withColumns(
            {
                "resolution": tables.catalog.of_dataset("resolution"),
                "obs_day": times.utc_day("last_time"),
            }
        )
        .groupBy(TIER_DAY)
        .agg(count("*").alias("log_entries"), F.sum("rows_added").alias("logged_rows"))
    )
    archive_stats_df = recovery_collector.archive.inventory().select(
        *TIER_DAY, "total_rows", "mean_u", "mean_v"
    )
    return archive_stats_df.join(log_stats_df, TIER_DAY, "left").fillna(
        0, ["log_entries", "logged_rows"]
    )


def collect_side_by_side(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    backfill_time: datetime = BACKFILL_TIME,
) -> DataFrame:
    """Run the coarsest dataset's backfill and the hourly collection concurrently against the same archive and log.

    The backfill locks its dataset first and logs last, so the hourly run skips that dataset and loads the others.
    Returns each run's ``outcome`` per dataset, with archive and log statistics taken after both runs finish.
    """
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    bootstrap_stores(tables, out)

    def open_stores() -> tuple[Archive, IngestLog]:
        return Archive(spark, out.path(ARCHIVE_FOLDER)), IngestLog(
            spark, out.path(LOG_FOLDER)
        )

    catalog = tables.catalog
    backfill = Collector(
        tables.grid_lines,
        *open_stores(),
        catalog,
        backfill_time,
        dataset=catalog.datasets[-1],
    )
    hourly = Collector(tables.grid_lines, *open_stores(), catalog, run_time)
    with backfill.claim():
        run_concurrently(spark, backfill.store, lambda: hourly.run(out))
        backfill.record()

    archive, log = open_stores()
    archive_by_dataset = archive.scan().groupBy(
        catalog.of_tier("dataset").alias("dataset")
    )
    log_by_dataset = log.read().groupBy("dataset")
    collectors = {"backfill": backfill, "hourly": hourly}
    reports = [
        collector.report().withColumn("run_name", lit(name))
        for name, collector in collectors.items()
    ]
    return (
        DataFrame.union(*reports)
        .join(
            archive_by_dataset.agg(
                count("*").alias("total_rows"), avg("u").alias("mean_u")
            ),
            "dataset",
            "left",
        )
        .join(
            log_by_dataset.agg(
                count("*").alias("log_entries"), F.max("last_time").alias("mark")
            ),
            "dataset",
            "left",
        )
        .fillna(0, ["total_rows", "log_entries"])
        .withColumn("outcome", expr("IF(chunks > 0, 'loaded', run_mode)"))
        .select(
            "run_name",
            "dataset",
            "outcome",
            "rows_offered",
            "total_rows",
            "mean_u",
            "log_entries",
            "mark",
        )
    )


def point_answers_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Materialise the point answers, run the collector, and refresh only the answers affected by the new rows."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    answers = StoredPointAnswers(
        out.path("answers"), tables.point_requests, tables.catalog
    )
    _, (archive, log) = run_concurrently(
        spark,
        lambda: answers.build(tables.observations),
        lambda: bootstrap_stores(tables, out),
    )
    ingest_result = Collector(
        tables.grid_lines, archive, log, tables.catalog, run_time
    ).run(out)
    return answers.refresh(archive.scan(), ingest_result.appended)


def fetch_plan(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    backfill_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """List the pending fetch intervals for each dataset, with the subset expression for the source."""
    tables = InputTables(spark, data_dir)
    return Backlog(
        tables.catalog, tables.ingest_log, run_time, backfill_days
    ).fetch_plan()


def staleness_alert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Find datasets whose ingestion has stalled and write the alert message for them."""
    tables = InputTables(spark, data_dir)
    return staleness.run_staleness_check(
        tables.ingest_log, tables.catalog, run_time, OutputStore(spark, output)
    )


def ingest_log_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one entry per landed file into the ingest log and classify the change to each entry."""
    tables = InputTables(spark, data_dir)
    log = bootstrap_ingest_log(tables, OutputStore(spark, output))
    previous_log_df = log.read()
    entries_df = stage(
        build_file_entries(good_lines(tables.grid_lines, tables.catalog))
    )
    log.upsert(entries_df)
    return audits.classify_log_changes(previous_log_df, entries_df, log.read())


def grid_csv_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse landed lines into typed columns and quarantine invalid lines with a rejection reason."""
    tables = InputTables(spark, data_dir)
    return audits.validate_and_quarantine_lines(
        tables.grid_lines, tables.catalog, OutputStore(spark, output)
    )


def late_rows_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write late rows that the collector would skip to a separate table, and flag each row as late and/or archived."""
    tables = InputTables(spark, data_dir)
    valid_df = good_lines(tables.grid_lines, tables.catalog)
    flagged_df = stage(
        late_data.flag_late_lines(
            valid_df, tables.ingest_log, tables.observations, tables.catalog
        )
    )
    OutputStore(spark, output).table(
        "late_rows", flagged_df.filter("is_late").drop("is_late")
    )
    return flagged_df.select(
        "file_id", "line_no", "dataset", "obs_time", "is_late", "is_archived"
    )


def grid_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount of valid and new data in each landed file to identify failed and duplicate deliveries."""
    tables = InputTables(spark, data_dir)
    return audits.audit_files(tables.grid_lines, tables.catalog)


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from observation to first delivery, per dataset and day."""
    tables = InputTables(spark, data_dir)
    return audits.compute_delivery_delays(good_lines(tables.grid_lines, tables.catalog))


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ingest log entry with the archived rows in its time range."""
    tables = InputTables(spark, data_dir)
    return audits.reconcile_log(tables.ingest_log, tables.observations, tables.catalog)
