"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewright import schemas
from tidewright.analytics.coverage import compute_tier_spans
from tidewright.catalog import Catalog
from tidewright.operators.repeats import deduplicate_readings, deduplicate_selectively
from tidewright.session import configure
from tidewright.sources.archive import Archive
from tidewright.sources.folders import HadoopFolder
from tidewright.sources.grid_csv import read_grid_files
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.tile_counts import TileCounts

ARCHIVE_FOLDER = "archive"
LOG_FOLDER = "ingest_log"
LANDING_FOLDER = "landing"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema. Missing optional columns are read as null."""
    return spark.read.schema(schema).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> Catalog:
    """Read the catalog from Parquet, or from CSV with a header if the path ends in ``.csv``."""
    reader = spark.read.schema(schemas.FEED_CATALOG)
    if path.endswith(".csv"):
        return Catalog.from_frame(
            reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
        )
    return Catalog.from_frame(reader.parquet(path))


class InputTables:
    """Lazy access to a data folder that stores each input table as ``<name>.parquet``.

    If present, the collector's ``archive``, ``ingest_log`` and ``landing`` (CSV) folders take precedence over the
    observations, ingest log and grid lines tables respectively.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    @cached_property
    def catalog(self) -> Catalog:
        return read_catalog(self.spark, self._path("feed_catalog"))

    @cached_property
    def observations(self) -> DataFrame:
        if self._archive.table.exists():
            return self._archive.scan()
        return self._read("observations", schemas.OBSERVATIONS)

    @cached_property
    def source(self) -> Archive | DataFrame:
        """The archive if it exists, so jobs can prune partitions before file listing; otherwise the observations."""
        return self._archive if self._archive.table.exists() else self.observations

    @cached_property
    def spans(self) -> DataFrame:
        """The time span and row count of each tier."""
        return (
            self._archive.spans()
            if self._archive.table.exists()
            else compute_tier_spans(self.observations)
        )

    @cached_property
    def tile_counts(self) -> DataFrame | None:
        """The archive's tile counts, or None if the observations are a plain Parquet table."""
        return (
            TileCounts(self._archive, self.catalog).read()
            if self._archive.table.exists()
            else None
        )

    @cached_property
    def newest(self) -> DataFrame:
        """Observations that include the latest one: the archive's last day if it exists, otherwise the full table."""
        return (
            self._archive.last_day()
            if self._archive.table.exists()
            else self.observations
        )

    @cached_property
    def readings(self) -> DataFrame:
        """The observations deduplicated to one row per reading. The catalog is optional but avoids a shuffle."""
        if HadoopFolder(self.spark, self._path("feed_catalog")).exists():
            return deduplicate_selectively(self.observations, self.catalog)
        return deduplicate_readings(self.observations)

    @cached_property
    def ingest_log(self) -> DataFrame:
        log = IngestLog(self.spark, f"{self.folder}/{LOG_FOLDER}")
        return (
            log.read()
            if log.table.exists()
            else self._read("ingest_log", schemas.INGEST_LOG)
        )

    @cached_property
    def grid_lines(self) -> DataFrame:
        landing = HadoopFolder(self.spark, f"{self.folder}/{LANDING_FOLDER}")
        if landing.exists():
            return read_grid_files(self.spark, landing.path)
        return self._read("grid_lines", schemas.GRID_LINES)

    @cached_property
    def point_requests(self) -> DataFrame:
        return self._read("point_requests", schemas.POINT_REQUESTS)

    @cached_property
    def series_requests(self) -> DataFrame:
        return self._read("series_requests", schemas.SERIES_REQUESTS)

    @cached_property
    def area_requests(self) -> DataFrame:
        return self._read("area_requests", schemas.AREA_REQUESTS)

    @cached_property
    def drift_requests(self) -> DataFrame:
        return self._read("drift_requests", schemas.DRIFT_REQUESTS)

    @cached_property
    def map_views(self) -> DataFrame:
        return self._read("map_views", schemas.MAP_VIEWS)

    @cached_property
    def buoy_fixes(self) -> DataFrame:
        return self._read("buoy_fixes", schemas.BUOY_FIXES)

    @cached_property
    def _archive(self) -> Archive:
        return Archive(self.spark, f"{self.folder}/{ARCHIVE_FOLDER}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_table(self.spark, self._path(name), schema)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
