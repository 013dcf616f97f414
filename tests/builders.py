"""Helpers for building small test tables from Python tuples."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewright import schemas
from tidewright.catalog import Catalog, Feed

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)

# Grid steps are powers of two, so cell positions are exact floats and distances can tie exactly.
CATALOG = Catalog(
    [
        Feed(
            "bay",
            "500m",
            0,
            "gridA",
            1,
            30.0,
            50.0,
            -130.0,
            -115.0,
            1 / 256,
            1 / 256,
            30,
        ),
        Feed(
            "inshore",
            "2km",
            1,
            "gridB",
            3,
            30.0,
            50.0,
            -130.0,
            -115.0,
            1 / 64,
            1 / 64,
            90,
        ),
        Feed(
            "offshore",
            "6km",
            2,
            "gridC",
            6,
            30.0,
            50.0,
            -130.0,
            -115.0,
            1 / 16,
            1 / 16,
            90,
        ),
        Feed(
            "basin",
            "12km",
            3,
            "gridD",
            6,
            30.0,
            49.99,
            -130.0,
            -115.0,
            1 / 8,
            1 / 8,
            90,
        ),
    ]
)

HEADER = [
    "time,latitude,longitude,water_u,water_v",
    "UTC,degrees_north,degrees_east,m s-1,m s-1",
]

TABLE_NAMES = [
    "feed_catalog",
    "observations",
    "ingest_log",
    "grid_lines",
    "point_requests",
    "series_requests",
    "area_requests",
    "drift_requests",
    "map_views",
    "buoy_fixes",
]


def at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after ``NOON``."""
    return NOON + timedelta(hours=hours)


def iso_timestamp(hours: float = 0) -> str:
    return at(hours).strftime("%Y-%m-%dT%H:%M:%SZ")


def cell(tier: str, row: float, col: float) -> tuple[float, float]:
    """Return the (lat, lon) offset from 37 N, 123 W by ``row`` and ``col`` grid steps of ``tier``."""
    feed = CATALOG.feeds[CATALOG.tiers.index(tier)]
    return 37 + row * feed.lat_step, -123 + col * feed.lon_step


def make_reading(
    tier: str, hours: float, row: float, col: float, u: float = 0.1, v: float = 0.2
) -> tuple:
    return tier, at(hours), *cell(tier, row, col), u, v


def to_csv_line(observation: tuple) -> str:
    _, time, *values = observation
    return ",".join([time.strftime("%Y-%m-%dT%H:%M:%SZ"), *map(str, values)])


def make_grid_lines(
    file_id: int, dataset: str, landed_hours: float, lines: Iterable[tuple | str | None]
) -> list[tuple]:
    """Build the ``grid_lines`` rows for one file. Each line is an observation tuple or literal text."""
    texts = [
        *HEADER,
        *[to_csv_line(line) if isinstance(line, tuple) else line for line in lines],
    ]
    return [
        (file_id, line_number, dataset, at(landed_hours), text)
        for line_number, text in enumerate(texts, 1)
    ]


def make_request_rows(requests: Iterable[tuple]) -> list[tuple]:
    """Prepend a 1-based request id and append a received timestamp to each request."""
    return [
        (request_id, *request, NOON) for request_id, request in enumerate(requests, 1)
    ]


def table(name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``."""
    return SparkSession.active().createDataFrame(_to_arrow_table(name, rows))


def make_observations_df(*rows: tuple) -> DataFrame:
    return table("observations", rows)


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a data directory with the test catalog and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    tables = {"feed_catalog": map(astuple, CATALOG)} | tables
    for name in TABLE_NAMES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as sorted tuples with timestamps in UTC."""
    selected_df = df.select(*columns or df.columns)
    return list(
        zip(
            *[
                values.to_pylist()
                for values in selected_df.orderBy(selected_df.columns).toArrow().columns
            ]
        )
    )


def _to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(getattr(schemas, name.upper())))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
