"""Export lookup results as one JSON document per request. A series has at most 721 readings and an area 10,000."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    date_format,
    element_at,
    size,
    struct,
)

from tidewright.functions import times
from tidewright.functions.nested import collect_in_order, json_text
from tidewright.operators.presentation import VELOCITY_FIELDS
from tidewright.sources.outputs import OutputStore

READING_SCHEMA = """
    struct<
        time: string, lat: double, lon: double, u_ms: double, v_ms: double, speed_ms: double, direction_deg: double,
        resolution: string>"""
POINT_DOCUMENT_SCHEMA = f"request_id bigint, document {READING_SCHEMA}"
LIST_DOCUMENT_SCHEMA = f"request_id bigint, document array<{READING_SCHEMA}>"


def export_points(answers: DataFrame, output: OutputStore, name: str) -> DataFrame:
    """Write one reading object per answered point request, then read the documents back and summarise them."""
    documents = answers.filter("status = 'ok'").select(
        "request_id", _reading_struct().alias("document")
    )
    return _summarise_documents(
        output.documents(name, documents, POINT_DOCUMENT_SCHEMA), array("document")
    )


def export_lists(answers: DataFrame, output: OutputStore, name: str) -> DataFrame:
    """Write one array of reading objects in ``seq`` order per answered series or area request, and return a summary."""
    documents = answers.groupBy("request_id").agg(
        collect_in_order(_reading_struct(), "seq").alias("document")
    )
    return _summarise_documents(
        output.documents(name, documents, LIST_DOCUMENT_SCHEMA), col("document")
    )


def _summarise_documents(documents: DataFrame, readings: Column) -> DataFrame:
    """Return each document as a JSON string, with its reading count, first and last timestamps, and maximum speed."""
    return documents.select(
        "request_id",
        size(readings).alias("readings"),
        element_at(readings, 1)["time"].alias("first_time"),
        element_at(readings, -1)["time"].alias("last_time"),
        array_max(readings["speed_ms"]).alias("max_speed_ms"),
        json_text("document").alias("document"),
    )


def _reading_struct() -> Column:
    time = date_format("obs_time", times.ISO_OFFSET_FORMAT).alias("time")
    return struct(time, "lat", "lon", *VELOCITY_FIELDS, "resolution")
