"""Spark utilities for the text operators: Arrow batch sizing, text UDFs and eager shuffle cleanup."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tidewright import session
from tidewright.llm.kernels.text import SLICE_BYTES, iter_text_slices

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings, and use a small Arrow batch size unless the user has set one."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return session.configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return a key that identifies and orders documents even when ids are null or duplicated.

    Rows with the same ``doc_id`` and text have the same key. Different texts that share an id are ordered by hash,
    and rows with a null id sort last.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64("text").alias("version"),
    )


def doc_id_of(key: Column) -> Column:
    """Extract the ``doc_id`` from a :func:`document_key`."""
    return when(~key["unnamed"], key["id"])


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename every column except ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.toDF(*_get_passthrough_aliases(docs))


def restore_passthrough_columns(aliased: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from ``aliased`` and restore their original names.

    ``aliased`` must be derived from ``alias_passthrough_columns(docs)``.
    """
    return aliased.select(_get_passthrough_aliases(docs)).toDF(*docs.columns)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel`` in an Arrow UDF. It gets whole texts, ``slice_bytes`` at a time, and returns a value per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, slice_bytes):
                yield kernel(texts[text_slice])

    return arrow_udf(apply_kernel, result_type)


def map_text_batches(
    docs: DataFrame, kernel: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to a few megabytes of text at a time and return its output rows, such as partial counts."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], 4 * SLICE_BYTES):
                yield kernel(batch["text"][text_slice])

    return docs.select("text").mapInArrow(apply_kernel, schema)


def broadcast_kernel(spark: SparkSession, kernel: object) -> Broadcast:
    """Broadcast an object together with its class definition.

    By default Spark pickles the class by reference, and executors may not be able to import it.
    """

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(kernel),)

    return spark.sparkContext.broadcast(PickleByValue())


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element, which is quadratic on
    long texts. Binding the expression to a lambda argument turns each use into a lookup.
    """
    return transform(array(value), lambda bound: body(bound))[0]


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Use this for queries whose results are staged, since their shuffle output is never read again.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_passthrough_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"carried{index}"
        for index, name in enumerate(docs.columns)
    ]
