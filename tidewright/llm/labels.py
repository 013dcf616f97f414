"""Validate and deduplicate quality labels for the operators that train on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one row of ``doc_id`` and ``quality`` per labelled document.

    Rows with a null or a quality other than 0 or 1 are ignored. Documents with conflicting labels count as unlabelled.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return label_ranges.filter("quality = highest").select("doc_id", "quality")
