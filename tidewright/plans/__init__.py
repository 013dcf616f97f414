"""Predefined jobs over a data directory. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the input tables as ``<name>.parquet``. Jobs that write also take an ``output`` directory, which
defaults to a new one under ``spark.checkpoint.dir``. If a result can be expressed in plain SQL, ``sql/`` contains a
reference query named after the job, and the tests check the job's output against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewright.plans import analytics, drift, ingest, lookups, streams
