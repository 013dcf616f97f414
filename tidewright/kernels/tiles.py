"""Sorting and deduplication within tiles, each aggregated by Spark into one row of parallel list columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidewright.kernels.arrays import flag_run_starts

ROWS_PER_SORT = 100_000

STRIPS_SCHEMA = "strips array<struct<lat: float, cells: array<struct<lon: float, u: float, v: float>>>>"
SUBTOTAL_SCHEMA = "matched_rows bigint, readings bigint, sum_u double, sum_v double, sum_speed double, max_speed double"

_SORT_COLUMNS = ["lat", "lon", "u", "v"]


def split_into_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each tile's list columns with one strip per latitude (see ``STRIPS_SCHEMA``).

    The cells in a strip are sorted by longitude, then value.
    """
    for keys, tile_idx, rows in _iter_sorted_chunks(batches):
        is_start = flag_run_starts(tile_idx, rows["lat"].to_numpy())
        cells = _to_list_array(
            pa.StructArray.from_arrays(
                [rows[name] for name in _SORT_COLUMNS[1:]], _SORT_COLUMNS[1:]
            ),
            is_start,
        )
        strips = pa.StructArray.from_arrays(
            [rows["lat"].filter(is_start), cells], ["lat", "cells"]
        )
        yield pa.record_batch(
            keys
            | {"strips": _to_list_array(strips, flag_run_starts(tile_idx[is_start]))}
        )


def deduplicate_readings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate the readings in each tile and append the tile's partial aggregates (see ``SUBTOTAL_SCHEMA``).

    The row with the lowest ``(u, v)`` is kept for each reading, with ``copies`` summed over all its rows.
    """
    for keys, tile_idx, rows in _iter_sorted_chunks(batches):
        unique_idx = np.flatnonzero(
            flag_run_starts(tile_idx, rows["lat"].to_numpy(), rows["lon"].to_numpy())
        )
        copies = np.add.reduceat(rows["copies"].to_numpy(), unique_idx)
        readings = {name: rows[name].take(unique_idx) for name in _SORT_COLUMNS} | {
            "copies": pa.array(copies)
        }
        is_tile_start = flag_run_starts(tile_idx[unique_idx])
        list_cols = {
            f"{name}_list": _to_list_array(values, is_tile_start)
            for name, values in readings.items()
        }

        u, v = (
            readings[name].to_numpy(zero_copy_only=False).astype(float)
            for name in ("u", "v")
        )
        speed, tile_starts = np.sqrt(u * u + v * v), np.flatnonzero(is_tile_start)
        metrics = {
            "matched_rows": copies,
            "readings": np.ones_like(copies),
            "sum_u": u,
            "sum_v": v,
            "sum_speed": speed,
        }
        sums = {
            name: np.add.reduceat(values, tile_starts)
            for name, values in metrics.items()
        }
        yield pa.record_batch(
            keys
            | list_cols
            | sums
            | {"max_speed": np.maximum.reduceat(speed, tile_starts)}
        )


def _iter_sorted_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, dict[str, pa.Array]]]:
    """Yield each chunk's key columns, per-row tile indices, and flattened rows sorted by tile, position and value."""
    for batch in batches:
        sizes = batch["lat_list"].value_lengths().to_numpy()
        list_col_names = [name for name in batch.column_names if name.endswith("_list")]
        for start, end in pairwise(
            [
                *np.flatnonzero(flag_run_starts(np.cumsum(sizes) // ROWS_PER_SORT)),
                len(batch),
            ]
        ):
            keys = dict(
                zip(batch.column_names, batch.slice(start, end - start).columns)
            )
            rows = {
                name.removesuffix("_list"): keys.pop(name).flatten()
                for name in list_col_names
            }
            tile_idx = np.repeat(np.arange(end - start), sizes[start:end])
            order = np.lexsort(
                [
                    *(
                        rows[name].to_numpy(zero_copy_only=False)
                        for name in reversed(_SORT_COLUMNS)
                    ),
                    tile_idx,
                ]
            )
            yield keys, tile_idx, {
                name: values.take(order) for name, values in rows.items()
            }


def _to_list_array(values: pa.Array, is_start: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_start), len(is_start)).astype(np.int32), values
    )
