"""Pack rows into list columns within a task. This needs no shuffle or state, so it also works on streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_CHUNK = 250_000


def pack_rows(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group each chunk of rows by ``keys``, collecting each column in ``names`` into a ``<name>_list`` column."""
    for chunk in coalesce_batches(batches, ROWS_PER_CHUNK):
        yield from chunk.group_by(keys, use_threads=False).aggregate(
            [(name, "list") for name in names]
        ).to_batches()


def unpack_rows(
    packed: pa.Table, keys: Sequence[str], names: Sequence[str]
) -> pa.Table:
    """Explode the output of :func:`pack_rows` back into individual rows."""
    sizes = pc.list_value_length(packed[f"{names[0]}_list"]).to_numpy()
    key_columns = {key: np.repeat(packed[key].to_numpy(), sizes) for key in keys}
    return pa.table(
        key_columns | {name: pc.list_flatten(packed[f"{name}_list"]) for name in names}
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)
