"""Sort rows along a Z-order curve to cluster them by both latitude and longitude.

Parquet stores min/max statistics for each column per row group and page. When sorted by latitude and then longitude,
each spans the full longitude range. In Z-order each covers a compact area, so a narrow bounding box skips most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

# Coordinates are offset by MAX_DEGREES to make them non-negative, then quantized to steps of about 7 m.
STEPS_PER_DEGREE = 1 << 14
MAX_DEGREES = 512

# Shifts and masks that spread the bits of a 32-bit integer over alternating bits of a 64-bit integer.
_BIT_SPREAD_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def sort_in_z_order(df: DataFrame, *leading_cols: Column | str) -> DataFrame:
    """Sort each partition by ``leading_cols``, then by the interleaved bits of ``lat`` and ``lon``.

    The key is materialized as a column because Spark would re-evaluate a sort expression for every comparison. Rows
    pass through a generator because a write drops the entire sort if it can infer that a partition column is constant.
    """
    bit_cols = {"lat": "lat_bits", "lon": "lon_bits"}
    clamp_sql = f"least(greatest(double({{}}), -{MAX_DEGREES}), {MAX_DEGREES})"
    quantize_sql = f"bigint(({clamp_sql} + {MAX_DEGREES}) * {STEPS_PER_DEGREE})"
    keyed = df.withColumns(
        {bits: expr(quantize_sql.format(name)) for name, bits in bit_cols.items()}
    )
    for shift, mask in _BIT_SPREAD_MASKS.items():
        spread_bits = {
            bits: expr(f"({bits} | shiftleft({bits}, {shift})) & {mask}")
            for bits in bit_cols.values()
        }
        keyed = keyed.withColumns(spread_bits)
    z_order = expr("shiftleft(lat_bits, 1) | lon_bits").alias("z_order")
    keyed = keyed.select(inline(array(struct(*df.columns, z_order))))
    return keyed.sortWithinPartitions(*leading_cols, "z_order").drop("z_order")
