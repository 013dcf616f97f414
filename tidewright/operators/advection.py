"""Advect a table of objects through the archived currents in hourly steps.

Each step depends on the previous one, and a join per step would shuffle the archive up to 120 times. Instead, each
group of objects is co-partitioned with only the cells it may need, sorted by time, and a single task computes all of
the group's steps while streaming over those cells. :mod:`.zoning` builds the groups and bounds the data sent to each.

Results are exact. An object that leaves the zone covered by its group's cells is paused, and the next pass regroups
it from its current position.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.functions.numbers import to_exact_double
from tidewright.kernels.stepping import CELL_VALUES, SteppingConfig, step_partition
from tidewright.operators.snapshots import SnapshotList
from tidewright.operators.zoning import (
    ObjectGroups,
    ActiveObjects,
    ZonePartitioner,
    time_after_steps,
)
from tidewright.session import small_arrow_batches
from tidewright.sizing import spread
from tidewright.sources.staging import stage, stage_with_metrics

logger = logging.getLogger(__name__)

TOLERANCE_MINUTES = 35
TASK_WAVES = 4

# When only the fastest objects remain, each pass doubles their zone size, up to this factor.
MAX_WIDENING = 4

_STATE = ["seed", "tier", "steps", "step", "clock", "lat", "lon", "drifted_nm"]
_OUTCOME = "paused boolean, u double, v double, resolution string"
_ON_PATH = "path_lat double, path_lon double"


def advect(
    seeds: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    *,
    backward: bool = False,
    radius: float | None = None,
    ends_only: bool = False,
    paths: DataFrame | None = None,
    report: Sequence[Column] = (),
) -> DataFrame:
    """Advect each of the ``seeds`` for ``steps`` hourly steps (at least 1) from ``lat``, ``lon`` and ``start_time``.

    ``seed`` identifies an object and may be of any type. A non-null ``tier`` restricts it to that tier. Each step
    uses the nearest reading within 35 minutes from the finest tier that has one, at any distance or, if ``radius``
    is set, strictly within that many degrees. Steps use the decimal values of ``u`` and ``v``. If there is no
    reading, the object does not move for that hour.

    Returns ``seed``, ``steps``, ``step``, ``step_time``, the unrounded ``lat`` and ``lon`` after the step, and the
    ``u``, ``v`` and ``resolution`` of the reading used. These three are null at step 0, and 0, 0 and null if there is
    no reading. With ``ends_only``, only the last step of each object is returned.

    ``paths`` holds reference positions for comparison: one ``lat`` and ``lon`` per ``path_id`` and ``time``. If given,
    each ``seed`` must be a struct with a ``path_id``, whose path has a position at the start time and at every step
    time, and none in between. The reference position is added to each step as ``path_lat`` and ``path_lon``.

    ``report`` is a projection over all of these columns and ``drifted_nm``, the cumulative track length. It is applied
    before the steps are staged, so only the selected columns are stored.
    """
    rules = SteppingConfig(
        -1 if backward else 1,
        TOLERANCE_MINUTES * times.MICROS_PER_MINUTE,
        radius,
        ends_only,
    )
    default_cols = [
        "seed",
        "steps",
        "step",
        "step_time",
        "lat",
        "lon",
        "u",
        "v",
        "resolution",
    ]
    initial_state = _initialise_state(seeds, rules)
    colocation_keys = []
    if paths is not None:
        path_cols = dict.fromkeys(
            StructType.fromDDL(_ON_PATH).names, lit(None).cast("double")
        )
        initial_state, default_cols, colocation_keys = (
            initial_state.withColumns(path_cols),
            [*default_cols, *path_cols],
            ["seed.path_id"],
        )
        paths = stage(
            paths.select(
                "path_id",
                (unix_micros("time") * rules.sign).alias("clock"),
                "lat",
                "lon",
            )
        )

    def with_report(points: DataFrame) -> DataFrame:
        with_step_time = points.withColumn("step_time", time_after_steps(lit(0), rules))
        return with_step_time.withColumn("point", struct(*(report or default_cols)))

    start_points, metrics = stage_with_metrics(
        initial_state, objects=count("*"), steps=F.max("steps")
    )
    objects = ActiveObjects(
        start_points.select(_STATE), metrics["objects"], metrics["steps"]
    )
    partitioner = ZonePartitioner(
        SnapshotList(observations, _get_active_time_windows(start_points, rules)),
        catalog,
        rules,
        colocation_keys,
    )
    pass_results, zone_scale = [], 1
    while objects.count:
        logger.info(
            "drift pass %d moves %d objects", len(pass_results) + 1, objects.count
        )
        groups = partitioner.groups(objects, zone_scale)
        with small_arrow_batches(seeds.sparkSession):
            points, objects = _stage_pass(
                with_report(_move(groups, paths, catalog, rules))
            )
        pass_results.append(points)
        zone_scale = (
            zone_scale if groups.cut_short else min(2 * zone_scale, MAX_WIDENING)
        )
    return reduce(
        DataFrame.unionByName,
        pass_results,
        with_report(start_points.filter(lit(not ends_only))).select("point.*"),
    )


def _stage_pass(moved: DataFrame) -> tuple[DataFrame, ActiveObjects]:
    """Stage one pass and return the ``point`` of each step, plus the full state of the ``paused`` objects only."""
    is_paused = col("paused")
    staged, metrics = stage_with_metrics(
        moved.select(
            when(~is_paused, col("point")).alias("point"),
            when(is_paused, struct(*_STATE)).alias("state"),
        ),
        objects=count("state"),
        steps=expr("max(state.steps - state.step)"),
    )
    is_step = isnull("state.step")
    state = staged.filter(~is_step).select("state.*")
    objects = ActiveObjects(
        stage(state) if metrics["objects"] else state,
        metrics["objects"],
        metrics["steps"],
    )
    return staged.filter(is_step).select("point.*"), objects


def _initialise_state(seeds: DataFrame, rules: SteppingConfig) -> DataFrame:
    state = {
        "tier": col("tier").cast("string"),
        "step": lit(0),
        "clock": unix_micros("start_time") * rules.sign,
        "lat": to_exact_double("lat"),
        "lon": to_exact_double("lon"),
        "drifted_nm": lit(0.0),
    }
    initial_outcome = [
        "true AS paused",
        "double(NULL) AS u",
        "double(NULL) AS v",
        "string(NULL) AS resolution",
    ]
    return seeds.withColumns(state).selectExpr(*_STATE, *initial_outcome)


def _get_active_time_windows(objects: DataFrame, rules: SteppingConfig) -> DataFrame:
    time_bounds = [
        time_after_steps(lit(0), rules),
        time_after_steps(col("steps"), rules),
    ]
    return objects.select(
        "tier",
        times.add_minutes(least(*time_bounds), -TOLERANCE_MINUTES).alias(
            "window_start"
        ),
        times.add_minutes(greatest(*time_bounds), TOLERANCE_MINUTES).alias(
            "window_end"
        ),
    )


def _move(
    groups: ObjectGroups,
    paths: DataFrame | None,
    catalog: Catalog,
    rules: SteppingConfig,
) -> DataFrame:
    """Compute the steps of one pass with a single shuffle. Every object ends up either finished or paused."""
    objects = groups.objects.select("group", struct(*_STATE).alias("object"))
    outcome_ddl = _OUTCOME
    if paths is not None:
        objects = objects.unionByName(
            _get_reference_positions(groups.objects, paths), allowMissingColumns=True
        )
        outcome_ddl = f"{_OUTCOME}, {_ON_PATH}"
    clock = unix_micros("obs_time") * rules.sign

    # Four float arrays take a third of the bytes of one array of structs.
    array_cols = {f"{name}_list": col("cells")[name] for name in CELL_VALUES}
    velocity_field = groups.field.withColumns(
        {"clock": clock, "res_rank": catalog.tier_rank()} | array_cols
    )
    velocity_field = velocity_field.drop("obs_time", "cells")

    # Object and reference position rows have a null clock, so they sort before their group's cells.
    partitioned = spread(
        objects.unionByName(velocity_field, allowMissingColumns=True),
        "group",
        waves=TASK_WAVES,
    )
    sorted_rows = partitioned.sortWithinPartitions(
        "group", asc_nulls_first("clock"), "resolution"
    )
    state_schema = groups.objects.select(_STATE).schema.toNullable()
    output_schema = StructType(
        state_schema.fields + StructType.fromDDL(outcome_ddl).fields
    )
    return sorted_rows.mapInArrow(partial(step_partition, rules=rules), output_schema)


def _get_reference_positions(objects: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each reference ``position`` once per group that has an object to compare with it."""
    clock_ranges = objects.groupBy("group", "seed.path_id").agg(
        F.min("clock").alias("first_clock"),
        F.max(col("clock") + expr("steps - step") * times.MICROS_PER_HOUR).alias(
            "last_clock"
        ),
    )
    positions = clock_ranges.join(paths, "path_id").filter(
        "clock BETWEEN first_clock AND last_clock"
    )
    return positions.select(
        "group", struct("path_id", "clock", "lat", "lon").alias("position")
    )
