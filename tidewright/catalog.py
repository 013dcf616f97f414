"""The feed catalog: one configuration entry per source dataset and the resolution tier it populates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, create_map, floor, lit, try_element_at

from tidewright import schemas
from tidewright.functions.numbers import to_exact_double
from tidewright.sizing import collect_if_small

MAX_FEEDS = 1000


class CatalogError(ValueError):
    """Raised when the catalog is invalid or does not contain a requested dataset."""


@dataclass(frozen=True)
class Feed:
    """A source dataset. A lower ``res_rank`` is a finer tier; bounds and steps are in degrees."""

    dataset: str
    resolution: str
    res_rank: int
    source_id: str
    chunk_hours: int
    south: float
    north: float
    west: float
    east: float
    lat_step: float
    lon_step: float
    cold_after_days: int

    def __post_init__(self) -> None:
        if missing := [name for name, value in asdict(self).items() if value is None]:
            raise CatalogError(f"feed {self.dataset!r} has no {', '.join(missing)}")
        if min(self.chunk_hours, self.lat_step, self.lon_step) <= 0:
            raise CatalogError(
                f"feed {self.dataset!r} needs positive chunk_hours, lat_step and lon_step"
            )


class Catalog:
    """The configured feeds, ordered from finest to coarsest resolution.

    The catalog is configuration, so its size is validated once and its values are inlined in query plans as literals.
    Looking up a tier's rank or grid therefore needs no join and also works on streaming DataFrames.
    """

    def __init__(self, feeds: Iterable[Feed]) -> None:
        self.feeds = tuple(sorted(feeds, key=lambda feed: feed.res_rank))
        if not 0 < len(self.feeds) <= MAX_FEEDS:
            raise CatalogError(f"a catalog needs between 1 and {MAX_FEEDS} feeds")
        for name in ("dataset", "resolution", "res_rank"):
            if len({getattr(feed, name) for feed in self.feeds}) < len(self.feeds):
                raise CatalogError(f"two feeds have the same {name}")

    @classmethod
    def from_frame(cls, df: DataFrame) -> Catalog:
        """Load a catalog from a DataFrame, rejecting one with more than ``MAX_FEEDS`` rows."""
        return cls(
            Feed(**row.asDict()) for row in collect_if_small(df, MAX_FEEDS) or []
        )

    def __iter__(self) -> Iterator[Feed]:
        return iter(self.feeds)

    @property
    def tiers(self) -> list[str]:
        return [feed.resolution for feed in self]

    @property
    def datasets(self) -> list[str]:
        return [feed.dataset for feed in self]

    def only(self, dataset: str | None) -> Catalog:
        """Return the catalog filtered to ``dataset``, or the full catalog if it is ``None``."""
        if dataset is None:
            return self
        if dataset not in self.datasets:
            raise CatalogError(
                f"unknown dataset {dataset!r}; the catalog has {', '.join(self.datasets)}"
            )
        return Catalog(feed for feed in self if feed.dataset == dataset)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the feeds as a DataFrame, for reports that need a row per feed even when it has no data."""
        return spark.createDataFrame(
            pa.Table.from_pylist([asdict(feed) for feed in self]), schemas.FEED_CATALOG
        )

    def of_tier(self, field: str, tier_col: str = "resolution") -> Column:
        """Look up a feed's ``field`` by the tier name in ``tier_col``; null for an unknown tier."""
        return self._lookup("resolution", field, tier_col)

    def of_dataset(self, field: str, dataset_col: str = "dataset") -> Column:
        """A feed's ``field`` for the dataset named in column ``dataset``; null for an unknown dataset."""
        return self._lookup("dataset", field, dataset_col)

    def tier_rank(self) -> Column:
        """Return the rank of the tier in the ``resolution`` column, finest first. Unknown tiers rank last."""
        return coalesce(self.of_tier("res_rank"), lit(self.feeds[-1].res_rank + 1))

    def cell_size(self, step_field: str, tier_col: str = "resolution") -> Column:
        """Return the ``lat_step`` or ``lon_step`` used to partition work. Unknown tiers use the finest tier's step."""
        return coalesce(
            self.of_tier(step_field, tier_col), lit(getattr(self.feeds[0], step_field))
        )

    def grid_position(self, tier_col: str = "resolution") -> dict[str, Column]:
        """Map ``lat`` and ``lon`` to ``grid_row`` and ``grid_col`` on the grid of the tier in ``tier_col``."""

        def grid_index(
            coordinate_col: str, origin_field: str, step_field: str
        ) -> Column:
            offset = to_exact_double(coordinate_col) - self.of_tier(
                origin_field, tier_col
            )
            return floor(offset / self.of_tier(step_field, tier_col) + 0.5).cast("int")

        return {
            "grid_row": grid_index("lat", "south", "lat_step"),
            "grid_col": grid_index("lon", "west", "lon_step"),
        }

    def _lookup(self, key_field: str, value_field: str, key_col: str) -> Column:
        map_entries = [
            lit(getattr(feed, name))
            for feed in self
            for name in (key_field, value_field)
        ]
        return try_element_at(create_map(*map_entries), key_col)
