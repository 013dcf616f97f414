"""Input table schemas and the key columns used in the archive.

A *tier* is one resolution, a *cell* is one position in a tier, a *snapshot* is all cells of a tier at one time,
and a *reading* is one cell at one time. The archive may contain duplicate rows for a reading.
"""

SNAPSHOT = ["resolution", "obs_time"]
CELL = ["resolution", "lat", "lon"]
READING = ["resolution", "obs_time", "lat", "lon"]
OBSERVATION = [*READING, "u", "v"]
TIER_DAY = ["resolution", "obs_day"]
EDGES = ["south", "north", "west", "east"]
GRID_POSITION = ["grid_row", "grid_col"]

FEED_CATALOG = """
    dataset string, resolution string, res_rank int, source_id string, chunk_hours int,
    south double, north double, west double, east double, lat_step double, lon_step double,
    cold_after_days int"""

OBSERVATIONS = (
    "resolution string, obs_time timestamp, lat float, lon float, u float, v float"
)

INGEST_LOG = (
    "dataset string, last_time timestamp, rows_added bigint, ingested_at timestamp"
)

GRID_LINES = (
    "file_id bigint, line_no int, dataset string, landed_at timestamp, line_text string"
)

POINT_REQUESTS = """
    request_id bigint, lat double, lon double, time_text string, resolution string, received_at timestamp"""

SERIES_REQUESTS = """
    request_id bigint, lat double, lon double, start_text string, end_text string, resolution string,
    received_at timestamp"""

AREA_REQUESTS = """
    request_id bigint, south double, north double, west double, east double, time_text string,
    resolution string, received_at timestamp"""

DRIFT_REQUESTS = """
    request_id bigint, lat double, lon double, time_text string, horizon_hours int, resolution string,
    received_at timestamp"""

MAP_VIEWS = """
    view_id bigint, south double, north double, west double, east double, slider int, resolution string,
    taps array<struct<lat: double, lon: double>>"""

BUOY_FIXES = "buoy_id bigint, obs_time timestamp, lat double, lon double"
