"""Column expressions used across the jobs."""

from aerotrack.functions.geo import (
    EARTH_RADIUS_KM,
    MATCH_RADIUS_KM,
    grid_cell,
    haversine_km,
    reach_cells,
    register_sql_functions,
    xyz_km,
)
from aerotrack.functions.ids import id_number, id_rank
from aerotrack.functions.timekeys import (
    HOUR_PATTERN,
    epoch_hour_key,
    file_hour_key,
    hour_index,
    hour_index_key,
    hour_key,
    key_to_hour_index,
    key_to_hour_start,
    previous_hour_key,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "MATCH_RADIUS_KM",
    "HOUR_PATTERN",
    "epoch_hour_key",
    "file_hour_key",
    "grid_cell",
    "haversine_km",
    "hour_index",
    "hour_index_key",
    "hour_key",
    "id_number",
    "id_rank",
    "key_to_hour_index",
    "key_to_hour_start",
    "previous_hour_key",
    "reach_cells",
    "register_sql_functions",
    "xyz_km",
]
