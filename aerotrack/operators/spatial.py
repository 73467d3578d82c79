"""Radius join and nearest-facility search.

Facilities are indexed by 3-D grid cells: each facility is listed in every cell a
point within the search radius may fall in (at most 8 cells when the cell side is
twice the radius). A point then looks up exactly one cell, its own, with an
equi-join, and measures the exact haversine distance to the few facilities listed
there. Each (point, facility) pair is considered once, with no nested-loop join,
and the big side (positions or movements) is never shuffled when the index is
broadcast.

The index holds one row per occupied cell with the facilities of that cell as an
array. Cells are fixed physical volumes, so the arrays are bounded by how densely
facilities can be built, not by the size of the position data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotrack.functions.geo import (
    EARTH_RADIUS_KM,
    MATCH_RADIUS_KM,
    grid_cell,
    haversine_km,
    reach_cells,
    xyz_km,
)
from aerotrack.operators.sizing import MAX_BROADCAST_ROWS, at_most, broadcast_if_small
from aerotrack.session import checkpointed

# Widening of the cell reach so floating-point rounding can never drop a pair (1 mm).
_REACH_SLACK_KM = 1e-6


def facility_index(
    facilities: DataFrame,
    reach_km: float,
    side_km: float,
    id_col: str = "id",
    lat_col: str = "latitude_deg",
    lon_col: str = "longitude_deg",
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per cell: ``cx, cy, cz, _facs`` (array of id, lat, lon and payload)."""
    fac = F.struct(
        F.col(id_col).alias("id"),
        F.col(lat_col).cast("double").alias("flat"),
        F.col(lon_col).cast("double").alias("flon"),
        *[F.col(c) for c in payload],
    )
    exploded = facilities.where(
        F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull()
    ).select(
        F.explode(reach_cells(lat_col, lon_col, reach_km, side_km)).alias("_cell"),
        fac.alias("_fac"),
    )
    return exploded.groupBy(
        F.col("_cell.cx").alias("cx"),
        F.col("_cell.cy").alias("cy"),
        F.col("_cell.cz").alias("cz"),
    ).agg(F.collect_list("_fac").alias("_facs"))


def _lookup(
    points: DataFrame,
    index: DataFrame,
    side_km: float,
    lat: str,
    lon: str,
    small_index: bool,
) -> DataFrame:
    cell = grid_cell(lat, lon, side_km)
    keyed = points.select(
        "*",
        cell["cx"].alias("_cx"),
        cell["cy"].alias("_cy"),
        cell["cz"].alias("_cz"),
    )
    idx = index.select(
        F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("cz").alias("_cz"), "_facs"
    )
    if small_index:
        idx = F.broadcast(idx)
    joined = keyed.join(idx, ["_cx", "_cy", "_cz"], "left")
    return joined.drop("_cx", "_cy", "_cz")


def index_fits(facilities: DataFrame, cells_per_facility: int, max_entries: int) -> bool:
    """Whether a cell index may be broadcast: each facility is listed in at most
    ``cells_per_facility`` cells, so a measured facility count bounds its size."""
    return at_most(facilities, max_entries // cells_per_facility)


def facilities_near(
    points: DataFrame,
    facilities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    radius_km: float = MATCH_RADIUS_KM,
) -> DataFrame:
    """Id and place of all facilities within ``radius_km`` of a point, and of some a little further away.

    Worth it before a join of few stored points with many facilities: the join then indexes
    only facilities that can match, instead of shuffling all of them.
    """
    reach = radius_km + _REACH_SLACK_KM
    held = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(grid_cell(lat, lon, 2 * reach).alias("_cell"))
    placed = facilities.where(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull())
    listed = placed.select(
        "id",
        "latitude_deg",
        "longitude_deg",
        F.explode(reach_cells("latitude_deg", "longitude_deg", reach, 2 * reach)).alias("_cell"),
    )
    return listed.join(broadcast_if_small(held.distinct()), "_cell", "left_semi").drop("_cell").distinct()


def _scored(lat: str, lon: str) -> Column:
    """The looked-up facilities with ``distance_km`` from the point, as an array."""
    return F.transform(
        F.coalesce(F.col("_facs"), F.array()),
        lambda f: F.struct(
            haversine_km(F.col(lat), F.col(lon), f["flat"], f["flon"]).alias("distance_km"),
            f.alias("fac"),
        ),
    )


def with_candidates(
    points: DataFrame,
    facilities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    radius_km: float = MATCH_RADIUS_KM,
    payload: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``_cands``: facilities strictly within ``radius_km`` of each point.

    Each element is ``struct(distance_km, fac struct(id, flat, flon, *payload))``.
    Points with a null coordinate or no facility in range get an empty array.
    """
    reach = radius_km + _REACH_SLACK_KM
    side = 2 * reach
    index = facility_index(facilities, reach, side, payload=payload)
    small = index_fits(facilities, 8, max_broadcast_rows)
    looked = _lookup(points, index, side, lat, lon, small)
    cands = F.filter(_scored(lat, lon), lambda c: c["distance_km"] < radius_km)
    return looked.withColumn("_cands", cands).drop("_facs")


def radius_join(
    points: DataFrame,
    facilities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    radius_km: float = MATCH_RADIUS_KM,
    payload: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Every (point, facility) pair strictly within ``radius_km``: points + id + distance_km."""
    c = with_candidates(points, facilities, lat, lon, radius_km, payload, max_broadcast_rows)
    out = c.select("*", F.explode("_cands").alias("_c")).drop("_cands")
    return out.select(
        *[x for x in out.columns if x != "_c"],
        F.col("_c.fac.id").alias("id"),
        *[F.col(f"_c.fac.{p}").alias(p) for p in payload],
        F.col("_c.distance_km").alias("distance_km"),
    )


def with_nearest(
    points: DataFrame,
    facilities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    radius_km: float = MATCH_RADIUS_KM,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``nearest_id`` and ``nearest_km``: the closest facility within the radius, lowest id on ties.

    Per row, without any shuffle of the points: the minimum is taken over the
    candidate array.
    """
    c = with_candidates(points, facilities, lat, lon, radius_km, (), max_broadcast_rows)
    best = F.array_min(
        F.transform(
            "_cands", lambda x: F.struct(x["distance_km"].alias("d"), x["fac"]["id"].alias("id"))
        )
    )
    return (
        c.withColumn("_best", best)
        .withColumn("nearest_id", F.col("_best.id"))
        .withColumn("nearest_km", F.col("_best.d"))
        .drop("_cands", "_best")
    )


# Search levels (cell side in km) for the unbounded nearest search. Points that no level
# resolves are far from every facility, and are looked up by the cell they lie in.
NEAREST_LEVELS_KM = (25.0, 200.0)
_FAR_SIDE_KM = 100.0
_WIDE_SIDE_KM = 400.0


def _chord_km(arc_km: Column) -> Column:
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.sin(arc_km / F.lit(2.0 * EARTH_RADIUS_KM))


def _apart_km(a: Sequence[Column], b: Sequence[Column]) -> Column:
    return F.sqrt(sum((u - v) * (u - v) for u, v in zip(a, b, strict=True)))


def _far_index(points: DataFrame, facilities: DataFrame, lat: str, lon: str) -> DataFrame:
    """One row per cell that holds points: the facilities that can be nearest to a point in it.

    Facilities are grouped into wide cells first. One facility of each gives an upper bound for
    the distance from the middle of a cell of points, and only wide cells that reach within this
    bound are opened. Of their facilities, those stay that are further away than the nearest one
    by no more than the cell's diagonal. The number of cells of either kind is bounded by the
    Earth's surface, whatever the number of points and facilities.
    """
    diagonal = _FAR_SIDE_KM * math.sqrt(3)
    axes = ("cx", "cy", "cz")
    middle = [(F.col(c) + 0.5) * _FAR_SIDE_KM for c in axes]
    placed = facilities.where(F.col("latitude_deg").isNotNull() & F.col("longitude_deg").isNotNull()).select(
        grid_cell("latitude_deg", "longitude_deg", _WIDE_SIDE_KM).alias("wide"),
        F.struct(*(v.alias(n) for v, n in zip(xyz_km("latitude_deg", "longitude_deg"), "xyz", strict=True))).alias("at"),
        F.struct("id", F.col("latitude_deg").alias("flat"), F.col("longitude_deg").alias("flon")).alias("fac"),
    )
    wide_cells = placed.groupBy("wide").agg(F.min("at").alias("at")).agg(F.collect_list(F.struct("wide", "at"))).scalar()

    def from_middle(at: Column) -> Column:
        return _apart_km(middle, [at[n] for n in "xyz"])

    def wide_from_middle(wide: Column) -> Column:
        return _apart_km(middle, [(wide[c] + 0.5) * _WIDE_SIDE_KM for c in axes])

    cells = points.select(grid_cell(lat, lon, _FAR_SIDE_KM).alias("_cell")).distinct().select("_cell.*")
    cells = cells.withColumn("wide_cells", wide_cells)
    cells = cells.withColumn("bound", F.array_min(F.transform("wide_cells", lambda w: from_middle(w["at"]))) + diagonal)
    reach = F.col("bound") + _WIDE_SIDE_KM * math.sqrt(3) / 2 + _REACH_SLACK_KM
    opened = F.filter("wide_cells", lambda w: wide_from_middle(w["wide"]) <= reach)
    near = cells.select(*axes, F.explode(F.transform(opened, lambda w: w["wide"])).alias("wide")).join(placed, "wide")
    near = near.select(*axes, "fac", from_middle(F.col("at")).alias("km"))
    nearest = F.min("km").over(Window.partitionBy(*axes))
    kept = near.withColumn("nearest", nearest).where(F.col("km") <= F.col("nearest") + diagonal + _REACH_SLACK_KM)
    return kept.groupBy(*axes).agg(F.collect_list("fac").alias("_facs"))


def nearest_any_distance(
    points: DataFrame,
    facilities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    levels_km: Sequence[float] = NEAREST_LEVELS_KM,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``nearest_km``: distance to the nearest facility anywhere (null for null coordinates).

    Exact, by widening search: at a level with cell side ``s`` a facility is listed in
    the 27 cells around its own, so a point sees every facility in its neighbouring
    cells; when the best of them is within chord distance ``s`` no facility outside
    can be nearer. Unresolved points go on to the next, coarser level, and what is left
    then is compared with the few facilities that can be nearest to a point in its cell.
    The input should be cheap to recompute or persisted, since each level reads it again; a
    level redoes the (broadcast, shuffle-free) lookups of the levels before it, which
    measured cheaper than writing each level out. Only the points left after the last level
    are checkpointed, when the search is set up.
    """
    has_coord = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    out = points.where(~has_coord).withColumn("nearest_km", F.lit(None).cast("double"))
    pending = points.where(has_coord)
    small = index_fits(facilities, 27, max_broadcast_rows)
    best = F.array_min(F.transform(_scored(lat, lon), lambda x: x["distance_km"]))
    for side in levels_km:
        looked = _lookup(pending, facility_index(facilities, side, side), side, lat, lon, small)
        scored = looked.withColumn("nearest_km", best).drop("_facs")
        done = F.coalesce(_chord_km(F.col("nearest_km")) <= side, F.lit(False))
        out = out.unionByName(scored.where(done))
        pending = scored.where(~done).drop("nearest_km")
    pending = checkpointed(points.sparkSession, pending)
    far = _lookup(pending, _far_index(pending, facilities, lat, lon), _FAR_SIDE_KM, lat, lon, False)
    return out.unionByName(far.withColumn("nearest_km", best).drop("_facs"))
