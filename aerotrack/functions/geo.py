"""Great-circle geometry as Spark Column expressions.

Distances use the haversine form on a sphere. Points are also mapped to 3-D
Cartesian coordinates (km) so that a radius search becomes an equi-join on cubic
grid cells: a chord is never longer than its arc, so two points within ``r`` km on
the sphere are within ``r`` km on every axis. Cells are cut in 3-D, so the
antimeridian and the poles need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Mean Earth radius in km used for every distance in the flight tables.
EARTH_RADIUS_KM = 6371.0
# A movement belongs to a facility strictly closer than this many km.
MATCH_RADIUS_KM = 5.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The haversine term is clamped to 1 with ``when`` (not ``least``, which would turn
    a null into 1) so rounding on antipodal points never yields NaN; a null input
    gives a null distance.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))


def xyz_km(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in km of a point on the sphere."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    return (
        F.lit(radius_km) * F.cos(phi) * F.cos(lmb),
        F.lit(radius_km) * F.cos(phi) * F.sin(lmb),
        F.lit(radius_km) * F.sin(phi),
    )


def grid_cell(lat, lon, side_km: float) -> Column:
    """The cube of side ``side_km`` that holds a point, as a struct of three longs."""
    x, y, z = xyz_km(lat, lon)
    return F.struct(
        F.floor(x / side_km).alias("cx"),
        F.floor(y / side_km).alias("cy"),
        F.floor(z / side_km).alias("cz"),
    )


def reach_cells(lat, lon, reach_km: float, side_km: float) -> Column:
    """Every cube of side ``side_km`` that a point within ``reach_km`` of this one may lie in.

    Per axis the candidates are the cells of ``v - reach`` and ``v + reach``; with
    ``side_km >= 2 * reach_km`` those are one or two adjacent cells, so a point
    expands to at most 8 cells (at most 27 when ``side_km >= reach_km``).
    """
    x, y, z = xyz_km(lat, lon)

    def axis(v: Column) -> Column:
        lo = F.floor((v - reach_km) / side_km)
        hi = F.floor((v + reach_km) / side_km)
        return F.sequence(lo, hi)

    return F.flatten(
        F.transform(
            axis(x),
            lambda cx: F.flatten(
                F.transform(
                    axis(y),
                    lambda cy: F.transform(
                        axis(z),
                        lambda cz: F.struct(
                            cx.alias("cx"), cy.alias("cy"), cz.alias("cz")
                        ),
                    ),
                )
            ),
        )
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``gcd_distance(lat1, lon1, lat2, lon2)`` (km) for use in Spark SQL text.

    Same formula as :func:`haversine_km`; a null coordinate gives a null distance.
    """
    h = (
        "POW(SIN(RADIANS(lat2 - lat1) / 2), 2) + COS(RADIANS(lat1)) * COS(RADIANS(lat2)) "
        "* POW(SIN(RADIANS(lon2 - lon1) / 2), 2)"
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION gcd_distance(
            lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
        RETURNS DOUBLE
        RETURN 2 * {EARTH_RADIUS_KM} * ASIN(SQRT(CASE WHEN {h} > 1 THEN 1D ELSE {h} END))
        """
    )
