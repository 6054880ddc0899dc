"""Geolocations and hexagonal grid cells.

Cells come from a hexagonal grid laid on the six faces of a cube around the
globe (gnomonic projection).  Gnomonic scale is at least 1 everywhere, so a
cell never spans more ground than its projected size: at resolution 8 the
edge is about 0.46 km and no two points of one cell lie more than about
0.92 km apart.  Each coarser level is sqrt(7) times larger.  Ids are 64-bit
integers: resolution (4 bits), face (3 bits) and the two axial coordinates
(28 bits each).  They are not H3 ids; existing ids in the data pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.curves import NUMBER

EARTH_RADIUS_KM = 6371.0088
EDGE_KM_AT_RES_8 = 0.4614
DEFAULT_RESOLUTION = 8

_LOCATION = r"^\s*(" + NUMBER + r")\s*,\s*(" + NUMBER + r")\s*$"


def parse_location(text: Column) -> Column:
    """STRUCT<lat, lon, valid> from ``"lat,lon"``; valid when both parse and lie within range."""
    lat = F.when(text.rlike(_LOCATION), F.regexp_extract(text, _LOCATION, 1).try_cast("double"))
    lon = F.when(text.rlike(_LOCATION), F.regexp_extract(text, _LOCATION, 2).try_cast("double"))
    valid = F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))
    return F.struct(lat.alias("lat"), lon.alias("lon"), valid.alias("valid"))


def add_hex_cell(df: DataFrame, lat: str, lon: str, out: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Add column ``out``: the 64-bit id of the hexagonal cell holding (lat, lon), NULL when either is NULL.

    Computed in stages (unit vector, face coordinates, axial coordinates,
    rounding), each a projection of plain columns.  A value used several times
    is its own column, so the optimizer keeps the stages apart instead of
    repeating sub-expressions.
    """
    edge = EDGE_KM_AT_RES_8 * math.sqrt(7.0) ** (DEFAULT_RESOLUTION - resolution)
    t = f"_hex_{out}_"
    names = [t + n for n in ("x", "y", "z", "face", "px", "py", "q", "r", "s", "rq", "rr", "rs")]
    col = {n[len(t):]: F.col(n) for n in names}
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    df = df.withColumns({t + "x": F.cos(phi) * F.cos(lam), t + "y": F.cos(phi) * F.sin(lam), t + "z": F.sin(phi)})
    x, y, z = col["x"], col["y"], col["z"]
    ax, ay, az = F.abs(x), F.abs(y), F.abs(z)
    on_x = (ax >= ay) & (ax >= az)
    on_y = ~on_x & (ay >= az)
    face = (F.when(on_x, F.when(x > 0, 0).otherwise(1))
            .when(on_y, F.when(y > 0, 2).otherwise(3))
            .otherwise(F.when(z > 0, 4).otherwise(5)))
    df = df.withColumn(t + "face", face)
    on_x, on_y = col["face"] <= 1, (col["face"] >= 2) & (col["face"] <= 3)
    u = F.when(on_x, y / ax).when(on_y, x / ay).otherwise(x / az)
    v = F.when(on_x, z / ax).when(on_y, z / ay).otherwise(y / az)
    df = df.withColumns({t + "px": u * EARTH_RADIUS_KM, t + "py": v * EARTH_RADIUS_KM})
    px, py = col["px"], col["py"]
    # Axial coordinates of a pointy-top hexagonal grid, then cube rounding.
    df = df.withColumns({t + "q": (F.lit(math.sqrt(3.0) / 3.0) * px - F.lit(1.0 / 3.0) * py) / edge,
                         t + "r": (F.lit(2.0 / 3.0) * py) / edge})
    df = df.withColumn(t + "s", -col["q"] - col["r"])
    df = df.withColumns({t + "rq": F.round(col["q"]), t + "rr": F.round(col["r"]), t + "rs": F.round(col["s"])})
    dq, dr, ds = F.abs(col["rq"] - col["q"]), F.abs(col["rr"] - col["r"]), F.abs(col["rs"] - col["s"])
    q_worst = (dq > dr) & (dq > ds)
    fq = F.when(q_worst, -col["rr"] - col["rs"]).otherwise(col["rq"])
    fr = F.when(~q_worst & (dr > ds), -col["rq"] - col["rs"]).otherwise(col["rr"])
    offset = 1 << 27
    cell = (F.shiftleft(F.lit(resolution).cast("long"), 59)
            + F.shiftleft(col["face"].cast("long"), 56)
            + F.shiftleft(fq.cast("long") + offset, 28)
            + (fr.cast("long") + offset))
    return df.withColumn(out, F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), cell)).drop(*names)


def add_location(df: DataFrame, text: str, prefix: str) -> DataFrame:
    """Add ``<prefix>lat``, ``<prefix>lon`` and ``<prefix>valid`` parsed from a ``"lat,lon"`` column."""
    matched = prefix + "matched"
    df = df.withColumn(matched, F.regexp_extract(F.col(text), _LOCATION, 0) != "")
    df = df.withColumns({
        prefix + "lat": F.when(F.col(matched), F.regexp_extract(F.col(text), _LOCATION, 1).try_cast("double")),
        prefix + "lon": F.when(F.col(matched), F.regexp_extract(F.col(text), _LOCATION, 2).try_cast("double")),
    })
    valid = F.coalesce(F.col(prefix + "lat").between(-90.0, 90.0) & F.col(prefix + "lon").between(-180.0, 180.0), F.lit(False))
    return df.withColumn(prefix + "valid", valid).drop(matched)


def add_location_cell(df: DataFrame, text: str, out: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Add ``out``: the cell of a valid ``"lat,lon"`` text in column ``text``, else NULL."""
    p = f"_loc_{out}_"
    df = add_location(df, text, p)
    df = df.withColumns({p + "vlat": F.when(F.col(p + "valid"), F.col(p + "lat")),
                         p + "vlon": F.when(F.col(p + "valid"), F.col(p + "lon"))})
    df = add_hex_cell(df, p + "vlat", p + "vlon", out, resolution)
    return df.drop(p + "lat", p + "lon", p + "valid", p + "vlat", p + "vlon")


def integer_cell(text: Column) -> Column:
    """A cell id given as base-10 64-bit integer text (optional sign, nothing else), else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))
