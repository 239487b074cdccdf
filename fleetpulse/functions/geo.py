"""Great-circle distance from points to latitude/longitude boxes.

A box is the spherical polygon with corners (west, south), (east, south), (east, north),
(west, north) whose edges are great-circle arcs.  The distance from a point is 0 inside the
box, else the least great-circle distance to its four edges.  Boxes are a small, size-checked
lookup, so each one becomes a constant in a column expression: the nearest box is found by a
projection over the points, with no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres.
EARTH_RADIUS_M = 6371008.8


def _unit(lat: float, lng: float) -> tuple[float, float, float]:
    la, lo = math.radians(lat), math.radians(lng)
    return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _norm(a):
    n = math.sqrt(_dot(a, a))
    return (a[0] / n, a[1] / n, a[2] / n) if n > 0 else a


def box_constants(west: float, south: float, east: float, north: float) -> list[dict[str, float]]:
    """Per edge of a box: the corners a and b, the inward unit normal n, and the arc-span normals u, v."""
    corners = [_unit(south, west), _unit(south, east), _unit(north, east), _unit(north, west)]
    centre = _unit((south + north) / 2.0, (west + east) / 2.0)
    edges = []
    for i in range(4):
        a, b = corners[i], corners[(i + 1) % 4]
        n = _norm(_cross(a, b))
        side = 1.0 if _dot(n, centre) >= 0 else -1.0
        n = tuple(side * c for c in n)
        # The foot of the perpendicular lies on the arc when p.u >= 0 and p.v >= 0.
        u, v = _cross(n, a), _cross(b, n)
        # A box without width or height has edges that are single points, and no inside.
        edges.append({"long": float(a != b)} | {f"{name}{axis}": vec[k] for name, vec in (("a", a), ("b", b), ("n", n), ("u", u), ("v", v))
                      for k, axis in enumerate("xyz")})
    return edges


def _sql_double(v: float) -> str:
    return f"{float(v)!r}D"


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def boxes_literal_sql(boxes: Sequence[tuple[str, float, float, float, float]]) -> str:
    """The boxes and their edge constants as one SQL array literal (built in a single call)."""
    items = []
    for name, w, s, e, n in boxes:
        edges = ["named_struct(" + ", ".join(f"'{k}', {_sql_double(v)}" for k, v in edge.items()) + ")"
                 for edge in box_constants(w, s, e, n)]
        items.append(f"named_struct('city', {_sql_string(name)}, 'edges', array({', '.join(edges)}))")
    return f"array({', '.join(items)})"


def nearest_box(lat: str, lng: str, boxes: Sequence[tuple[str, float, float, float, float]]) -> Column:
    """Struct (distance_m, city) of the nearest box; ties go to the least name; NULL without a point.

    `lat` and `lng` name the point's columns; `boxes` holds (name, west, south, east, north) rows
    with no NULL bounds.  The boxes become one literal array; a higher-order `transform`
    measures every box and `array_min` keeps the nearest, so the expression stays the same size
    however many boxes there are.  The whole expression is handed to Spark as SQL text.
    """
    if not boxes:
        return F.lit(None).cast("struct<distance_m: double, city: string>")
    la, lo = f"radians(`{lat}`)", f"radians(`{lng}`)"
    p = (f"(cos({la}) * cos({lo}))", f"(cos({la}) * sin({lo}))", f"sin({la})")

    def dot(v: str) -> str:
        return f"({p[0]} * e.{v}x + {p[1]} * e.{v}y + {p[2]} * e.{v}z)"

    def angle_to(v: str) -> str:
        cx = f"({p[1]} * e.{v}z - {p[2]} * e.{v}y)"
        cy = f"({p[2]} * e.{v}x - {p[0]} * e.{v}z)"
        cz = f"({p[0]} * e.{v}y - {p[1]} * e.{v}x)"
        return f"atan2(sqrt({cx} * {cx} + {cy} * {cy} + {cz} * {cz}), {dot(v)})"

    edge = (f"CASE WHEN e.long > 0 AND {dot('u')} >= 0 AND {dot('v')} >= 0 THEN asin(least(abs({dot('n')}), 1.0D)) "
            f"ELSE least({angle_to('a')}, {angle_to('b')}) END")
    measure = (f"named_struct('distance_m', CASE WHEN forall(b.edges, e -> e.long > 0 AND {dot('n')} >= 0) THEN 0.0D "
               f"ELSE array_min(transform(b.edges, e -> {edge})) * {EARTH_RADIUS_M}D END, 'city', b.city)")
    sql = (f"CASE WHEN `{lat}` IS NOT NULL AND `{lng}` IS NOT NULL THEN "
           f"array_min(transform({boxes_literal_sql(boxes)}, b -> {measure})) END")
    return F.expr(sql)
