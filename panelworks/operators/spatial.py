"""Planar distance from points to the outlines of other groups.

Outline vertices become segments by joining each vertex to the next one of
its ring (an equi-join on ring and position, so a long ring is never sorted
in one task).  The segment table of the outlines is small next to the point
table; its size is checked before it is shipped to the executors.  Each
task then measures its share of the points against the segments with NumPy,
pruning blocks of consecutive segments (and runs of blocks) by their
bounding boxes, so the result is the exact minimum without testing every
segment.

Outlines too detailed to ship whole are cut into tiles of consecutive
segments.  Only a summary per tile (its box and one vertex) is shipped;
each point gets an exact upper bound from the tile vertices and the list of
tiles whose box lies within it.  If there are too many tiles for that, the
summary is one of runs of tiles, and points are joined to the parts of their
candidate runs, level by level, down to the tiles.  Points and the segments of their candidate
tiles then meet in a co-grouped shuffle keyed by tile, with busy tiles split
into salted groups, and the per-tile minima are combined per point.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelworks.operators.ranking import global_row_number
from panelworks.session import scratch_root

# Functions of this module run inside tasks; they are pickled by value, so
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest number of outline segments shipped to every task (4 doubles each,
# so 64 MB).
MAX_BROADCAST_SEGMENTS = 2_000_000
# Consecutive segments grouped under one bounding box for pruning, and
# consecutive blocks grouped under one super box above them.
SEGMENT_BLOCK = 64
BLOCK_FANOUT = 64
# Width in planar units of the strips by which points are sorted inside a
# partition before measuring, so neighbouring points are measured together.
SORT_STRIP = 20_000.0
# Largest points x super-blocks matrix of distance bounds built at once in a
# task (8 bytes each); points are measured in steps that keep within it.
MAX_BOUND_CELLS = 2_000_000
# Consecutive ring segments per tile when the outlines are too detailed to
# ship whole; a summary (8 numbers per tile or run of tiles) is shipped instead,
# of at most about this many bytes.
TILE_SEGMENTS = 4096
MAX_TILE_SUMMARY_BYTES = 64 * 1024 * 1024
# Candidate points per co-group of one tile; busier tiles are split by a
# hash of the point key and their segments copied to each split.
POINTS_PER_GROUP = 50_000


def ring_segments(
    vertices: DataFrame, group: str, ring: str, seq: str, x: str, y: str, close: bool = False
) -> DataFrame:
    """Segments (group, ax, ay, bx, by) between consecutive vertices of each ring.

    ``close`` adds the segment from each ring's last vertex to its first.
    """
    # Positions in one order of all vertices: neighbours differ by one, whatever gaps seq has.
    placed = global_row_number(
        vertices.select(
            F.col(group).alias("group"), F.col(ring).alias("_ring"), F.col(seq).alias("_seq"),
            F.col(x).alias("ax"), F.col(y).alias("ay"),
        ),
        [F.col("_ring"), F.col("_seq")], "_place",
    ).drop("_seq").withColumnRenamed("_place", "_seq")
    following = placed.select(
        "_ring", (F.col("_seq") - 1).alias("_seq"), F.col("ax").alias("bx"), F.col("ay").alias("by")
    )
    segments = placed.join(following, ["_ring", "_seq"]).select("group", "_ring", "_seq", "ax", "ay", "bx", "by")
    if not close:
        return segments
    ends = placed.groupBy("group", "_ring").agg(
        F.max("_seq").alias("_seq"), F.max_by("ax", "_seq").alias("ax"), F.max_by("ay", "_seq").alias("ay"),
        F.min_by("ax", "_seq").alias("bx"), F.min_by("ay", "_seq").alias("by"),
    )
    return segments.unionByName(ends)


def containing_outlines(points: DataFrame, key: str, x: str, y: str, segments: DataFrame) -> DataFrame:
    """(key, group) for every outline that a point lies in or on.

    ``segments`` are closed rings; a ray from an inner point crosses them an
    odd number of times.  The plane is cut into horizontal strips, on average
    one per segment, so a point only meets the segments at its own height.
    Points with a null coordinate lie in no outline.
    """
    low, high, count = segments.agg(
        F.min(F.least("ay", "by")), F.max(F.greatest("ay", "by")), F.count(F.lit(1))
    ).first()
    height = (high - low) / count if count and high > low else 1.0

    def strip(value):
        return F.floor((value - F.lit(low or 0.0)) / F.lit(height))

    at_height = segments.select(
        "group", "ax", "ay", "bx", "by",
        F.explode(F.sequence(strip(F.least("ay", "by")), strip(F.greatest("ay", "by")))).alias("_strip"),
    )
    placed = points.select(key, F.col(x).alias("_px"), F.col(y).alias("_py"), strip(F.col(y)).alias("_strip"))
    side = (F.col("bx") - F.col("ax")) * (F.col("_py") - F.col("ay")) - (F.col("_px") - F.col("ax")) * (
        F.col("by") - F.col("ay")
    )
    upward = F.col("by") > F.col("ay")
    crossed = ((F.col("ay") > F.col("_py")) != (F.col("by") > F.col("_py"))) & F.when(upward, side > 0).otherwise(side < 0)
    touched = (side == 0) & F.col("_px").between(F.least("ax", "bx"), F.greatest("ax", "bx"))
    return (
        placed.join(at_height, "_strip")
        .where(F.col("_py").between(F.least("ay", "by"), F.greatest("ay", "by")))
        .groupBy(key, "group")
        .agg(F.sum(crossed.cast("int")).alias("_crossed"), F.max(touched).alias("_touched"))
        .where((F.col("_crossed") % 2 == 1) | F.col("_touched"))
        .select(key, "group")
    )


def nearest_outline(
    points: DataFrame,
    point_group: str,
    x: str,
    y: str,
    segments: DataFrame,
    out: str = "distance",
    key: str | None = None,
    max_segments: int = MAX_BROADCAST_SEGMENTS,
    bound_cells: int = MAX_BOUND_CELLS,
    tile_segments: int = TILE_SEGMENTS,
    points_per_group: int = POINTS_PER_GROUP,
    to_own: bool = False,
) -> DataFrame:
    """Add ``out`` = distance from (x, y) to the nearest segment of any group other than the point's.

    With ``to_own`` it is the distance to the nearest segment of the point's
    own group instead.

    Points with a null coordinate, or with no segment to measure to, get
    null.  The segments' coordinates must share the points' planar units.
    Up to ``max_segments`` segments are shipped to every task.  More detailed
    outlines are searched tile by tile (``tile_segments`` segments per tile,
    at most ``points_per_group`` points per co-group); that path needs
    ``key``, a column that identifies a point.  ``bound_cells`` caps the
    matrices of distance bounds a task builds at once.  Both paths are exact.
    """
    seg_count = segments.count()
    if seg_count <= max_segments:
        return _measure_against(points, point_group, x, y, segments, out, bound_cells, to_own)
    if key is None:
        raise ValueError(f"{seg_count} segments need the tiled search; pass the point key column")
    best = _measure_by_tiles(
        points.select(key, point_group, x, y), point_group, x, y, segments, key,
        tile_segments, points_per_group, bound_cells, to_own,
    )
    return points.join(best.withColumnRenamed("_d", out), key, "left")


def _index_boxes(boxes, anchors, fanout):
    """Runs of ``fanout`` consecutive boxes: their starts, enclosing boxes and first anchors."""
    import numpy as np

    starts = np.arange(0, len(boxes), fanout)
    runs = np.column_stack([
        np.minimum.reduceat(boxes[:, 0], starts), np.minimum.reduceat(boxes[:, 1], starts),
        np.maximum.reduceat(boxes[:, 2], starts), np.maximum.reduceat(boxes[:, 3], starts),
    ])
    return starts, runs, anchors[starts]


def _segment_boxes(s, starts):
    """Bounding boxes (x0, y0, x1, y1) of the segment blocks beginning at ``starts``."""
    import numpy as np

    return np.column_stack([
        np.minimum.reduceat(np.minimum(s[:, 0], s[:, 2]), starts),
        np.minimum.reduceat(np.minimum(s[:, 1], s[:, 3]), starts),
        np.maximum.reduceat(np.maximum(s[:, 0], s[:, 2]), starts),
        np.maximum.reduceat(np.maximum(s[:, 1], s[:, 3]), starts),
    ])


def _box_distance(px, py, b):
    """Points x boxes matrix of distances from each point to each box (0 inside)."""
    import numpy as np

    gx = np.maximum(np.maximum(b[:, 0] - px[:, None], 0.0), px[:, None] - b[:, 2])
    gy = np.maximum(np.maximum(b[:, 1] - py[:, None], 0.0), py[:, None] - b[:, 3])
    return np.sqrt(gx * gx + gy * gy)


def _runs_of_tiles(tiles: DataFrame) -> DataFrame:
    """Summary of runs of ``BLOCK_FANOUT`` consecutive tiles, of the same form as that of the tiles."""
    return tiles.groupBy("_tg", F.floor(F.col("_tile") / BLOCK_FANOUT).alias("_run")).agg(
        *[F.min(c).alias(c) for c in ("x0", "y0")], *[F.max(c).alias(c) for c in ("x1", "y1")],
        *[F.min_by(c, "_tile").alias(c) for c in ("vx", "vy")],
    ).withColumnRenamed("_run", "_tile")


def _nearest_parts(candidates: DataFrame, parts: DataFrame, key: str) -> DataFrame:
    """Replace each point's candidate runs by those of their parts that may hold its nearest segment."""
    px, py = F.col("_px"), F.col("_py")
    beyond_x = F.greatest(F.col("x0") - px, px - F.col("x1"), F.lit(0.0))
    beyond_y = F.greatest(F.col("y0") - py, py - F.col("y1"), F.lit(0.0))
    found = candidates.withColumnRenamed("_tile", "_run").join(
        parts.withColumn("_run", F.floor(F.col("_tile") / BLOCK_FANOUT)), ["_tg", "_run"]
    )
    # The vertices of the parts bring the upper bound of the distance down.
    bound = F.least(F.col("_u"), F.sqrt((F.col("vx") - px) ** 2 + (F.col("vy") - py) ** 2))
    found = found.withColumn("_u", F.min(bound).over(Window.partitionBy(key)))
    # A little more than the bound, so that rounding never leaves a point without a candidate.
    near = F.sqrt(beyond_x ** 2 + beyond_y ** 2) <= F.col("_u") * (1 + 1e-9)
    return found.where(near).select(candidates.columns)


def _measure_by_tiles(
    points: DataFrame,
    point_group: str,
    x: str,
    y: str,
    segments: DataFrame,
    key: str,
    tile_segments: int,
    points_per_group: int,
    bound_cells: int,
    to_own: bool,
) -> DataFrame:
    """(key, _d): exact nearest distance per point through tiles of the outlines."""
    spark = points.sparkSession
    numbered = global_row_number(
        segments, [F.col("group"), F.col("_ring"), F.col("_seq")], name="_pos"
    ).select(
        F.col("group").alias("_tg"),
        F.floor(F.col("_pos") / tile_segments).cast("long").alias("_tile"),
        "_pos", "ax", "ay", "bx", "by",
    )
    scratch_root(spark)
    summary = numbered.groupBy("_tg", "_tile").agg(
        F.least(F.min("ax"), F.min("bx")).alias("x0"),
        F.least(F.min("ay"), F.min("by")).alias("y0"),
        F.greatest(F.max("ax"), F.max("bx")).alias("x1"),
        F.greatest(F.max("ay"), F.max("by")).alias("y1"),
        F.min_by("ax", "_pos").alias("vx"),
        F.min_by("ay", "_pos").alias("vy"),
    ).checkpoint()
    n_tiles = summary.count()
    # The last of these summaries is small enough to ship.
    summaries = [summary]
    n_runs = n_tiles
    while n_runs * 8 * 8 > MAX_TILE_SUMMARY_BYTES:
        summaries.append(_runs_of_tiles(summaries[-1]).checkpoint())
        fewer = summaries[-1].count()
        if fewer == n_runs:  # one run for each group
            break
        n_runs = fewer
    tiles = summaries.pop().orderBy("_tg", "_tile").toPandas()
    packed = {
        g: (
            part["_tile"].to_numpy(dtype="int64"),
            part[["x0", "y0", "x1", "y1"]].to_numpy(dtype=float),
            part[["vx", "vy"]].to_numpy(dtype=float),
        )
        for g, part in tiles.groupby("_tg", sort=True)
    }
    shared = spark.sparkContext.broadcast(packed)
    fanout = BLOCK_FANOUT
    key_field = points.schema[key]
    group_field = T.StructField("_tg", segments.schema["group"].dataType)
    cand_schema = T.StructType([
        key_field, group_field, T.StructField("_tile", T.LongType()),
        T.StructField("_px", T.DoubleType()), T.StructField("_py", T.DoubleType()),
        T.StructField("_u", T.DoubleType()),
    ])

    def candidates(batches):
        import numpy as np
        import pandas as pd

        index = {
            g: (ids, boxes, anchors, *_index_boxes(boxes, anchors, fanout))
            for g, (ids, boxes, anchors) in shared.value.items()
        }
        for pdf in batches:
            px = pdf[x].to_numpy(dtype=float, na_value=np.nan)
            py = pdf[y].to_numpy(dtype=float, na_value=np.nan)
            own = pdf[point_group].to_numpy(dtype=object)
            ok = ~(np.isnan(px) | np.isnan(py))
            upper = np.full(len(pdf), np.inf)
            # Pass 1: exact upper bounds from run anchors, refined inside open runs.
            for g, (ids, boxes, anchors, starts, runs, run_anchors) in index.items():
                sel = np.flatnonzero(ok & ((own == g) == to_own))
                step = max(1, bound_cells // len(starts))
                for lo in range(0, len(sel), step):
                    rows = sel[lo:lo + step]
                    qx, qy = px[rows], py[rows]
                    u = np.minimum(upper[rows], np.sqrt(
                        (run_anchors[:, 0] - qx[:, None]) ** 2 + (run_anchors[:, 1] - qy[:, None]) ** 2
                    ).min(axis=1))
                    lower = _box_distance(qx, qy, runs)
                    for r in np.flatnonzero((lower < u[:, None]).any(axis=0)):
                        act = lower[:, r] < u
                        a = anchors[starts[r]:starts[r] + fanout]
                        u[act] = np.minimum(u[act], np.sqrt(
                            (a[:, 0] - qx[act, None]) ** 2 + (a[:, 1] - qy[act, None]) ** 2
                        ).min(axis=1))
                    upper[rows] = u
            # Pass 2: every tile whose box lies within the bound is a candidate.
            found = []
            for g, (ids, boxes, anchors, starts, runs, run_anchors) in index.items():
                sel = np.flatnonzero(ok & ((own == g) == to_own))
                step = max(1, bound_cells // len(starts))
                for lo in range(0, len(sel), step):
                    rows = sel[lo:lo + step]
                    qx, qy, u = px[rows], py[rows], upper[rows]
                    lower = _box_distance(qx, qy, runs)
                    for r in np.flatnonzero((lower <= u[:, None]).any(axis=0)):
                        act = np.flatnonzero(lower[:, r] <= u)
                        span = slice(starts[r], starts[r] + fanout)
                        near = _box_distance(qx[act], qy[act], boxes[span]) <= u[act, None]
                        pi, ti = np.nonzero(near)
                        if len(pi):
                            hit = rows[act[pi]]
                            found.append(pd.DataFrame({
                                key: pdf[key].to_numpy()[hit], "_tg": g,
                                "_tile": ids[span][ti], "_px": px[hit], "_py": py[hit],
                                "_u": upper[hit],
                            }))
            if found:
                yield pd.concat(found, ignore_index=True)

    staged = points.sortWithinPartitions(F.floor(F.col(x) / SORT_STRIP), y)
    # Written once to the shared checkpoint folder: the salt sizes and the
    # co-group both read it, and a lost executor does not redo the search.
    cands = staged.mapInPandas(candidates, cand_schema)
    for parts in reversed(summaries):
        cands = _nearest_parts(cands, parts, key)
    cands = cands.checkpoint()
    salts = cands.groupBy("_tg", "_tile").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(points_per_group)).cast("int").alias("_salts")
    )
    salts = F.broadcast(salts) if n_tiles * 24 <= MAX_TILE_SUMMARY_BYTES else salts
    cands = cands.join(salts, ["_tg", "_tile"]).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(key)), F.col("_salts")).cast("int")
    ).drop("_salts")
    tile_segs = numbered.join(salts, ["_tg", "_tile"]).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    block = SEGMENT_BLOCK
    result_schema = T.StructType([key_field, T.StructField("_d", T.DoubleType())])

    def measure_tile(pts, segs):
        import numpy as np
        import pandas as pd

        if len(pts) == 0:
            return pd.DataFrame({key: [], "_d": []})
        s = segs.sort_values("_pos")[["ax", "ay", "bx", "by"]].to_numpy(dtype=float)
        qx = pts["_px"].to_numpy(dtype=float)
        qy = pts["_py"].to_numpy(dtype=float)
        best = pts["_u"].to_numpy(dtype=float).copy()
        if len(s):
            starts = np.arange(0, len(s), block)
            lower = _box_distance(qx, qy, _segment_boxes(s, starts))
            for b in np.argsort(lower.min(axis=0)):
                act = lower[:, b] < best
                if act.any():
                    i = starts[b]
                    best[act] = np.minimum(best[act], _segment_distance(qx[act], qy[act], s[i:i + block]))
        return pd.DataFrame({key: pts[key].to_numpy(), "_d": best})

    per_tile = (
        cands.groupBy("_tg", "_tile", "_salt")
        .cogroup(tile_segs.groupBy("_tg", "_tile", "_salt"))
        .applyInPandas(measure_tile, result_schema)
    )
    return per_tile.groupBy(key).agg(F.min("_d").alias("_d"))


def _segment_distance(px, py, s):
    """Distance from each point to the nearest of the segments ``s`` (ax, ay, bx, by)."""
    import numpy as np

    ax, ay, bx, by = s[:, 0], s[:, 1], s[:, 2], s[:, 3]
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = ((px[:, None] - ax) * dx + (py[:, None] - ay) * dy) / len2
    t = np.where(len2 > 0, t, 0.0)
    t = np.clip(t, 0.0, 1.0)
    qx = px[:, None] - (ax + t * dx)
    qy = py[:, None] - (ay + t * dy)
    return np.sqrt(qx * qx + qy * qy).min(axis=1)


def _measure_against(
    points: DataFrame,
    point_group: str,
    x: str,
    y: str,
    segments: DataFrame,
    out: str,
    bound_cells: int = MAX_BOUND_CELLS,
    to_own: bool = False,
) -> DataFrame:
    """Exact nearest-segment distance with the segments shipped to every task."""
    spark = points.sparkSession
    seg = segments.orderBy("group", "_ring", "_seq").select("group", "ax", "ay", "bx", "by").toPandas()
    groups = sorted(seg["group"].unique().tolist())
    packed = {
        g: seg.loc[seg["group"] == g, ["ax", "ay", "bx", "by"]].to_numpy(dtype=float)
        for g in groups
    }
    shared = spark.sparkContext.broadcast(packed)
    block = SEGMENT_BLOCK
    fanout = BLOCK_FANOUT

    def measure(batches):
        import numpy as np

        prepared = {}
        for g, s in shared.value.items():
            if len(s) == 0:
                continue
            # Level 1: blocks of consecutive segments; level 2: runs of blocks.
            starts = np.arange(0, len(s), block)
            boxes = _segment_boxes(s, starts)
            # Each run's first vertex lies on the outline: an exact upper bound.
            super_starts, super_boxes, anchors = _index_boxes(boxes, s[starts, :2], fanout)
            prepared[g] = (s, starts, boxes, super_starts, super_boxes, anchors)

        def nearest(px, py, g):
            out = np.full(len(px), np.inf)
            if g not in prepared:
                return out
            s, starts, boxes, super_starts, super_boxes, anchors = prepared[g]
            # Points per step, so the points x super-blocks bound matrix stays small;
            # points arrive sorted by place, so a step's points lie close together.
            step = max(1, bound_cells // len(super_starts))
            for lo in range(0, len(px), step):
                qx, qy = px[lo:lo + step], py[lo:lo + step]
                super_lower = _box_distance(qx, qy, super_boxes)
                best = np.sqrt(
                    (anchors[:, 0] - qx[:, None]) ** 2 + (anchors[:, 1] - qy[:, None]) ** 2
                ).min(axis=1)
                open_supers = np.flatnonzero((super_lower < best[:, None]).any(axis=0))
                for sb in open_supers[np.argsort(super_lower[:, open_supers].min(axis=0))]:
                    act = np.flatnonzero(super_lower[:, sb] < best)
                    if len(act) == 0:
                        continue
                    b_lo = super_starts[sb]
                    b_hi = min(b_lo + fanout, len(starts))
                    lower = _box_distance(qx[act], qy[act], boxes[b_lo:b_hi])
                    open_blocks = np.flatnonzero((lower < best[act, None]).any(axis=0))
                    for b in open_blocks[np.argsort(lower[:, open_blocks].min(axis=0))]:
                        hit = lower[:, b] < best[act]
                        if not hit.any():
                            continue
                        rows = act[hit]
                        i = starts[b_lo + b]
                        near = _segment_distance(qx[rows], qy[rows], s[i:i + block])
                        best[rows] = np.minimum(best[rows], near)
                out[lo:lo + step] = best
            return out

        for pdf in batches:
            px = pdf["_px"].to_numpy(dtype=float, na_value=np.nan)
            py = pdf["_py"].to_numpy(dtype=float, na_value=np.nan)
            own = pdf["_pg"].to_numpy(dtype=object)
            result = np.full(len(pdf), np.inf)
            ok = ~(np.isnan(px) | np.isnan(py))
            for g in prepared:
                sel = ok & ((own == g) == to_own)
                if sel.any():
                    result[sel] = np.minimum(result[sel], nearest(px[sel], py[sel], g))
            result[~np.isfinite(result)] = np.nan
            yield pdf.assign(**{out: result}).drop(columns=["_px", "_py", "_pg"])

    staged = points.withColumns(
        {"_px": F.col(x).cast("double"), "_py": F.col(y).cast("double"), "_pg": F.col(point_group)}
    )
    schema = T.StructType(
        [f for f in points.schema.fields] + [T.StructField(out, T.DoubleType())]
    )
    # Sorting inside each partition (no shuffle) by strip, then northing, keeps
    # the points of one measuring step close together, so few boxes open.
    staged = staged.sortWithinPartitions(F.floor(F.col("_px") / SORT_STRIP), "_py")
    result = staged.mapInPandas(measure, schema)
    return result.withColumn(out, F.when(~F.isnan(F.col(out)), F.col(out)))

