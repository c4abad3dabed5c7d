"""Spatial joins: semi, anti, inner, left and nearest-id assignment.

Two physical strategies give identical results:

* **Broadcast mask.** When the mask side's geometry bytes are under a
  checked limit, its rows are shipped once to every executor and indexed
  there by the cells that they cover. Probe rows in a cell that a polygon
  covers whole match without any geometry test, and most others are decided
  by their envelope and the edges in their cell. The probe side is never
  shuffled, so hot spots in the probe data cost nothing extra.
* **Grid partition join** (partition-based spatial merge join, Patel and
  DeWitt 1996). Every shape is cut into the grid cells that it touches, and
  the pieces of a cell are compared there: an edge goes to the cells that it
  runs through, not the whole shape to each of them. A row picks a grid level
  from its own size, so one huge shape does not explode into millions of
  cells. Cells that hold much are split into blocks of bounded size. What
  comes out are pairs of 16-byte keys that stand for the geometries; rows are
  joined to them by key.

The exact test is the planar intersects of ``mapframes.functions.predicates``,
on pieces as ``mapframes.functions.cover`` makes them.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapframes.functions import geometry as G
from mapframes.functions import udfs
from mapframes.functions.cover import Batch, CoverIndex, cut, groups, meeting_pairs, pack, read_shape

# Mask geometry bytes up to this size are broadcast; larger masks use the
# grid partition join. Override with the session setting below.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BROADCAST_CONF = "mapframes.spatial.broadcastBytes"
STRATEGY_CONF = "mapframes.spatial.strategy"

# Cells per axis that a row may cover at its own grid level.
_CELLS_PER_AXIS = 8
# One task of the grid join compares about so many bytes of either side at a time.
BLOCK_BYTES = 16 * 1024 * 1024

_PFX = "__mf_"
_GP = "__mfgrid_"


@dataclass(frozen=True)
class MaskStats:
    rows: int
    xmin: float | None
    xmax: float | None
    ymin: float | None
    ymax: float | None
    typical_extent: float | None

    @property
    def empty(self) -> bool:
        return self.xmin is None

    @property
    def window(self):
        return (self.xmin, self.ymin, self.xmax, self.ymax)


def require_geometry(df: DataFrame, geom_col: str, what: str = "mask") -> None:
    """Fail before any scan when a table lacks its geometry column."""
    if geom_col not in df.columns:
        raise ValueError(f"{what} has no '{geom_col}' column; columns are {df.columns}")
    dtype = df.schema[geom_col].dataType
    if not isinstance(dtype, T.BinaryType):
        raise ValueError(f"{what} column '{geom_col}' must be WKB (binary), not {dtype.simpleString()}")


def resolve_table(spark, table) -> DataFrame:
    """A DataFrame, or the registered view or table of that name."""
    if isinstance(table, DataFrame):
        return table
    if isinstance(table, str):
        if not spark.catalog.tableExists(table):
            raise ValueError(f"no table or view named '{table}'")
        return spark.table(table)
    raise TypeError(f"expected a DataFrame or a table name, got {type(table).__name__}")


def mask_stats(mask: DataFrame, geom_col: str = "geometry") -> MaskStats:
    """One aggregate over the mask: rows, envelope and typical size.

    The envelope comes from the WKB itself, never from a stored box.
    """
    row = (
        mask.select(udfs.envelope(geom_col).alias("e"))
        .where(F.col("e.xmin").isNotNull())
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("e.xmin").alias("xmin"),
            F.max("e.xmax").alias("xmax"),
            F.min("e.ymin").alias("ymin"),
            F.max("e.ymax").alias("ymax"),
            F.percentile_approx(
                F.greatest(F.col("e.xmax") - F.col("e.xmin"), F.col("e.ymax") - F.col("e.ymin")), 0.5
            ).alias("typical"),
        )
        .first()
    )
    return MaskStats(
        rows=int(row["rows"]),
        xmin=row["xmin"],
        xmax=row["xmax"],
        ymin=row["ymin"],
        ymax=row["ymax"],
        typical_extent=row["typical"],
    )


def _broadcast_limit(spark) -> int:
    return int(spark.conf.get(BROADCAST_CONF, str(DEFAULT_BROADCAST_BYTES)))


def choose_strategy(mask: DataFrame, geom_col: str, carried=(), strategy: str | None = None) -> str:
    """'broadcast' when the mask's measured size is under the limit, else 'grid'.

    The size is that of the geometry and of the ``carried`` columns written as JSON.
    """
    spark = mask.sparkSession
    strategy = strategy or spark.conf.get(STRATEGY_CONF, "auto")
    if strategy not in ("auto", "broadcast", "grid"):
        raise ValueError(f"unknown spatial strategy '{strategy}'")
    if strategy != "auto":
        return strategy
    size = F.octet_length(geom_col) + 64
    if carried:
        size = size + F.octet_length(F.to_json(F.struct(*carried)))
    return "broadcast" if (mask.agg(F.sum(size)).first()[0] or 0) <= _broadcast_limit(spark) else "grid"


# ---------------------------------------------------------------- mask index


_INDEXES: dict = {}


def _index_for(mask) -> CoverIndex:
    token, bc = mask
    idx = _INDEXES.get(token)
    if idx is None:
        _INDEXES.clear()
        idx = CoverIndex(bc.value)
        _INDEXES[token] = idx
    return idx


def _ship(spark, wkbs: list):
    """Send mask geometries to the executors, under a name by which they keep their index."""
    return uuid.uuid4().hex, spark.sparkContext.broadcast(wkbs)


def _collect_mask(mask: DataFrame, geom_col: str) -> list:
    """The mask's geometries that have an extent. Only called once the mask is known to be small."""
    wkbs = [bytes(r[0]) for r in mask.select(geom_col).where(F.col(geom_col).isNotNull()).collect()]
    return [wkb for wkb, env in zip(wkbs, G.envelopes(wkbs)) if not np.isnan(env[0])]


def _meets_any(mask, geom: Column) -> Column:
    @F.pandas_udf(T.BooleanType())
    def any_hit(g: pd.Series) -> pd.Series:
        hit = np.zeros(len(g), dtype=bool)
        hit[_index_for(mask).pairs(list(g))[0]] = True
        return pd.Series(hit)

    return any_hit(geom)


def _met_numbers(mask, geom: Column, numbers: np.ndarray) -> Column:
    """For each geometry, the ``numbers`` of the mask rows that it meets, in the mask's order."""
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def hit_list(g: pd.Series) -> pd.Series:
        rows, found = _index_for(mask).pairs(list(g))
        return pd.Series(np.split(numbers[found], np.searchsorted(rows, np.arange(1, len(g)))), dtype=object)

    return hit_list(geom)


# ---------------------------------------------------------------- grid join


def _level_expr(ext: Column, base: float) -> Column:
    ratio = ext / F.lit(base * _CELLS_PER_AXIS)
    return F.when(ratio <= 1, F.lit(0)).otherwise(F.ceil(F.log2(ratio))).cast("int")


def _cells_at(env: Column, level: Column, base: float, owner: str) -> Column:
    """Cells of a level that an envelope covers, for pairs whose larger row is on the ``owner`` side."""
    size = F.lit(base) * F.pow(F.lit(2.0), level)
    x0 = F.floor(env.xmin / size)
    x1 = F.floor(env.xmax / size)
    y0 = F.floor(env.ymin / size)
    y1 = F.floor(env.ymax / size)
    return F.flatten(
        F.transform(
            F.sequence(x0, x1),
            lambda cx: F.transform(F.sequence(y0, y1), lambda cy: F.struct(
                F.lit(owner).alias("o"), level.alias("l"), cx.alias("x"), cy.alias("y"))),
        )
    )


def _with_level(df: DataFrame, env: Column, level: str, base: float) -> tuple:
    """``df`` with the level at which each envelope covers few cells, and the levels that occur."""
    df = df.withColumn(level, _level_expr(F.greatest(env.xmax - env.xmin, env.ymax - env.ymin), base))
    return df, sorted(r[0] for r in df.select(level).distinct().collect())


def _grid_base(stats: MaskStats) -> float:
    base = stats.typical_extent or 0.0
    if not base > 0:
        span = max((stats.xmax or 0) - (stats.xmin or 0), (stats.ymax or 0) - (stats.ymin or 0))
        base = span / max(1.0, math.sqrt(max(stats.rows, 1))) if span > 0 else 1.0
    # Cells a power of two wide have borders without rounding.
    return 2.0 ** max(-20, round(math.log2(base)))


def _with_cells(p: DataFrame, b: DataFrame, base: float) -> tuple[DataFrame, DataFrame]:
    """Both sides with one row per grid cell, ``__mfgrid_cell``, from envelopes ``__mfgrid_pe`` / ``__mfgrid_be``.

    Two rows meet at the level of the larger one, where both cover few cells,
    so neither a country among buildings nor a building among countries is
    cut into many.
    """
    be = F.col(_GP + "be")
    pe = F.col(_GP + "pe")
    b, build_levels = _with_level(b, be, _GP + "bl", base)
    p, probe_levels = _with_level(p, pe, _GP + "pl", base)
    if not build_levels or not probe_levels:
        nowhere = F.lit(None).cast("struct<o:string,l:int,x:bigint,y:bigint>")
        return p.withColumn(_GP + "cell", nowhere), b.withColumn(_GP + "cell", nowhere)
    bl, pl = F.col(_GP + "bl"), F.col(_GP + "pl")

    def cells(*parts) -> Column:
        return F.explode(F.flatten(F.array_compact(F.array(*parts))))

    b = b.withColumn(_GP + "cell", cells(
        _cells_at(be, bl, base, "build"),
        *[F.when(bl < lv, _cells_at(be, F.lit(lv), base, "probe")) for lv in probe_levels if lv > build_levels[0]]))
    p = p.withColumn(_GP + "cell", cells(
        F.when(pl > build_levels[0], _cells_at(pe, pl, base, "probe")),
        *[F.when(pl <= lv, _cells_at(pe, F.lit(lv), base, "build")) for lv in build_levels]))
    return p, b


def _drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_GP)])


def shape_key(geom) -> Column:
    """16 bytes that stand for a geometry's WKB in joins; null for null."""
    return F.unhex(F.md5(F.col(geom) if isinstance(geom, str) else geom))


_PIECES = "key binary, shape binary, grid int, x long, y long, size long, row long"


def _cutter(base: float):
    """Cut rows ``key, shape, env, grids`` into the cells of each of their grids.

    A grid's number is twice its level, and one more where the larger rows are on the build side.
    """
    def run(batches):
        for batch in batches:
            keys, shapes = batch.column("key").to_pylist(), batch.column("shape").to_pylist()
            env = np.column_stack([batch.column("env").field(k).to_numpy() for k in range(4)])
            grids = batch.column("grids")
            row, grid = np.repeat(np.arange(len(keys)), grids.value_lengths().to_numpy()), grids.flatten().to_numpy()
            cells = np.floor(env[row] / (base * 2.0 ** (grid // 2))[:, None]).astype(np.int64)
            single = (cells[:, 0] == cells[:, 1]) & (cells[:, 2] == cells[:, 3])
            out = [(keys[r], shapes[r], g, x, y) for r, g, (x, _, y, _) in zip(row[single].tolist(), grid[single].tolist(), cells[single].tolist())]
            held = 0
            for r, g in zip(row[~single].tolist(), grid[~single].tolist()):
                for (x, y), piece in cut(read_shape(shapes[r]), base * 2.0 ** (g // 2)).items():
                    out.append((keys[r], pack(piece), g, x, y))
                    held += len(out[-1][1])
                if held > BLOCK_BYTES:
                    yield _pieces(out)
                    out, held = [], 0
            yield _pieces(out)

    return run


def _pieces(rows: list) -> pa.RecordBatch:
    keys, shapes, grid, x, y = zip(*rows) if rows else [()] * 5
    pick = np.random.default_rng(len(rows)).integers(0, 1 << 62, len(rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(shapes, pa.binary()), pa.array(grid, pa.int32()), pa.array(x, pa.int64()), pa.array(y, pa.int64()),
         pa.array([len(s) + 64 for s in shapes], pa.int64()), pa.array(pick)], names=["key", "shape", "grid", "x", "y", "size", "row"])


def _compare(probe: pa.Table, build: pa.Table) -> pa.Table:
    """Keys ``a``, ``b`` of the pieces that meet, cell by cell."""
    found: set = set()
    cells = [{cell: at for cell, at in groups(*[side.column(c).to_numpy() for c in ("grid", "x", "y")])} for side in (probe, build)]
    columns = [(side.column("key").to_pylist(), side.column("shape").to_pylist()) for side in (probe, build)]
    (probe_keys, probe_shapes), (build_keys, build_shapes) = columns
    for cell in cells[0].keys() & cells[1].keys():
        rows, others = cells[0][cell].tolist(), cells[1][cell].tolist()
        pairs = meeting_pairs(Batch([probe_shapes[i] for i in rows]), [read_shape(build_shapes[k]) for k in others])
        found.update((probe_keys[rows[i]], build_keys[others[k]]) for i, k in zip(*(p.tolist() for p in pairs)))
    return pa.table({name: pa.array([pair[n] for pair in found], pa.binary()) for n, name in enumerate("ab")})


def shape_pairs(probe: DataFrame, build: DataFrame, probe_geom: str, build_geom: str, stats: MaskStats) -> DataFrame:
    """Keys ``a``, ``b`` of every two geometries of the two sides that meet, each pair once.

    ``shape_key`` gives a row's key; rows with the same geometry share it. The
    result is a written table.
    """
    from mapframes.sinks.extract import materialize, temporary_tables

    base = _grid_base(stats)

    def shapes(df: DataFrame, geom: str) -> tuple:
        rows = df.select(shape_key(geom).alias("key"), F.col(geom).alias("shape"), udfs.envelope(geom).alias("env"))
        return _with_level(rows.where("env.xmin is not null"), F.col("env"), "level", base)

    (p, probe_levels), (b, build_levels) = shapes(probe, probe_geom), shapes(build, build_geom)
    level, first = F.col("level"), min(build_levels, default=0)
    # Two rows meet on the grid of the larger one, where both cover few cells.
    grids = lambda *parts: F.array_compact(F.array(*parts)).alias("grids")
    p = p.select("key", "shape", "env", grids(F.when(level > first, 2 * level), *[F.when(level <= lv, F.lit(2 * lv + 1)) for lv in build_levels]))
    b = b.select("key", "shape", "env", grids(2 * level + 1, *[F.when(level < lv, F.lit(2 * lv)) for lv in probe_levels if lv > first]))
    with temporary_tables(probe.sparkSession) as keep:
        p, b = (materialize(side.mapInArrow(_cutter(base), _PIECES), "pieces") for side in (p, b))
        cell = ["grid", "x", "y"]
        held = [side.groupBy(*cell).agg(F.sum("size").alias(name)) for side, name in ((p, "probe"), (b, "build"))]
        shared = materialize(held[0].join(held[1], cell), "cells")
        tasks = 1 + (shared.agg(F.sum(F.col("probe") + F.col("build"))).first()[0] or 0) // BLOCK_BYTES
        blocks = lambda c: F.ceil(F.col(c) / BLOCK_BYTES).cast("long")
        number = F.xxhash64(*cell)
        shared = shared.select(*cell, blocks("probe").alias("rows"), blocks("build").alias("columns"))
        # Small cells share a task; one that holds much has tasks of its own, a block of either side in each.
        task = F.when(F.col("rows") * F.col("columns") > 1, number).otherwise(F.pmod(number, F.lit(tasks)))
        dealt = lambda n: F.pmod(F.col("row"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

        def side(df: DataFrame, i: Column, j: Column) -> DataFrame:
            return df.join(shared, cell).select("key", "shape", *cell, task.alias("task"), i.alias("i"), j.alias("j")).groupBy("task", "i", "j")

        met = side(p, dealt("rows"), every("columns")).cogroup(side(b, every("rows"), dealt("columns"))).applyInArrow(_compare, "a binary, b binary")
        return keep(met.distinct(), "pairs")


def box_join(probe: DataFrame, build: DataFrame, probe_box: Column, build_box: Column) -> DataFrame:
    """Pairs whose boxes overlap, edges included: a range join on two boxes.

    ``probe_box`` and ``build_box`` are struct columns ``xmin, xmax, ymin, ymax``
    (null boxes never match). One aggregate over the build side
    sets the grid; both sides go through the grid equi-join, never a nested
    loop, and Spark broadcasts a side only if its measured size allows it.
    """
    clash = set(probe.columns) & set(build.columns)
    if clash:
        raise ValueError(f"both sides carry columns {sorted(clash)}; rename them first")
    env_fields = ("xmin", "xmax", "ymin", "ymax")

    def as_double(c):
        return F.struct(*[c[f].cast("double").alias(f) for f in env_fields])

    b = build.withColumn(_GP + "be", as_double(build_box)).where(
        F.col(_GP + "be.xmin").isNotNull() & F.col(_GP + "be.xmax").isNotNull()
        & F.col(_GP + "be.ymin").isNotNull() & F.col(_GP + "be.ymax").isNotNull()
    )
    p = probe.withColumn(_GP + "pe", as_double(probe_box)).where(
        F.col(_GP + "pe.xmin").isNotNull() & F.col(_GP + "pe.xmax").isNotNull()
        & F.col(_GP + "pe.ymin").isNotNull() & F.col(_GP + "pe.ymax").isNotNull()
    )
    be = F.col(_GP + "be")
    row = b.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(be.xmin).alias("xmin"), F.max(be.xmax).alias("xmax"),
        F.min(be.ymin).alias("ymin"), F.max(be.ymax).alias("ymax"),
        F.percentile_approx(F.greatest(be.xmax - be.xmin, be.ymax - be.ymin), 0.5).alias("typical"),
    ).first()
    stats = MaskStats(int(row["rows"]), row["xmin"], row["xmax"], row["ymin"], row["ymax"], row["typical"])
    if stats.empty:
        return _drop_internal(p.join(b, F.lit(False)))
    base = _grid_base(stats)
    p, b = _with_cells(p, b, base)
    b = b.withColumnRenamed(_GP + "cell", _GP + "bcell")
    pe, cell = F.col(_GP + "pe"), F.col(_GP + "cell")
    size = F.lit(base) * F.pow(F.lit(2.0), cell["l"])
    return _drop_internal(p.join(b, cell == F.col(_GP + "bcell")).where(
        (pe.xmin <= be.xmax) & (be.xmin <= pe.xmax) & (pe.ymin <= be.ymax) & (be.ymin <= pe.ymax)
        & (F.floor(F.greatest(pe.xmin, be.xmin) / size) == cell["x"])
        & (F.floor(F.greatest(pe.ymin, be.ymin) / size) == cell["y"])))


# ---------------------------------------------------------------- operators


def _prefilter(df: DataFrame, window: tuple, bbox_col: str | None):
    if bbox_col is None:
        return df
    from mapframes.operators.filters import bbox_condition

    return df.where(bbox_condition(df, tuple(map(float, window)), bbox_col))


def spatial_semi_join(df: DataFrame, mask, geom_col: str = "geometry", mask_geom: str = "geometry",
                      bbox_col: str | None = "bbox", strategy: str | None = None) -> DataFrame:
    """Rows of ``df`` whose geometry meets at least one mask row.

    Each row appears once however many mask rows it meets; identical input
    rows both appear; no columns are added. The stored ``bbox`` (when named)
    must meet the mask envelope, which Spark pushes into the Parquet scan.
    ``mask`` is a DataFrame or the name of a registered view.
    """
    spark = df.sparkSession
    mask = resolve_table(spark, mask)
    require_geometry(mask, mask_geom)
    require_geometry(df, geom_col, "table")
    if choose_strategy(mask, mask_geom, strategy=strategy) == "broadcast":
        wkbs = _collect_mask(mask, mask_geom)
        if not wkbs:
            return df.where(F.lit(False))
        xmin, xmax, ymin, ymax = G.envelopes(wkbs).T
        base = _prefilter(df, (xmin.min(), ymin.min(), xmax.max(), ymax.max()), bbox_col)
        return base.where(_meets_any(_ship(spark, wkbs), F.col(geom_col)))
    stats = mask_stats(mask, mask_geom)
    if stats.empty:
        return df.where(F.lit(False))
    base = _prefilter(df, stats.window, bbox_col)
    matched = shape_pairs(base, mask, geom_col, mask_geom, stats).select("a").distinct()
    return base.join(matched, shape_key(base[geom_col]) == matched["a"], "left_semi")


def spatial_anti_join(df: DataFrame, mask, geom_col: str = "geometry", mask_geom: str = "geometry",
                      strategy: str | None = None) -> DataFrame:
    """Rows of ``df`` meeting no mask row, including null, empty or unreadable geometry."""
    spark = df.sparkSession
    mask = resolve_table(spark, mask)
    require_geometry(mask, mask_geom)
    if choose_strategy(mask, mask_geom, strategy=strategy) == "broadcast":
        return df.where(~_meets_any(_ship(spark, _collect_mask(mask, mask_geom)), F.col(geom_col)))
    stats = mask_stats(mask, mask_geom)
    if stats.empty:
        return df
    matched = shape_pairs(df, mask, geom_col, mask_geom, stats).select("a").distinct()
    return df.join(matched, shape_key(df[geom_col]) == matched["a"], "left_anti")


def spatial_join(left: DataFrame, right: DataFrame, left_geom: str = "geometry", right_geom: str = "geometry",
                 how: str = "inner", build: str = "right", strategy: str | None = None) -> DataFrame:
    """Pairs of rows whose geometries meet, with the columns of both sides.

    ``how`` is 'inner' or 'left'; a left row meeting nothing appears once
    with nulls on the right. ``build`` names the side expected to be
    smaller: its size is checked, and it is broadcast or grid-partitioned.
    Column names of the two sides must not collide.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported spatial join type '{how}'")
    if build not in ("left", "right"):
        raise ValueError("build must be 'left' or 'right'")
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"both sides carry columns {sorted(clash)}; rename them first")
    require_geometry(left, left_geom, "left table")
    require_geometry(right, right_geom, "right table")
    mask, mask_geom = (right, right_geom) if build == "right" else (left, left_geom)
    columns = [*left.columns, *right.columns]
    if choose_strategy(mask, mask_geom, [c for c in mask.columns if c != mask_geom], strategy) == "broadcast":
        joined = _indexed_join(left, right, left_geom, right_geom, how, build)
    else:
        stats = mask_stats(mask, mask_geom)
        if stats.empty:
            return left.join(right, F.lit(False), how).select(*columns)
        pairs = shape_pairs(left, right, left_geom, right_geom, stats) if build == "right" else shape_pairs(
            right, left, right_geom, left_geom, stats).toDF("b", "a")
        pairs = pairs.select(F.col("a").alias(_PFX + "a"), F.col("b").alias(_PFX + "b"))
        keyed = left.withColumn(_PFX + "k", shape_key(left_geom))
        joined = keyed.join(pairs, F.col(_PFX + "k") == F.col(_PFX + "a")).join(
            right, shape_key(right[right_geom]) == F.col(_PFX + "b"))
        if how == "left":
            joined = _with_unmatched(joined, keyed, pairs.select(F.col(_PFX + "a").alias(_PFX + "k")), columns)
    return joined.select(*columns)


def _with_unmatched(joined: DataFrame, keyed: DataFrame, matched: DataFrame, columns: list) -> DataFrame:
    """Add the left rows whose key ``__mf_k`` isn't among the matched ones, with nulls on the right."""
    alone = keyed.join(matched.distinct(), _PFX + "k", "left_anti")
    return joined.select(*columns).unionByName(alone.drop(_PFX + "k"), allowMissingColumns=True)


def _indexed_join(left: DataFrame, right: DataFrame, left_geom: str, right_geom: str, how: str, build: str) -> DataFrame:
    """Join by broadcast mask, decoding each geometry of the other side once.

    The (size-checked) ``build`` side is written once to the checkpoint folder
    with a row key, so its keys are fixed; its geometries go to executors
    keyed the same way. Each row of the other side gets the keys of the rows
    it meets from one Arrow-batched pass, and their attributes are joined
    back by key through a broadcast hash join. The other side is never
    shuffled.
    """
    from mapframes.sinks.extract import materialize

    probe, probe_geom, mask, mask_geom = (
        (left, left_geom, right, right_geom) if build == "right" else (right, right_geom, left, left_geom))
    keyed = materialize(mask.withColumn(_PFX + "k", F.monotonically_increasing_id()), "mask")
    rows = keyed.select(_PFX + "k", F.col(mask_geom).alias("g")).where("g is not null").collect()
    keys = np.asarray([r[0] for r in rows], dtype=np.int64)
    shipped = _ship(left.sparkSession, [bytes(r[1]) for r in rows])
    hit_keys = lambda geom: _met_numbers(shipped, geom, keys)
    if how == "left" and build == "right":
        hits = probe.withColumn(_PFX + "k", F.explode_outer(hit_keys(F.col(probe_geom))))
        return hits.join(F.broadcast(keyed), _PFX + "k", "left")
    hits = probe.withColumn(_PFX + "k", F.explode(hit_keys(F.col(probe_geom))))
    if how == "inner":
        return hits.join(F.broadcast(keyed), _PFX + "k")
    hits = materialize(hits, "hits")
    return _with_unmatched(hits.join(F.broadcast(keyed), _PFX + "k"), keyed, hits.select(_PFX + "k"), [*left.columns, *right.columns])


def assign_first(df: DataFrame, mask: DataFrame, key_col: str, carry: list, geom_col: str = "geometry",
                 mask_geom: str = "geometry", strategy: str | None = None, prefix: str = "") -> DataFrame:
    """Give each row the mask row it meets with the smallest ``key_col``.

    Adds ``key_col`` and the ``carry`` columns of that mask row (renamed
    with ``prefix``), null when the row meets nothing. Row count and order
    of ``df`` are kept; repeats stay repeats.
    """
    spark = df.sparkSession
    require_geometry(mask, mask_geom)
    cols = [key_col] + [c for c in carry if c != key_col]
    out_names = [prefix + c for c in cols]
    if choose_strategy(mask, mask_geom, cols, strategy) == "broadcast":
        rows = mask.select(F.col(mask_geom).alias("g"), *cols).where("g is not null").orderBy(*[F.col(c).asc_nulls_last() for c in cols], "g").collect()
        attrs = spark.createDataFrame(
            [tuple(r[c] for c in cols) + (i,) for i, r in enumerate(rows)],
            T.StructType([T.StructField(n, mask.schema[c].dataType) for c, n in zip(cols, out_names)]
                         + [T.StructField(_PFX + "k", T.LongType())]),
        )
        met = _met_numbers(_ship(spark, [bytes(r["g"]) for r in rows]), F.col(geom_col), np.arange(len(rows)))
        hit = df.withColumn(_PFX + "k", F.try_element_at(met, F.lit(1)))
        return hit.join(F.broadcast(attrs), _PFX + "k", "left").drop(_PFX + "k")
    stats = mask_stats(mask, mask_geom)
    if stats.empty:
        return df.withColumns({name: F.lit(None).cast(mask.schema[c].dataType) for c, name in zip(cols, out_names)})
    named = mask.select(shape_key(mask_geom).alias("b"), *[F.col(c).alias(n) for c, n in zip(cols, out_names)])
    best = shape_pairs(df, mask, geom_col, mask_geom, stats).join(named, "b").groupBy("a").agg(
        F.min(F.struct(*out_names)).alias("best"))
    best = best.select(F.col("a").alias(_PFX + "a"), *[F.col("best")[n].alias(n) for n in out_names])
    return df.join(best, shape_key(df[geom_col]) == best[_PFX + "a"], "left").drop(_PFX + "a")
