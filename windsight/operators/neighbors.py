"""Exact and approximate nearest neighbours of points spread over the cluster.

Points are cut into cells of about equal size (see :mod:`windsight.operators.boxes`).
The exact search looks into a point's own cell first; the distances found there
rule out almost all other cells.  The approximate search looks only into the
point's own cell, under several rotations of the cuts.

The cuts have two levels.  The outer ones are fitted on the driver, on a bounded
sample.  Where that many cells can't hold all points, each outer cell gets cuts
of its own, fitted by a task on a sample of its points, so cells keep their size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsight.operators import boxes
from windsight.session import ship_package, written

CELL_POINTS = 4096
#: The outer cuts are fitted on at most MAX_CELLS * SAMPLE_PER_CELL points.
MAX_CELLS = 4096
SAMPLE_PER_CELL = 32
QUERIES_PER_TASK = 50_000
#: An inner cell's number is its outer cell's, times this, plus its place there.
INNER_CELLS = 1 << 24
FOUND = "reading_id long, neighbor_id long, squared double"


def _targets(rows: DataFrame, features: list[str], k: int) -> DataFrame:
    """The k + 1 lowest ids of each distinct point, ``copy`` counting from 1.

    Further copies can't be among anyone's k nearest, as ties go to smaller ids.
    """
    order = Window.partitionBy(*features).orderBy("reading_id")
    kept = rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
    return written(kept, "neighbour-points")


def _sample(targets: DataFrame, features: list[str], cell_points: int, max_cells: int) -> tuple[np.ndarray, int, bool]:
    """A bounded sample of the points, how many of them make up one cell, and whether cells need inner cuts."""
    n = targets.count()
    cells = min(max_cells, max(1, math.ceil(n / cell_points)))
    wanted = min(n, cells * SAMPLE_PER_CELL)
    rows = (targets.where(F.pmod(F.xxhash64("reading_id"), F.lit(n)) < wanted)
            .select(*features).toPandas().to_numpy(dtype="float64").reshape(-1, len(features)))
    return rows, max(1, math.ceil(len(rows) / cells)), n > max_cells * cell_points


def _long_form(ids: np.ndarray, far: np.ndarray, who: np.ndarray) -> pd.DataFrame:
    found = np.isfinite(far)
    return pd.DataFrame({"reading_id": np.repeat(ids, far.shape[1])[found.ravel()],
                         "neighbor_id": who[found], "squared": far[found]})


def _by_cell(asked: DataFrame, held: DataFrame, rows_per_task: int = QUERIES_PER_TASK):
    """Bring the ``asked`` rows of each cell together with all that is ``held`` for it, under names with ``t_``.

    A cell with many asked rows is shared by several tasks.
    """
    share = asked.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_task).alias("parts"))
    split = asked.join(share, "cell").withColumn("part", F.pmod(F.xxhash64("reading_id"), "parts")).drop("parts")
    held = held.join(share, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    # both sides share a lineage, so the held rows get names of their own
    held = held.select(*[F.col(c).alias(f"t_{c}") for c in held.columns])
    return split.groupBy("cell", "part").cogroup(held.groupBy("t_cell", "t_part"))


def _search_cells(queries: DataFrame, targets: DataFrame, features: list[str], k: int) -> DataFrame:
    """The k nearest targets of each query in the cell that it is sent to."""
    def search(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        far, who = boxes.nearest(q[features].to_numpy(), t[[f"t_{c}" for c in features]].to_numpy().reshape(-1, len(features)),
                                 t["t_reading_id"].to_numpy(dtype="int64"), k, q["limit"].to_numpy())
        return _long_form(q["reading_id"].to_numpy(), far, who)

    asked = queries.select("cell", "reading_id", "limit", *features)
    return _by_cell(asked, targets.select("cell", "reading_id", *features)).applyInPandas(search, FOUND)


def _unturned(cell: int, x: np.ndarray) -> np.ndarray:
    return x


def _inner_cuts(placed: DataFrame, features: list[str], cell_points: int, turned: Callable = _unturned, bounds: dict | None = None) -> DataFrame:
    """Each outer cell's own cuts, fitted on an even share of its points: ``cell`` and the pickled ``tree``.

    ``turned`` gives the coordinates that a cell is cut in, ``bounds`` the corners of its box.
    """
    leaf = min(cell_points, SAMPLE_PER_CELL)
    some = placed.where(F.pmod(F.xxhash64("reading_id"), F.lit(cell_points)) < leaf)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        cell = int(rows["cell"].iloc[0])
        tree, _ = boxes.build(turned(cell, rows[features].to_numpy()), leaf, *(bounds or {}).get(cell, ()))
        return pd.DataFrame({"cell": [cell], "tree": [pickle.dumps(tree)]})

    return written(some.select("cell", *features).groupBy("cell").applyInPandas(fit, "cell long, tree binary"), "neighbour-cuts")


def _into_inner_cells(placed: DataFrame, cuts: DataFrame, features: list[str], turned: Callable = _unturned) -> DataFrame:
    """``placed`` with each point's outer cell replaced by its inner one."""
    def place(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        cell = int(rows["cell"].iloc[0])
        inner = boxes.leaf_numbers(pickle.loads(own["t_tree"].iloc[0]), turned(cell, rows[features].to_numpy())) if len(own) else 0
        return rows.drop(columns="part").assign(cell=cell * INNER_CELLS + inner)

    return _by_cell(placed, cuts).applyInPandas(place, placed.schema)


def _inner_visits(sent: DataFrame, cuts: DataFrame, features: list[str]) -> DataFrame:
    """``sent`` with each visit to an outer cell replaced by visits to those inner cells that lie within its limit."""
    def visit(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        cell, q, inner = int(rows["cell"].iloc[0]), np.arange(len(rows)), 0
        if len(own):
            q, inner = boxes.leaves_within(pickle.loads(own["t_tree"].iloc[0]), rows[features].to_numpy(), rows["limit"].to_numpy())
        return rows.drop(columns="part").iloc[q].assign(cell=cell * INNER_CELLS + inner)

    return _by_cell(sent, cuts, boxes.QUERY_BATCH).applyInPandas(visit, sent.schema)


def _per_reading(rows: DataFrame, targets: DataFrame, found: DataFrame, features: list[str], k: int) -> DataFrame:
    """Give every row the neighbours found for the first copy of its point, without itself."""
    best = Window.partitionBy("first_id").orderBy("squared", "neighbor_id")
    found = (found.withColumnRenamed("reading_id", "first_id").withColumn("place", F.row_number().over(best))
             .where(F.col("place") <= k + 1).groupBy("first_id")
             .agg(F.sort_array(F.collect_list(F.struct("squared", "neighbor_id"))).alias("near")))
    first = targets.where("copy = 1").select(F.col("reading_id").alias("first_id"), *features).join(found, "first_id")
    others = F.slice(F.filter("near", lambda n: n["neighbor_id"] != F.col("reading_id")), 1, k)
    return (rows.join(first, features).select("reading_id", F.posexplode(others).alias("place", "n"))
            .select("reading_id", (F.col("place") + 1).alias("neighbor_rank"), "n.neighbor_id", F.sqrt("n.squared").alias("distance")))


def _points(points: DataFrame, features: list[str], k: int) -> DataFrame:
    ship_package(points.sparkSession)
    rows = written(points.select("reading_id", *[F.col(c).cast("double").alias(c) for c in features]), "neighbour-rows")
    n = rows.count()
    if n < k + 1:
        raise ValueError(f"{n} points; need more than k = {k}")
    return rows


def nearest_neighbors(points: DataFrame, features: list[str], k: int = 5, cell_points: int = CELL_POINTS,
                      max_cells: int = MAX_CELLS) -> DataFrame:
    """Exact k nearest other points: (reading_id, neighbor_rank, neighbor_id,
    distance), ties by smaller neighbour id.  Features must be finite.

    More than ``max_cells`` cells of ``cell_points`` points are cut in two levels.
    """
    rows = _points(points, features, k)
    targets = _targets(rows, features, k)
    sample, per_cell, two_levels = _sample(targets, features, cell_points, max_cells)
    tree, _ = boxes.build(sample, per_cell)

    def own_cell(batches):
        for b in batches:
            yield b.assign(cell=boxes.leaf_numbers(tree, b[features].to_numpy()))

    def near_cells(batches):
        for b in batches:
            q, cell = boxes.leaves_within(tree, b[features].to_numpy(), b["limit"].to_numpy())
            yield b.iloc[q].assign(cell=cell)

    columns = ", ".join(["reading_id long", *[f"`{c}` double" for c in features], "copy int", "cell long"])
    placed = written(targets.mapInPandas(own_cell, columns), "neighbour-cells")
    if two_levels:
        cuts = _inner_cuts(placed, features, cell_points, bounds=boxes.leaf_bounds(tree))
        placed = written(_into_inner_cells(placed, cuts, features), "neighbour-inner-cells")
    queries = placed.where("copy = 1").drop("copy")
    near = written(_search_cells(queries.withColumn("limit", F.lit(math.inf)), placed, features, k + 1), "neighbours-near")
    limits = near.groupBy("reading_id").agg(F.when(F.count("*") > k, F.max("squared")).alias("limit"))
    limited = queries.withColumnRenamed("cell", "home").join(limits, "reading_id", "left").withColumn("limit", F.coalesce("limit", F.lit(math.inf)))
    columns = ", ".join(["reading_id long", "home long", *[f"`{c}` double" for c in features], "limit double", "cell long"])
    sent = limited.select("reading_id", "home", *features, "limit").mapInPandas(near_cells, columns)
    if two_levels:
        sent = _inner_visits(written(sent, "neighbour-outer-visits"), cuts, features)
    far = _search_cells(written(sent.where("home != cell"), "neighbour-visits"), placed, features, k + 1)
    return _per_reading(rows, targets, near.unionByName(far), features, k)


def approximate_neighbors(points: DataFrame, features: list[str], k: int = 5, rotations: int = 4, seed: int = 42,
                          cell_points: int = CELL_POINTS, max_cells: int = MAX_CELLS) -> DataFrame:
    """Like ``nearest_neighbors``, but a neighbour is missed when every rotation's
    cuts part it from the point.  Distances are the true ones.  Each point is
    compared within ``rotations`` cells only, so the work grows with the points.
    """
    rows = _points(points, features, k)
    targets = _targets(rows, features, k)
    sample, per_cell, two_levels = _sample(targets, features, cell_points, max_cells)
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.normal(size=(len(features),) * 2))[0] for _ in range(rotations)]
    trees = [boxes.build(sample @ turn, per_cell)[0] for turn in turns]

    def cells(batches):
        for b in batches:
            x = b[features].to_numpy()
            for i, (turn, tree) in enumerate(zip(turns, trees)):
                yield b.assign(cell=i * INNER_CELLS + boxes.leaf_numbers(tree, x @ turn))

    def turned(cell: int, x: np.ndarray) -> np.ndarray:
        return x @ turns[cell // INNER_CELLS]

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        x, ids = cell[features].to_numpy(), cell["reading_id"].to_numpy()
        first = cell["copy"].to_numpy() == 1
        return _long_form(ids[first], *boxes.nearest(x[first], x, ids, k + 1))

    columns = ", ".join(["reading_id long", *[f"`{c}` double" for c in features], "copy int", "cell long"])
    placed = targets.mapInPandas(cells, columns)
    if two_levels:
        placed = written(placed, "neighbour-cells")
        placed = _into_inner_cells(placed, _inner_cuts(placed, features, cell_points, turned), features, turned)
    found = placed.groupBy("cell").applyInPandas(search, FOUND)
    return _per_reading(rows, targets, found.distinct(), features, k)
