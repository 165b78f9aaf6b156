"""Near-duplicate vectors by a forest of random projection trees.

Vectors of equal direction are one node. Each tree splits the space again and again by the median
along a random direction, and vectors close to a split go to both sides. The upper splits are
learned from a bounded sample and route every vector to a task; the task goes on splitting until
leaves are small, and compares all vectors within a leaf. Links of all trees are united.

Links are then counted exactly within each group. In a group too large for one task, vectors within
half the linking angle of the group's mean direction are all linked to each other without comparison;
only the others are compared with the whole group, block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.components import connected_components
from corvid.session import checkpoint_dir
from corvid.sources.tables import scan_table

TREES = 6
SAMPLE = 10_000
SAMPLE_PER_LEAF = 16
ROWS_PER_TASK = 8_000
GROUP_AT_ONCE = 500
LEAF = 400
SPILL = 0.05
MOST_SPILLED = 0.15


def _matrix(column) -> np.ndarray:
    """Rows of doubles from a column of equally long binary values."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _directions(size: int):
    """(id, vector) -> (id, unit vector as binary doubles), without null, zero and non-finite vectors.

    Shorter vectors are filled up with zeros to ``size``.
    """
    def run(batches):
        for batch in batches:
            ids, units = [], []
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values
                if values is None or values.null_count or not len(values):
                    continue
                v = np.zeros(size)
                v[:len(values)] = values.to_numpy(zero_copy_only=False)
                most = np.abs(v).max()
                if np.isfinite(most) and most > 0:
                    v /= most
                    ids.append(key)
                    units.append((v / np.linalg.norm(v) + 0.0).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], names=["id", "unit"])
    return run


def _split(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float, float]:
    """A random direction and the band around the median whose vectors go to both sides."""
    direction = rng.standard_normal(rows.shape[1])
    direction /= np.linalg.norm(direction)
    low, middle, high = np.quantile(rows @ direction, [0.5 - MOST_SPILLED, 0.5, 0.5 + MOST_SPILLED])
    return direction, max(low, middle - SPILL), min(high, middle + SPILL)


def grow_tree(rows: np.ndarray, depth: int, rng: np.random.Generator):
    """Nested (direction, low, high, left, right); None is a leaf."""
    if depth == 0 or len(rows) < 8:
        return None
    direction, low, high = _split(rows, rng)
    along = rows @ direction
    return (direction, low, high, grow_tree(rows[along <= high], depth - 1, rng), grow_tree(rows[along >= low], depth - 1, rng))


def _leaves(tree, rows: np.ndarray):
    """(leaf number, places of its rows) for every leaf that rows reach."""
    todo = [(tree, 1, np.arange(len(rows)))]
    while todo:
        node, number, at = todo.pop()
        if node is None or not len(at):
            if len(at):
                yield number, at
            continue
        direction, low, high, left, right = node
        along = rows[at] @ direction
        todo += [(left, 2 * number, at[along <= high]), (right, 2 * number + 1, at[along >= low])]


def _route(forest: list):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            for i, tree in enumerate(forest):
                for leaf, at in _leaves(tree, rows):
                    part = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i), pa.int32()), pa.array(np.full(len(at), leaf), pa.int64()),
                                                      part.column(0), part.column(1)], names=["tree", "leaf", "id", "unit"])
    return run


def _near(rows: np.ndarray, others: np.ndarray, cosine: float) -> np.ndarray:
    return rows @ others.T >= cosine


def _leaf_links(cosine: float):
    """Split a routed leaf further, compare within small leaves, and join each vector to its group's first."""
    def run(group: pa.Table) -> pa.Table:
        rows, ids = _matrix(group["unit"]), group["id"].to_numpy()
        rng = np.random.default_rng(int(group["tree"][0].as_py()) * 1_000_003 + int(group["leaf"][0].as_py()))
        pairs, todo = [], [np.arange(len(rows))]
        while todo:
            at = todo.pop()
            if len(at) > LEAF:
                direction, low, high = _split(rows[at], rng)
                along = rows[at] @ direction
                sides = [at[along <= high], at[along >= low]]
                if max(map(len, sides)) < len(at):
                    todo += sides
                    continue
                todo += [at[i:i + LEAF] for i in range(0, len(at), LEAF // 2)]
                continue
            near = _near(rows[at], rows[at], cosine)
            np.fill_diagonal(near, True)
            first = np.arange(len(at))
            while True:
                new = np.where(near, first, len(at)).min(axis=1)
                if (new == first).all():
                    break
                first = new
            moved = np.flatnonzero(first != np.arange(len(at)))
            pairs.append(np.column_stack([ids[at[moved]], ids[at[first[moved]]]]))
        found = np.unique(np.vstack(pairs), axis=0) if pairs else np.empty((0, 2), np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return run


def forest_links(nodes: DataFrame, cosine: float, trees: int = TREES, sample: int = SAMPLE, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Pairs (``a``, ``b``) that join the ``nodes`` (``id``, ``unit``) found linked in some leaf of the forest.

    ``sample`` vectors, picked by a hash of their id, shape the upper splits: more if the trees need more leaves to keep
    ``rows_per_task``, at least ``SAMPLE_PER_LEAF`` for each leaf. So the driver holds one vector in 500 at most; a greater
    ``rows_per_task`` needs fewer.
    """
    depth = max(0, math.ceil(math.log2(max(1, nodes.count()) / rows_per_task)))
    forest = [None] * (trees if depth else 1)
    if depth:
        picked = nodes.orderBy(F.xxhash64("id"), "id").limit(max(sample, SAMPLE_PER_LEAF << depth)).toArrow()
        rows = _matrix(picked["unit"])
        forest = [grow_tree(rows, depth, np.random.default_rng(i)) for i in range(trees)]
    else:
        forest = [None] * trees
    routed = nodes.select("id", "unit").mapInArrow(_route(forest), "tree int, leaf bigint, id bigint, unit binary")
    return routed.groupBy("tree", "leaf").applyInArrow(_leaf_links(cosine), "a bigint, b bigint").distinct()


def _count_within(cosine: float):
    """Links of each node of one group, copies counted."""
    def run(group: pa.Table) -> pa.Table:
        rows, copies = _matrix(group["unit"]), group["copies"].to_numpy()
        links = np.concatenate([_near(rows[i:i + 1000], rows, cosine) @ copies for i in range(0, len(rows), 1000)])
        return pa.table({"id": group["id"], "links": np.maximum(links, copies) - 1})
    return run


def _sum_units(batches):
    for batch in batches:
        if batch.num_rows:
            groups, place = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            rows = _matrix(batch.column(1))
            total = np.zeros((len(groups), rows.shape[1]))
            np.add.at(total, place, rows)
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array([t.tobytes() for t in total], pa.binary())], names=["component", "total"])


def _mean_direction(group: pa.Table) -> pa.Table:
    total = _matrix(group["total"]).sum(axis=0)
    return pa.table({"component": group["component"][:1], "mean": pa.array([(total / max(np.linalg.norm(total), 1e-12)).tobytes()], pa.binary())})


def _mark_core(cosine: float):
    """``core``: within half the linking angle of the mean direction, so surely linked to all others that are."""
    half = math.cos(math.acos(cosine) / 2) + 1e-9

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                core = (_matrix(batch.column("unit")) * _matrix(batch.column("mean"))).sum(axis=1) >= half
                yield batch.drop_columns(["mean"]).append_column("core", pa.array(core))
    return run


def _count_block(cosine: float):
    """Links between a block of outer nodes and a block of the whole group, seen from both."""
    def run(group: pa.Table) -> pa.Table:
        outer = group["outer"].to_numpy(zero_copy_only=False)
        rows, copies, ids = _matrix(group["unit"]), group["copies"].to_numpy(), group["id"].to_numpy()
        core = group["core"].to_numpy(zero_copy_only=False)
        near = _near(rows[outer], rows[~outer], cosine)
        return pa.table({"id": np.concatenate([ids[outer], ids[~outer]]),
                         "links": np.concatenate([near @ copies[~outer], np.where(core[~outer], copies[outer] @ near, 0)])})
    return run


def _count_large(nodes: DataFrame, cosine: float, block: int) -> DataFrame:
    sums = nodes.select("component", "unit").mapInArrow(_sum_units, "component bigint, total binary")
    means = sums.groupBy("component").applyInArrow(_mean_direction, "component bigint, mean binary")
    marked = nodes.join(means, "component").select("component", "id", "unit", "copies", "mean").mapInArrow(
        _mark_core(cosine), "component bigint, id bigint, unit binary, copies bigint, core boolean").checkpoint()
    sizes = marked.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_copies"),
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
        F.ceil(F.count_if(~F.col("core")) / block).cast("int").alias("outer_blocks")).checkpoint()
    sized = marked.join(sizes, "component")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    everyone = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["component", "id", "unit", "copies", "core"]
    outer = sized.where("NOT core").select(*columns, F.lit(True).alias("outer"), own("outer_blocks").alias("i"), everyone("blocks").alias("j"))
    inner = sized.where("outer_blocks > 0").select(*columns, F.lit(False).alias("outer"), everyone("outer_blocks").alias("i"), own("blocks").alias("j"))
    counted = (outer.unionByName(inner).groupBy("component", "i", "j").applyInArrow(_count_block(cosine), "id bigint, links bigint")
               .groupBy("id").agg(F.sum("links").alias("found")))
    return sized.join(counted, "id", "left").select("id", (
        F.coalesce("found", F.lit(0)) + F.when(F.col("core"), F.col("core_copies")).otherwise(0) - 1).alias("links"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding",
                 rows_per_task: int = ROWS_PER_TASK, trees: int = TREES, group_at_once: int = GROUP_AT_ONCE) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` (the smallest key reachable over links) and ``kept``.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``. Null, empty and zero
    vectors and those with null or non-finite components have no links and are groups of their own. Keys are unique longs.
    Links within groups of up to ``group_at_once`` different directions are counted in one task, others in blocks of that size.
    """
    checkpoint_dir(vectors.sparkSession)
    given = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    size = given.agg(F.max(F.size("vector"))).first()[0] or 1
    units = given.mapInArrow(_directions(max(1, size)), "id bigint, unit binary").checkpoint()
    nodes = units.groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    groups = connected_components(forest_links(nodes, cosine, trees, rows_per_task=rows_per_task), "a", "b")
    members = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    placed = nodes.join(groups.join(members, "component"), F.col("id") == F.col("node")).drop("node").checkpoint()
    small = placed.where(F.col("members") <= group_at_once).groupBy("component").applyInArrow(_count_within(cosine), "id bigint, links bigint")
    large = _count_large(placed.where(F.col("members") > group_at_once), cosine, group_at_once)
    found = nodes.join(placed.select("id", "component"), "id", "left").join(small.unionByName(large), "id", "left").select(
        "unit", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.col("copies") - 1).alias("links")).checkpoint()
    linked = units.join(found, "unit").select("id", "component", "links")
    return given.select("id").join(linked, "id", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_vectors(scan_table(spark, data_dir, "embeddings"))
