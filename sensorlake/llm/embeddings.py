"""Near-duplicate vectors by NN-descent.

A graph of each vector's nearest neighbours is refined through joins of
neighbours' neighbours.  Its edges at or above the threshold connect groups.
A vector with more links than its list holds may hide links to other groups, so
it gets a further list of neighbours outside its group, until no groups join any
more.  Links are then counted among all members of a group, block by block.
Recall is audited against a scan of all vectors, and the graph is refined until
it suffices; if it never does, all vectors are compared.

Only vectors with the same label and length are compared.  Equal vectors are
one node with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components, local_roots
from sensorlake.llm.text import key_runs, stored
from sensorlake.session import ship_library, table_path, use_utc

THRESHOLD = 0.93
NEIGHBOURS = 8
#: Random partitions that the first graph is taken from, and the size of their cells.
TREES = 6
CELL = 256
#: Members that are compared with each other at once.
BLOCK = 512
#: Members that a part of a larger cell shares with the part before it.
SHARED = 64
MIN_ROUNDS, MAX_ROUNDS = 1, 8
#: Vectors whose links a full scan finds for the audit, and the share of them that the graph must group with all their links.
AUDITED = 1000
TARGET_RECALL = 0.999

_EDGES = "id long, other long, cosine double"
_CELL_KEYS = ["root", "low", "high"]


def _valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn vectors into 64-bit floats in bytes, or null where a row links with nothing: without a label, or zero or not finite."""
    for batch in batches:
        lists = batch.column("embedding")
        ids, labels = batch.column("vec_id").to_pylist(), batch.column("label").to_pylist()
        rows = []
        for i, label, vector in zip(ids, labels, lists, strict=True):
            found = None
            if label is not None and i is not None and vector.is_valid and not vector.values.null_count:
                values = vector.values.to_numpy().astype(np.float64)
                if len(values) and np.isfinite(values).all() and values.any():
                    found = (values + 0.0).tobytes()
            rows.append((i, label, found))
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.binary()))]
        yield pa.record_batch(columns, ["vec_id", "label", "vector"])


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square overflows or vanishes."""
    rows = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _edge_batch(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.record_batch([pa.array(c) for c in columns], ["id", "other", "cosine"])


def _nearest(part: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each member's nearest others of the part, outside its own root, that beat its present list."""
    ids, unit = part["id"], _unit(part["vector"])
    cosines = unit @ unit.T
    cosines[part["root"][:, None] == part["root"]] = -2
    width = min(NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
    found = np.take_along_axis(cosines, best, 1)
    row, column = np.nonzero(found > part["worst"][:, None])
    return ids[row], ids[best[row, column]], found[row, column]


def _compared(rows: DataFrame, key: str, turn: int) -> DataFrame:
    """Edges between members of the same cell.

    Cells beyond ``BLOCK`` members are taken in parts that overlap.  Each cell
    and turn has its own order, so members that are apart in one meet in others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, before = [], 0, None
        for part in key_runs(batches, [key], BLOCK):
            own = part
            if before is not None and before[key][0] == part[key][0]:
                part = {c: np.concatenate([before[c][-SHARED:], x]) for c, x in part.items()}
            before = own
            if len(part["id"]) > 1:
                found.append(_nearest(part))
                held += len(found[-1][0])
            if held > 1 << 16:
                yield _edge_batch(found)
                found, held = [], 0
        yield _edge_batch(found)

    return rows.repartition(key).sortWithinPartitions(key, F.xxhash64("id", key, F.lit(turn))).mapInArrow(run, _EDGES)


def _lists(edges: DataFrame) -> DataFrame:
    """Keep each vector's nearest neighbours; ties go to the smaller id."""
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    edges = edges.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    return edges.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NEIGHBOURS)


def first_graph(nodes: DataFrame, turn: int = 0) -> DataFrame:
    """Neighbours with another ``root`` within cells of random partitions, other ones each turn.

    Cells are the signs of random projections, as many as give small cells.
    """
    counts = nodes.groupBy("label", "size").agg(F.count("*").alias("members"))
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.col("members") / CELL))).cast("int")
    rows = nodes.join(counts.withColumn("planes", planes), ["label", "size"]).select("id", "root", "label", "size", "planes", "vector")

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, planes = batch.column("size").to_numpy(), batch.column("planes").to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                unit = _unit(batch.column("vector").take(pa.array(rows)).to_numpy(zero_copy_only=False))
                for tree in range(TREES):
                    normals = np.random.default_rng((turn, tree, int(size))).standard_normal((unit.shape[1], 48))
                    signs = (unit @ normals > 0) & (np.arange(48) < planes[rows][:, None])
                    cell = signs @ (1 << np.arange(48))
                    own = batch.take(pa.array(rows)).select(["id", "root", "label", "size", "vector"])
                    yield own.append_column("cell", pa.array(cell * TREES + tree)).append_column("worst", pa.array(np.full(len(rows), -1.5)))

    cells = rows.mapInArrow(celled, "id long, root long, label string, size int, vector binary, cell long, worst double")
    return _lists(_compared(cells.withColumn("cell", F.xxhash64("label", "size", "cell")), "cell", turn))


def descended(graph: DataFrame, nodes: DataFrame, turn: int, paths: DataFrame | None = None) -> DataFrame:
    """One round: all vectors on one vector's list, or that list it, are compared with each other.

    Of each such neighbourhood only pairs that improve a list are returned.
    The edges of ``paths`` widen the neighbourhoods but are on no list.
    """
    both = graph.select(F.col("id").alias("centre"), F.col("other").alias("member"))
    both = both if paths is None else both.union(paths.select("id", "other"))
    both = both.union(both.select("member", "centre")).distinct()
    worst = graph.filter(F.col("rank") == NEIGHBOURS).select(F.col("id").alias("of"), F.col("cosine").alias("worst"))
    members = nodes.join(worst, F.col("id") == F.col("of"), "left").select("id", "root", "vector", F.coalesce("worst", F.lit(-1.5)).alias("worst"))
    rows = both.join(members, F.col("member") == F.col("id")).select("centre", "id", "root", "vector", "worst")
    return _lists(graph.select("id", "other", "cosine").union(_compared(rows, "centre", turn)))


def bridged(graph: DataFrame, nodes: DataFrame, groups: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Join groups whose links are hidden by full lists.

    A link is on neither end's list only if both lists are full of nearer
    links.  Such vectors look for their nearest neighbours outside their group,
    again after each join, until none of them is linked.
    """
    full = graph.filter((F.col("rank") == NEIGHBOURS) & (F.col("cosine") >= threshold)).select("id")
    full = stored(nodes.drop("root").join(full, "id", "left_semi"), "full_lists")
    paths = graph.join(full.select("id"), "id", "left_semi").join(full.select(F.col("id").alias("other")), "other", "left_semi")
    paths, search = stored(paths.select("id", "other"), "inner_neighbours"), 0
    while not full.isEmpty():
        search += 1
        salt = turn << 16 | search
        rows = full.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
        rows = stored(rows, "grouped_vectors")
        outer = stored(first_graph(rows, salt), "outer_neighbours")
        links = stored(descended(outer, rows, salt, paths).filter(F.col("cosine") >= threshold).select("id", "other"), "bridges")
        if links.isEmpty():
            break
        groups = connected_components(groups.select("node", "root").union(links))
    return groups


def audited_recall(nodes: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Of ``AUDITED`` vectors, those whose links a scan of all vectors finds, the share that the graph grouped with all of them."""
    asked = nodes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDITED).select("id", "label", "size", "vector").toArrow()
    questions: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
    for label, size in set(zip(asked["label"].to_pylist(), asked["size"].to_pylist(), strict=True)):
        own = asked.filter(pc.and_(pc.equal(asked["label"], label), pc.equal(asked["size"], size)))
        questions[label, size] = own["id"].to_numpy(), _unit(own["vector"].to_numpy())
    shared = nodes.sparkSession.sparkContext.broadcast(questions)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels, sizes = [], np.array(batch.column("label").to_pylist(), object), batch.column("size").to_numpy()
            for (label, size), (ids, unit) in shared.value.items():
                rows = np.flatnonzero((labels == label) & (sizes == size))
                if len(rows):
                    cosines = unit @ _unit(batch.column("vector").take(pa.array(rows)).to_numpy(zero_copy_only=False)).T
                    others = batch.column("id").to_numpy()[rows]
                    i, j = np.nonzero((cosines >= threshold) & (ids[:, None] != others))
                    found.append((ids[i], others[j], cosines[i, j]))
            yield _edge_batch(found)

    links = nodes.select("id", "label", "size", "vector").mapInArrow(linked, _EDGES)
    root = groups.select(F.col("node").alias("member"), "root")
    links = links.join(root.toDF("id", "left"), "id", "left").join(root.toDF("other", "right"), "other", "left")
    whole = links.groupBy("id").agg(F.min(F.coalesce("left", "id") == F.coalesce("right", "other")).alias("whole"))
    total, kept = whole.agg(F.count("*"), F.count_if("whole")).first()
    return kept / total if total else 1.0


def _block_pairs(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deal the members (member, root) of each group into blocks; every pair of blocks is one cell, sorted by ``_CELL_KEYS``."""
    sizes = groups.groupBy(F.col("root").alias("of")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = groups.join(sizes, F.col("root") == F.col("of")).drop("of")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("low", F.least("own", "block")).withColumn("high", F.greatest("own", "block"))
    rows = rows.join(nodes.select("id", "vector", "weight"), F.col("member") == F.col("id"))
    return rows.select(*_CELL_KEYS, "own", "id", "vector", "weight").repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS)


def _near(part: dict[str, np.ndarray], threshold: float) -> np.ndarray:
    """Which members of a cell are linked; pairs within one block count only in that block's own cell."""
    unit, own = _unit(part["vector"]), part["own"]
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    if part["low"][0] != part["high"][0]:
        near &= own[:, None] != own
    return near


def group_links(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links): for each member of a group the weight of all others linked to it.

    Each cell returns one sum per member, so no pair leaves its task.
    """
    groups = groups.select(F.col("node").alias("member"), "root")
    groups = groups.union(groups.select("root", "root").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(part["id"], _near(part, threshold) @ part["weight"]) for part in key_runs(batches, _CELL_KEYS, 1 << 30)]
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2
        yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], ["id", "links"])

    return _block_pairs(groups, nodes).mapInArrow(run, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def compared_groups(nodes: DataFrame, threshold: float) -> DataFrame:
    """The groups that a comparison of all vectors gives; each cell returns one edge per member at most."""
    first = nodes.groupBy("label", "size").agg(F.min("id").alias("first"))
    alike = nodes.join(first, ["label", "size"]).select(F.col("id").alias("member"), F.col("first").alias("root"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in key_runs(batches, _CELL_KEYS, 1 << 30):
            root = local_roots(len(part["id"]), *np.nonzero(_near(part, threshold)))
            leaf = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(part["id"][leaf]), pa.array(part["id"][root[leaf]])], ["id", "other"])

    return connected_components(_block_pairs(alike, nodes).mapInArrow(run, "id long, other long"))


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Vectors link at a cosine of ``threshold`` or more.  ``component_id`` is the
    smallest vec_id reachable by links.  Vectors without a label, null, zero or
    with null or non-finite components link with nothing.  Repeated rows each
    get a row and link with each other.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    every = stored(rows.mapInArrow(_valid, "vec_id long, label string, vector binary"), "vectors")
    nodes = every.filter("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    nodes = nodes.withColumn("size", (F.octet_length("vector") / 8).cast("int")).withColumn("root", F.col("id"))
    nodes = stored(nodes, "distinct_vectors")

    graph = stored(first_graph(nodes), "neighbours")
    for turn in range(1, MAX_ROUNDS + 1):
        graph = stored(descended(graph, nodes, turn), "neighbours")
        groups = connected_components(graph.filter(F.col("cosine") >= threshold).select("id", "other"))
        groups = bridged(graph, nodes, groups, threshold, turn)
        if turn >= MIN_ROUNDS and audited_recall(nodes, groups, threshold) >= TARGET_RECALL:
            break
    else:
        groups = compared_groups(nodes, threshold)
    links = group_links(nodes, groups, threshold)
    named = nodes.select("id", F.col("label").alias("_label"), F.col("vector").alias("_vector"), "weight")
    named = named.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("_label", "_vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                         F.coalesce("root", "id").alias("component_id"))
    every = every.join(named, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates of the whole ``embeddings`` table."""
    use_utc(spark)
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "embeddings")))
