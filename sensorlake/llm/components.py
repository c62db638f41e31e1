"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import ship_library, work_root


def local_roots(count: int, left: np.ndarray, right: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 and the edges between them, the smallest node of each one's component.

    ``root``, an earlier result for the same nodes, adds its edges.
    """
    root = np.arange(count) if root is None else root
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
    return root


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges by a star for each component among them."""
    for batch in batches:
        pairs = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        nodes, index = np.unique(pairs, return_inverse=True)
        index = index.reshape(pairs.shape)
        root = local_roots(len(nodes), index[0], index[1])
        leaf = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch([pa.array(nodes[leaf]), pa.array(nodes[root[leaf]])], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (two long columns) with their component's smallest node.

    Returns (node, root) for every node that is not itself the root.  Edges
    with a null end are ignored.  Stars are merged by alternating two steps:
    link each node's larger neighbours to its smallest one, then do so for its
    smaller neighbours.  Both take a minimum per node, combined before the
    shuffle, so a hub costs no more than its edges.  Every round is written to
    the shared checkpoint folder.
    """
    spark = edges.sparkSession
    ship_library(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    first, second = edges.columns
    stars = edges.select(F.col(first).cast("long").alias("node"), F.col(second).cast("long").alias("root"))
    stars = stars.filter("node <> root").mapInArrow(_contracted, "node long, root long").distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars
        seen = state
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), "root")
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("e")
        )
        stars = smaller.select("e.node", F.col("e.least").alias("root")).filter("node <> root").distinct().checkpoint()
