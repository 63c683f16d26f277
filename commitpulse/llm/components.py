"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitpulse.llm.tables import materialise


def _stars(links: DataFrame) -> DataFrame:
    """Join what the links of each partition connect: one link from every node to the smallest it reaches there."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches]
        nodes, ends = np.unique(np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1), return_inverse=True)
        a, b = ends.reshape(2, -1)
        root = np.arange(len(nodes))
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root != (up := root[root])).any():
                root = up
        moved = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["a", "b"])

    return links.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(contract, "a long, b long")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller one, which has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two long columns ``a`` and ``b``; returns ``node`` and ``component``, the
    smallest node it reaches, for every linked node except the smallest ones themselves.

    Every partition first joins what its own links connect. Then links are dealt by their larger node, which
    has one link from each partition at most, and joined again; each also moves on to what its smaller
    node is linked with, a join whose hot keys Spark splits. This repeats until every node is linked with
    its smallest one only. Each step's links are written to the shared folder. Null ends and self-links
    are ignored."""
    links = _stars(links.where("a <> b"))
    while True:
        links = materialise(_stars(links.repartition("a")), "links")
        if _settled(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        up = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("next"))
        links = links.join(up, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
