"""Connected components of a large graph, found in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, scratch: str) -> DataFrame:
    """``node, root`` for every node with an edge that isn't its component's smallest.

    ``edges`` has two columns ``a`` and ``b`` of one type that has an order,
    such as numbers or text. Each round first links a node's larger neighbours
    to its smallest neighbour, then its smaller neighbours to the smallest of
    them, until every component is a star around its smallest node. Nothing is
    gathered by node: a node with very many neighbours only takes part in joins,
    whose skewed sides Spark can split. Rounds are written below ``scratch``, a
    new folder on shared storage, which cuts the plan and survives lost
    executors.
    """
    spark = edges.sparkSession
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    schema, last, number = links.schema, None, 0
    while True:
        links.write.parquet(f"{scratch}/{number}")
        links = spark.read.schema(schema).parquet(f"{scratch}/{number}")
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if state == last or not state[0]:
            return links
        last, number = state, number + 1

        both = links.union(links.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        up = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        lowest = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(lowest, "node").where("root != low").select("root", "low")
        links = lowest.union(down).toDF("node", "root").distinct()
