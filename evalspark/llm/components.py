"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evalspark.llm.common import written


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link to another.

    Links are turned into stars around the smallest known node: each node first
    passes the smallest of its neighbours to the larger ones, then to the
    smaller ones. The number of rounds grows with the logarithm of the longest
    chain, no round has more links than there were, and no node's neighbours
    are gathered. Links may repeat, and those with a null end are left out.
    """
    a, b = F.col(first).cast("long"), F.col(second).cast("long")
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b))
    stars = written(stars.distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        near = both.groupBy("node").agg(F.min("low").alias("low"), F.count_if(F.col("low") < F.col("node")).alias("below"), F.count("*").alias("n"))
        # In a finished star, only the centre has larger neighbours, and every other node has the centre alone.
        if near.agg(F.count_if((F.col("below") > 0) & (F.col("n") > 1))).first()[0] == 0:
            roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return stars.select("node", F.col("low").alias("component")).unionByName(roots)
        lowest = near.select("node", F.least("node", "low").alias("root"))
        larger = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        lowest = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(lowest, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
        stars = written(smaller.unionByName(lowest.select("node", F.col("root").alias("low"))).distinct(), "links")
