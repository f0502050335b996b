"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astroflux.llm.storage import discard, stored


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: node, root.

    links: two columns of one orderable type. In turns, each node passes the smallest of its
    neighbours on to its larger and to its smaller neighbours, until the links are stars around the
    roots. Only the links at hand are shuffled, each time a logarithm's worth of times. Links with a
    null, and links of a node to itself, say nothing.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    links, before = stored(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links
        before = mark
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        up = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = up.groupBy("node").agg(F.min("other").alias("least"))
        down = up.join(least, "node")
        passed = down.select("node", "least").union(down.where("other > least").select("other", "least")).toDF("node", "root").distinct()
        passed = stored(passed, "links")
        discard(links)
        links = passed
