"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``links`` (a, b) to (node, component).

    Links are redrawn until every one leads straight to the smallest node of its component
    (the large-star and small-star steps of Kiveris and others, 2014). The number of passes
    grows with the logarithm of the component size. Only a count and a checksum of the links reach the driver.
    Links of a node to itself are ignored; the smallest node of a component is listed too.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = staged(links.select(*ordered).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        links = joined.select("b", "least").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(links.unionByName(least.select("a", F.col("least").alias("b"))).select(*ordered).distinct(), "links")
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
