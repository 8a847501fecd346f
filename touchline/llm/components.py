"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import stored


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns of one orderable type, in any direction, with
    repeats and self-links allowed; rows with a null are ignored. Returns
    ``node, component``, where component is the smallest node reachable.

    Large-star and small-star steps alternate until nothing changes: every
    node hands its larger (then its smaller) neighbours to the smallest one it
    sees. The number of links never grows, minima are combined before the
    shuffle, and each step is written to the shared folder, so a hub with a
    third of all links is neither gathered nor recomputed.
    """
    a, b = links.columns
    now = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "components",
    )
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_neighbour_minimum(both), "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct()
        )
        low = _neighbour_minimum(large)
        small = (
            large.join(low, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v")))
            .where(F.col("u") != F.col("v"))
            .distinct()
        )
        now = stored(small, "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
