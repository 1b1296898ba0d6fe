"""Connected components of links that may be far more than one machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats.session import fresh_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every linked id.

    ``links`` has columns ``a`` and ``b``. Each pass hangs every id's larger
    neighbours, then the id itself, on its smallest neighbour, until the links
    are stars. Passes grow with the logarithm of a component's size; only their
    counts come to the driver, and each is written to the shared folder.
    """
    spark, before = links.sparkSession, None
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        folder = fresh_dir(spark, "components")
        edges.write.parquet(folder)
        edges = spark.read.parquet(folder)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
