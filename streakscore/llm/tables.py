"""Reading the text tables, and tables kept between jobs in the cluster's shared folder."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under spark.checkpoint.dir, or in the working folder where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or "checkpoints"
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def saved(frame: DataFrame) -> DataFrame:
    """The frame written as a Parquet table in the shared folder and read again.

    Later jobs start from the files, so a lost executor repeats only its own tasks.  The files stay until the
    folder's owner expires them, since results are lazy and may still read them.
    """
    spark = frame.sparkSession
    path = shared_folder(spark)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """Connected components of links (a, b) as (id, component), component being the smallest id reachable.

    Every node points to the smallest id seen so far.  A round sends each link's smaller label to both its ends
    and to the nodes these point to, so whole groups move at once, and then jumps to the label's own label.  A
    chain of n nodes takes about log n rounds, whatever the order of its ids.  Only linked ids appear.  Labels
    stay in Spark; the driver sees one count a round.
    """
    both = saved(
        links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct()
    )
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    for _ in range(rounds):
        offered = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("offered"))
        )
        told = labels.join(offered, "id").select(
            F.expr("stack(2, id, component, least(component, offered), component, null, offered) as (id, was, near)")
        )
        nearer = told.groupBy("id").agg(F.max("was").alias("was"), F.min("near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        moved = saved(
            nearer.join(jump, "near", "left").select("id", "was", F.coalesce("far", "near").alias("component"))
        )
        labels = moved.select("id", "component")
        if moved.where("component <> was").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def any_of(conditions: list) -> F.Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))
