"""A stored table of tablet answers that feeds are upserted into.

The table keeps one row per answer event (a re-sent event is one row), in buckets by case id.  An upsert reads and
writes only the buckets that its events fall into, as a new version of each; files of other buckets stay as they
are.  It counts once the list of each bucket's current version is written, so a job that fails half-way changes nothing,
and applying a feed twice gives the same table.  Old versions stay until the table's owner expires them.

    <table>/version=3/bucket=17/...   events of one bucket as of the third upsert
    <table>/_current/version=3        the current version of every bucket after it
    <table>/_rejected/version=3       events with unknown codes

Current answers are picked when the table is read.  Many events of one answer are many small rows, never one large one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakscore.config import CASE
from streakscore.session import folder_values, write_table
from streakscore.sources import tablet
from streakscore.sources.catalog import Catalog

BUCKETS = 256


def bucket_versions(spark: SparkSession, path: str) -> dict[int, int]:
    """The current version of every bucket that has events; empty for a table that does not exist yet."""
    written = folder_values(spark, f"{path}/_current", "version")
    if not written:
        return {}
    return {row.bucket: row.bucket_version for row in spark.read.parquet(f"{path}/_current/version={max(written)}").collect()}


def _events(spark: SparkSession, path: str, versions: dict[int, int]) -> DataFrame:
    """Stored events of the given buckets; Spark reads only their folders."""
    by_version: dict[int, list[int]] = {}
    for bucket, version in versions.items():
        by_version.setdefault(version, []).append(bucket)
    chosen = [(F.col("version") == v) & F.col("bucket").isin(buckets) for v, buckets in by_version.items()]
    return spark.read.parquet(path).where(reduce(lambda a, b: a | b, chosen)).drop("version")


def upsert(events: DataFrame, catalog: Catalog, path: str, buckets: int = BUCKETS) -> list[int]:
    """Fold feed events into the table at ``path``, which is made if it does not exist.  Returns the buckets rewritten.

    ``buckets`` must be the same in every call for a table.  Two upserts at the same time cannot both succeed.
    """
    spark = events.sparkSession
    versions = bucket_versions(spark, path)
    version = max((v for part in ("", "/_rejected", "/_current") for v in folder_values(spark, path + part, "version")), default=0) + 1
    write_table(tablet.unknown_events(events, catalog), f"{path}/_rejected/version={version}")
    known = tablet.known_events(events, catalog).withColumn("bucket", F.pmod(F.xxhash64(CASE), F.lit(buckets)).cast("int"))
    touched = sorted(row.bucket for row in known.select("bucket").distinct().collect())
    if touched:
        old = {b: v for b, v in versions.items() if b in set(touched)}
        # Dealt by bucket, the events are collapsed and written where they are: one shuffle, and few files a bucket.
        new = tablet.distinct_events(known.repartition("bucket"), "bucket")
        if old:
            new = tablet.merge_events(_events(spark, path, old).unionByName(new).repartition("bucket"), "bucket")
        write_table(new, f"{path}/version={version}", ["bucket"])
    current = [(b, v) for b, v in {**versions, **dict.fromkeys(touched, version)}.items()]
    write_table(spark.createDataFrame(current, "bucket int, bucket_version int").coalesce(1), f"{path}/_current/version={version}")
    return touched


def current_answers(spark: SparkSession, path: str) -> DataFrame:
    """Current answer per (case, scale, item) of the table at ``path`` (columns of ``tablet.CURRENT_COLUMNS``)."""
    if not folder_values(spark, f"{path}/_current", "version"):
        raise ValueError(f"no feed has been written to {path}")
    versions = bucket_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], tablet.CURRENT_SCHEMA)
    return tablet.current_from_events(_events(spark, path, versions)).select(*tablet.CURRENT_COLUMNS)
