"""Session helpers: building a session and finding the shared output folder."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "streakscore",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Timestamps are handled in UTC, adaptive execution is on (shuffle
    partitions are coalesced at run time and skewed join partitions split),
    and the web UI is off.  ``conf`` adds or overrides settings.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that lost executors can be
    replaced without recomputing whole lineages.  The setting is read from the
    session; it is an error to run a writing job without it.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; writing jobs need a shared folder")
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (the path must be new)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def folder_values(spark: SparkSession, path: str, column: str) -> set[int]:
    """Values of a ``column=N`` folder level under ``path``, from Spark's file listing."""
    try:
        files = spark.read.schema("_unused int").parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    found = (re.search(rf"/{column}=(\d+)/", f) for f in files)
    return {int(m.group(1)) for m in found if m}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for results read by several branches.

    Uses a reliable checkpoint in the session's checkpoint folder, so a lost
    executor does not force the upstream work to be redone.  Without a
    checkpoint folder the plan is returned as is and each branch recomputes it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
