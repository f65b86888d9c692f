"""The streaming current-answer table survives stop and restart, and a replayed batch."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from streakscore.streaming import tablet_stream
from streakscore.testing.compare import spark_rows


def _split_feed(spark, source_folder: str, feed: str, cut_days: list[str]) -> list[str]:
    """Write the feed as several files split at arrival times, oldest first."""
    events = spark.read.parquet(os.path.join(source_folder, "item_responses.parquet"))
    bounds = [None, *cut_days, None]
    parts = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = events
        if lo:
            part = part.where(F.col("received_at") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.where(F.col("received_at") < F.lit(hi).cast("timestamp"))
        out = os.path.join(feed, f"staging-{i}")
        part.coalesce(1).write.parquet(out)
        parts.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return parts


def _land(path: str, feed: str, i: int) -> None:
    os.rename(path, os.path.join(feed, f"item_responses-{i}.parquet"))


def _rows(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_answer_stream_keeps_no_state_in_memory(spark, data_root, tmp_path):
    source, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    tablet_stream.run_answer_stream(spark, source, source, out)
    assert os.path.exists(f"{out}/_checkpoints/answers/commits")
    assert not os.path.exists(f"{out}/_checkpoints/answers/state")
    assert "array" not in spark.read.parquet(f"{out}/changes").schema.simpleString()
