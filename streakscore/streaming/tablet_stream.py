"""Structured Streaming over the tablet answer feed.

The feed lands as Parquet files in a folder.  Two streaming queries read it:

- **answers**: codes cleaned and checked against the catalogue (a
  stream-static broadcast join).  ``foreachBatch`` writes the events of a
  micro-batch, re-sends collapsed, to ``changes/batch_id=N``, overwriting that
  one folder, so a batch replayed after a failure replaces its own output
  instead of adding to it.  The current-answer table is the fold of these
  events (merge on read), starting from the newest snapshot
  ``compact_answers`` wrote.
- **quarantine**: rows with unknown codes, appended by the Parquet file sink,
  which commits exactly once through its own log.

There is no watermark: answers may sync months after they were recorded and
none may be dropped as late.  Neither query keeps state in the executors'
memory, so a batch costs in proportion to its own rows.  Because the per-key
fold is commutative, the final table does not depend on arrival order or on
how rows fall into batches.

Both queries checkpoint under ``spark.checkpoint.dir``: stopping and
restarting resumes from the committed offsets.

``streaming_score_agreement`` runs a stateful query keyed by (case,
scale) whose state is the pair's set of distinct answer events, bounded by
the scale's items and their corrections.  Each micro-batch emits the sets of
the pairs it touched and writes their recomputed totals to
``totals/batch_id=N``, so a batch costs in proportion to what it touched and
never rereads earlier output.  The agreement per scale and band is computed
from the latest totals, one row per (case, scale).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streakscore.config import AGE, CASE, DEFAULT_CONFIG, POS, RESPONSE, STRATUM
from streakscore.functions import age_stratum
from streakscore.operators import scoring
from streakscore.plans import tablet_reports
from streakscore.plans.inputs import catalog as read_catalog
from streakscore.plans.inputs import TABLE_SCHEMAS, table
from streakscore.session import folder_values, new_output_folder, write_table
from streakscore.sources import tablet
from streakscore.sources.catalog import Catalog

FEED_FILES = "item_responses*.parquet"
TOTAL_KEYS = (CASE, "scale")


def feed_stream(spark: SparkSession, feed_folder: str, schema, glob: str = FEED_FILES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The answer feed as a stream of events.

    ``glob`` names Parquet files in ``feed_folder`` or folders of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{feed_folder.rstrip('/')}/{glob}")


SNAPSHOTS = "_snapshots"


def latest_totals_rows(log: DataFrame) -> DataFrame:
    """The latest row per case and scale."""
    latest = F.max_by(F.struct(*[c for c in log.columns if c != "batch_id"]), F.col("batch_id"))
    return log.groupBy(*TOTAL_KEYS).agg(latest.alias("r")).select("r.*")


def all_events(log: DataFrame) -> DataFrame:
    """Every event once, partitioned by case."""
    return tablet.merge_events(tablet.by_case(log.drop("batch_id")))


def read_folded(spark: SparkSession, log_path: str, fold: Callable[[DataFrame], DataFrame],
                upto: int | None = None) -> DataFrame:
    """The rows that ``fold`` leaves of a log written as ``<log>/batch_id=N`` folders.

    Starts from the newest snapshot written by ``compact_log`` and adds only
    the later batches, which Spark prunes by folder, so the read is bounded
    by the size of the table plus the batches since the last compaction.
    With ``upto``, batches after it are left out.
    """
    log = spark.read.parquet(log_path)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snaps = [b for b in folder_values(spark, f"{log_path}/{SNAPSHOTS}", "upto") if upto is None or b <= upto]
    if snaps:
        base = max(snaps)
        snapshot = spark.read.parquet(f"{log_path}/{SNAPSHOTS}/upto={base}").withColumn(
            "batch_id", F.lit(base).cast(log.schema["batch_id"].dataType))
        log = log.where(F.col("batch_id") > base).unionByName(snapshot)
    return fold(log)


def compact_log(spark: SparkSession, log_path: str, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write the rows that ``fold`` leaves up to the newest batch as a snapshot.

    The snapshot goes to ``<log>/_snapshots/upto=N`` (Spark's listing skips
    folders starting with ``_``, so plain reads of the log are unchanged).
    Batches are never removed here; once a snapshot exists, older batch
    folders can be expired by the table's retention.  Returns ``N``, or None
    for an empty log.  Running it again without new batches does nothing.
    """
    batches = folder_values(spark, log_path, "batch_id")
    if not batches:
        return None
    upto = max(batches)
    if upto in folder_values(spark, f"{log_path}/{SNAPSHOTS}", "upto"):
        return upto
    folded = read_folded(spark, log_path, fold, upto=upto)
    write_table(folded, f"{log_path}/{SNAPSHOTS}/upto={upto}")
    return upto


def current_table(spark: SparkSession, out: str, with_n_items: bool = False) -> DataFrame:
    """The current-answer table kept by ``start_answer_stream`` under ``out``."""
    current = tablet.current_from_events(read_folded(spark, f"{out}/changes", all_events))
    return current if with_n_items else current.drop("n_items")


def compact_answers(spark: SparkSession, out: str) -> int | None:
    """Compact the answer change log under ``out`` (see ``compact_log``)."""
    return compact_log(spark, f"{out}/changes", all_events)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # Overwrite only this batch's folder: a replayed batch replaces itself.
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_answer_stream(spark: SparkSession, events: DataFrame, catalog: Catalog, out: str,
                        on_batch=None, available_now: bool = True,
                        processing_time: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the answers and quarantine queries over a stream of feed events.

    ``on_batch(batch_id)``, if given, runs after each batch's changes are
    written.  Returns the two running queries.
    """
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        _write_batch(tablet.distinct_events(tablet.by_case(batch)), f"{out}/changes", batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time or "1 minute")

    answers = trigger(tablet.known_events(events, catalog).writeStream.foreachBatch(write_changes)
                      .option("checkpointLocation", f"{out}/_checkpoints/answers")).start()
    rejected = trigger(tablet.unknown_events(events, catalog).writeStream.format("parquet")
                       .outputMode("append")
                       .option("checkpointLocation", f"{out}/_checkpoints/quarantine")
                       ).start(f"{out}/quarantine")
    return answers, rejected


def run_answer_stream(spark: SparkSession, feed_folder: str, catalog_folder: str, out: str,
                      glob: str = FEED_FILES, max_files_per_trigger: int | None = None,
                      on_batch=None) -> None:
    """Process everything now in the feed folder and stop (resumable)."""
    cat = read_catalog(spark, catalog_folder)
    schema = TABLE_SCHEMAS["item_responses"]
    events = feed_stream(spark, feed_folder, schema, glob, max_files_per_trigger)
    for q in start_answer_stream(spark, events, cat, out, on_batch=on_batch):
        q.awaitTermination()


def tablet_response_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the current tablet answers up to date from the feed; returns the
    current-answer table once everything in the folder has arrived.

    With the ``out`` of an earlier run, only what arrived since is read."""
    out = out or new_output_folder(spark, "tablet_stream")
    run_answer_stream(spark, folder, folder, out)
    return current_table(spark, out)


# --- agreement kept current ----------------------------------------------------

def pair_state(known: DataFrame) -> DataFrame:
    """Per (case, scale): the item count and the distinct answer events seen.

    An event is ``(pos, recorded_at, response_id, response)``; re-sends repeat
    it and count once, so the set holds at most the scale's items plus their
    corrections.  As a streaming aggregation in update mode it emits the whole
    set of every pair a micro-batch touched, which is all that pair's totals
    need: no earlier output is read back.
    """
    event = F.struct(F.col("pos").alias("pos"), F.col("recorded_at").alias("recorded_at"),
                     F.col("response_id").alias("response_id"), F.col(RESPONSE).alias(RESPONSE))
    return known.groupBy(CASE, "scale").agg(
        F.max("n_items").cast("int").alias("n_items"), F.collect_set(event).alias("events"))


def totals_from_pairs(pairs: DataFrame) -> DataFrame:
    """Raw and rescored totals of each (case, scale) from its event set.

    The current answer of a position is its event with the latest
    ``recorded_at``, ties by the larger ``response_id``; a position without an
    event is NULL.  The answers are laid out by position within the row and
    exploded, so the runs and totals reuse the pairs' partitioning.
    """
    current = F.expr(
        "transform(sequence(1, n_items), p -> array_max(transform(filter(events, e -> e.pos = p), "
        "e -> struct(e.recorded_at AS recorded_at, e.response_id AS response_id, "
        "e.response AS response))).response)")
    grid = pairs.select(CASE, "scale", "n_items", F.posexplode(current).alias("_p", RESPONSE))
    grid = grid.select(CASE, "scale", "n_items", (F.col("_p") + 1).cast("int").alias(POS),
                       F.col(RESPONSE).cast("int").alias(RESPONSE))
    return tablet_reports.scale_totals(grid)


def start_totals_stream(spark: SparkSession, events: DataFrame, catalog: Catalog, out: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep ``<out>/totals`` current: each micro-batch writes the totals of the
    (case, scale) pairs it touched to ``totals/batch_id=N`` (a replayed batch
    replaces its own folder)."""
    pairs = pair_state(tablet.known_events(events, catalog))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        _write_batch(totals_from_pairs(batch), f"{out}/totals", batch_id)

    writer = (pairs.writeStream.outputMode("update").foreachBatch(write_totals)
              .option("checkpointLocation", f"{out}/_checkpoints/totals"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_totals_stream(spark: SparkSession, feed_folder: str, catalog_folder: str, out: str,
                      glob: str = FEED_FILES, max_files_per_trigger: int | None = None) -> None:
    """Process everything now in the feed folder into the totals log and stop (resumable)."""
    cat = read_catalog(spark, catalog_folder)
    schema = TABLE_SCHEMAS["item_responses"]
    events = feed_stream(spark, feed_folder, schema, glob, max_files_per_trigger)
    start_totals_stream(spark, events, cat, out).awaitTermination()


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest totals per (case, scale) of the totals log."""
    return read_folded(spark, f"{out}/totals", latest_totals_rows)


def compact_totals(spark: SparkSession, out: str) -> int | None:
    """Compact the totals log under ``out`` (see ``compact_log``)."""
    return compact_log(spark, f"{out}/totals", latest_totals_rows)


def agreement_from_totals(totals: DataFrame, examinees: DataFrame) -> DataFrame:
    """Per scale and band: cases, complete cases, and r and mean difference of
    raw and rescored totals over the complete cases."""
    ages = examinees.select(CASE, AGE)
    banded = totals.join(ages, CASE, "left").withColumn(STRATUM, age_stratum(AGE, DEFAULT_CONFIG.bands))
    return scoring.agreement(banded, by=("scale", STRATUM), counts=True, complete_only=True).select(
        "scale", STRATUM, "n_cases", "n_complete", "r", "mean_diff")


def streaming_score_agreement(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep per-scale, per-band agreement of raw and rescored tablet totals
    current as answers arrive; returns the agreement once the feed is in."""
    out = out or new_output_folder(spark, "tablet_agreement")
    run_totals_stream(spark, folder, folder, out)
    return agreement_from_totals(latest_totals(spark, out), table(spark, folder, "examinees"))
