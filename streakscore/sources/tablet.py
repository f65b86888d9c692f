"""The tablet answer feed: one row per answer event, in arrival order.

Events can arrive twice (a re-send repeats the ``response_id`` with a later
``received_at``), late (days after they were recorded) and corrected (a later
event for the same case, scale and item with a new ``response_id``).  The
current answer of a (case, scale, item) is the event with the latest
``recorded_at``, ties broken by the larger ``response_id``.

Plan shape.  Codes are cleaned row-wise and checked against the item catalogue
with a join that Spark makes a broadcast while the catalogue is small.
The events are then hash-partitioned by ``case_id`` once; every later
aggregation and window is keyed by ``case_id`` plus other columns, which that
partitioning already satisfies, so the whole per-case pipeline (collapsing
re-sends, picking current answers, runs and totals) costs a single shuffle.
A case holds a few hundred events at most, so no partition can skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakscore.config import CASE, ITEM, POS, RESPONSE
from streakscore.functions.sqltext import string_array_map
from streakscore.sources.catalog import Catalog

KEY = (CASE, "scale", ITEM)
# A task sorts its events and keeps its sheets, so their number sets its memory.
ROWS_A_TASK = 500_000


def clean_codes(events: DataFrame) -> DataFrame:
    """Scale and item codes trimmed and upper-cased."""
    return events.withColumns({
        "scale": F.upper(F.trim("scale")),
        ITEM: F.upper(F.trim(ITEM)),
    })


def _catalog_frame(catalog: Catalog, spark) -> DataFrame:
    return catalog.to_frame(spark).select("scale", ITEM, POS, "n_items")


def known_events(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Cleaned events whose (scale, item) is catalogued, with ``pos`` and ``n_items``."""
    cat = _catalog_frame(catalog, events.sparkSession)
    return clean_codes(events).join(cat, ["scale", ITEM], "inner")


def unknown_events(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Cleaned events whose (scale, item) is not catalogued, with a reason."""
    cat = _catalog_frame(catalog, events.sparkSession)
    return (clean_codes(events).join(cat, ["scale", ITEM], "left_anti")
            .withColumn("reason", F.lit("scale or item not in the item catalogue")))


def case_partitions(*tables: DataFrame) -> int:
    """Partitions by case for which a task gets about ``ROWS_A_TASK`` rows of all ``tables``; never fewer than the session's setting."""
    rows = sum(t.count() for t in tables)
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_A_TASK))


def by_case(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition by case id, the one shuffle the per-case pipeline needs."""
    return df.repartition(partitions, CASE) if partitions else df.repartition(CASE)


def _event(neg_received: Column) -> Column:
    # Field order is the ordering of events: latest recorded_at wins, ties by
    # the larger response_id; among copies of one event the earliest arrival
    # has the largest negated arrival time, so the max is that copy.
    return F.struct(
        F.col("recorded_at").alias("recorded_at"), F.col("response_id").alias("response_id"),
        neg_received.alias("neg_received"), F.col(RESPONSE).alias(RESPONSE),
        F.col("received_at").alias("received_at"), F.col("site_code").alias("site_code"),
        F.col("device_id").alias("device_id"))


def answer_state(known: DataFrame) -> DataFrame:
    """Per (case, scale, item): the winning event and the ids of all its events.

    Folding two states with ``merge_states`` gives the state of the union of their events, in any
    order and any grouping (the fold is associative and commutative).
    """
    best = F.max(_event(F.negative(F.unix_micros("received_at"))))
    return known.groupBy(*KEY).agg(
        F.max(POS).cast("int").alias(POS), F.max("n_items").cast("int").alias("n_items"),
        best.alias("best"), F.array_sort(F.collect_set("response_id")).alias("event_ids"))


def merge_states(*states: DataFrame) -> DataFrame:
    """Fold answer states: the later winning event, the union of event ids."""
    both = states[0]
    for other in states[1:]:
        both = both.unionByName(other)
    return both.groupBy(*KEY).agg(
        F.max(POS).alias(POS), F.max("n_items").alias("n_items"), F.max("best").alias("best"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("event_ids")))).alias("event_ids"))


CURRENT_COLUMNS = (CASE, "scale", ITEM, POS, RESPONSE, "response_id", "recorded_at",
                   "first_received_at", "n_events", "site_code", "device_id")
CURRENT_SCHEMA = ("case_id long, scale string, item string, pos int, response int, response_id long, recorded_at timestamp, "
                  "first_received_at timestamp, n_events long, site_code string, device_id string")


def _current(best: DataFrame, n_events: Column) -> DataFrame:
    return best.select(
        CASE, "scale", ITEM, POS, F.col("best.response").cast("int").alias(RESPONSE),
        F.col("best.response_id").alias("response_id"), F.col("best.recorded_at").alias("recorded_at"),
        F.col("best.received_at").alias("first_received_at"), n_events.cast("long").alias("n_events"),
        F.col("best.site_code").alias("site_code"), F.col("best.device_id").alias("device_id"), "n_items")


def current_from_state(state: DataFrame, with_n_items: bool = False) -> DataFrame:
    """The current-answer table of a state: one row per (case, scale, item).

    ``first_received_at`` is the earliest arrival of the current event and
    ``n_events`` the number of distinct events seen for the key.
    """
    out = _current(state, F.size("event_ids"))
    return out if with_n_items else out.drop("n_items")


def distinct_events(known: DataFrame, *keep: str) -> DataFrame:
    """One row per event of each (case, scale, item): re-sends collapsed to the copy that arrived first.

    Columns in ``keep`` are constant per case."""
    return known.groupBy(*keep, *KEY, "response_id").agg(
        F.max(POS).cast("int").alias(POS), F.max("n_items").cast("int").alias("n_items"),
        F.max(_event(F.negative(F.unix_micros("received_at")))).alias("event"))


def merge_events(events: DataFrame, *keep: str) -> DataFrame:
    """Rows of several ``distinct_events`` tables as one; columns in ``keep`` are constant per case."""
    return events.groupBy(*keep, *KEY, "response_id").agg(
        F.max(POS).alias(POS), F.max("n_items").alias("n_items"), F.max("event").alias("event"))


def current_from_events(events: DataFrame) -> DataFrame:
    """Current answers (with ``n_items``) from ``distinct_events``: the winning event and a count, never a list of events."""
    best = events.groupBy(*KEY).agg(
        F.max(POS).alias(POS), F.max("n_items").alias("n_items"), F.max("event").alias("best"),
        F.count(F.lit(1)).alias("n_events"))
    return _current(best, F.col("n_events"))


def current_answers(known: DataFrame) -> DataFrame:
    """Current answers (with ``n_items``) of a set of catalogued events."""
    return current_from_events(distinct_events(known))


def current_responses(known: DataFrame) -> DataFrame:
    """Current response per (case, scale, item), with ``pos`` and ``n_items``.

    The lean form of ``current_answers`` for reports that need only the
    answer.  The winner follows the same ordering (latest ``recorded_at``, then
    the larger ``response_id``, then the earliest arrival), but only those
    fields and the response enter the aggregation, so the site, device and
    event ids are pruned before the shuffle.
    """
    best = F.max(F.struct(
        F.col("recorded_at").alias("recorded_at"), F.col("response_id").alias("response_id"),
        F.negative(F.unix_micros("received_at")).alias("neg_received"), F.col(RESPONSE).alias(RESPONSE)))
    return known.groupBy(*KEY).agg(
        F.max(POS).cast("int").alias(POS), F.max("n_items").cast("int").alias("n_items"), best.alias("best")
    ).select(CASE, "scale", ITEM, POS, F.col("best.response").cast("int").alias(RESPONSE), "n_items")


def item_names(catalog: Catalog) -> Column:
    """Literal map from scale to its item codes in position order."""
    return string_array_map({sc.scale: sc.items for sc in catalog.scales.values()})


def case_sequences(current: DataFrame, catalog: Catalog) -> DataFrame:
    """Every catalogued position of each (case, scale) that has a current answer.

    Positions whose answer never arrived get a NULL response.  Each (case,
    scale) gathers its answers into a map by position (at most the scale's
    item count) and explodes the scale's positions next to it, so the grid
    needs no join and keeps the partitioning by case.
    """
    per_scale = current.groupBy(CASE, "scale").agg(
        F.max("n_items").alias("n_items"),
        F.map_from_entries(F.collect_list(F.struct(POS, RESPONSE))).alias("_answers"))
    grid = per_scale.select(CASE, "scale", "n_items", "_answers",
                            F.explode(F.sequence(F.lit(1), F.col("n_items"))).alias(POS))
    names = item_names(catalog)[F.col("scale")]
    return grid.select(CASE, "scale", "n_items", F.col(POS).cast("int").alias(POS),
                       F.get(names, F.col(POS) - 1).alias(ITEM),
                       F.col("_answers")[F.col(POS)].cast("int").alias(RESPONSE))
