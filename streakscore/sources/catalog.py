"""The item catalogue: which items each scale has, in order of difficulty."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScaleItems:
    """The items of one scale in position order (position 1 first)."""

    scale: str
    items: tuple[str, ...]

    @property
    def n(self) -> int:
        return len(self.items)

    def pos_of(self, item: str) -> int:
        return self.items.index(item) + 1


@dataclass(frozen=True)
class Catalog:
    """All scales of a catalogue."""

    scales: dict[str, ScaleItems]

    def scale(self, name: str) -> ScaleItems:
        try:
            return self.scales[name]
        except KeyError:
            raise KeyError(f"scale {name!r} is not in the item catalogue") from None

    def rows(self) -> list[tuple[str, str, int, int]]:
        return [(s.scale, item, i + 1, s.n)
                for s in self.scales.values() for i, item in enumerate(s.items)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The catalogue as a small local table: scale, item, pos, n_items.

        Spark does not know its size and would shuffle or broadcast the other
        table of a join, so it is marked for broadcasting.
        """
        return F.broadcast(spark.createDataFrame(
            self.rows(), "scale string, item string, pos int, n_items int"))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_catalog(catalog: DataFrame) -> Catalog:
    """Read a catalogue (scale, item, pos, ...) and check its shape.

    Each scale's positions must run 1..n without gaps or repeats, and items
    must be unique.
    """
    rows = (catalog.select(F.upper(F.trim("scale")).alias("scale"),
                           F.upper(F.trim("item")).alias("item"),
                           F.col("pos").cast("int").alias("pos"))
            .dropDuplicates(["scale", "item", "pos"]).collect())
    by_scale: dict[str, list[tuple[int, str]]] = {}
    seen: set[str] = set()
    for r in rows:
        if r.item in seen:
            raise ValueError(f"item {r.item} appears twice in the catalogue")
        seen.add(r.item)
        by_scale.setdefault(r.scale, []).append((r.pos, r.item))
    scales = {}
    for scale, entries in sorted(by_scale.items()):
        entries.sort()
        if [p for p, _ in entries] != list(range(1, len(entries) + 1)):
            raise ValueError(f"positions of scale {scale} are not 1..n")
        scales[scale] = ScaleItems(scale, tuple(item for _, item in entries))
    return Catalog(scales)
