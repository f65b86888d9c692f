"""Sampling of documents so that tokens meet target shares of source, language and topic at once.

Documents fall into cells of equal source, language and topic.  Iterative proportional fitting scales the cells'
token weights to one marginal after the other until all hold.  A document is then kept with a probability in
proportion to its cell's weight per token, at most 1: a cell with fewer tokens than it should give is kept whole, and
the others are fitted again.  All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakscore.llm.tables import saved

TOPICS = {
    "legal": "(?i:licen[cs]ed? (?:under|agreement)|under the [A-Z0-9 .]*licen[cs]e|copyright|warranty)",
    "technical": "(?:AKIA|password=|token ?=|https?://|[{};]\\s*\n|</)",
    "contact": "(?:@[a-z0-9-]+\\.|\\+\\d|\\(\\d{3}\\) )",
}
MARGINALS = ("source", "lang", "topic")
ROUNDS_A_TABLE = 5
MISSING = 0.01


def topic(text: str = "text") -> F.Column:
    """The first topic of TOPICS whose signs a text shows, else `general`."""
    found = F.lit("general")
    for name, signs in reversed(TOPICS.items()):
        found = F.when(F.col(text).rlike(signs), name).otherwise(found)
    return found


def rake(
    cells: DataFrame, targets: dict[str, dict[str, float]] | None, evenness: float, rounds: int, wanted: float = 0.0
) -> DataFrame:
    """Cells (source, lang, topic, tokens) with `weight`, fitted to each marginal's target shares.

    A marginal without given targets gets its own shares to the power 1 - evenness: 0 leaves them, 1 makes all
    values equal.  Given targets are by value; a value without one gets none.  Weights add up to 1.  For a sample of
    `wanted` tokens no cell's weight exceeds the tokens it has, and the other cells make up for it.
    """
    def within(name: str) -> Window:
        return Window.partitionBy(name)

    for name in MARGINALS:
        if targets and name in targets:
            pairs = [x for value, share in targets[name].items() for x in (F.lit(value), F.lit(float(share)))]
            target = F.coalesce(F.create_map(*pairs)[F.col(name)], F.lit(0.0))
        else:
            target = F.pow(F.sum("tokens").over(within(name)).cast("double"), 1 - evenness)
        cells = cells.withColumn("target", target).withColumn("part", F.col("target") / F.count("*").over(within(name)))
        cells = cells.withColumn(f"target_{name}", F.col("target") / F.sum("part").over(Window.partitionBy())).drop("target", "part")
    most = F.col("tokens") / wanted if wanted else F.lit(float("inf"))
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for number in range(rounds):
        for name in MARGINALS:
            total = F.sum("weight").over(within(name))
            scaled = F.when(total > 0, F.col("weight") * F.col(f"target_{name}") / total).otherwise(0.0)
            fitted = fitted.withColumn("weight", F.least(scaled, most))
        if number % ROUNDS_A_TABLE == ROUNDS_A_TABLE - 1:
            fitted = saved(fitted)
    return fitted


def sample_size(fitted: DataFrame) -> float:
    """The most tokens a sample can have with at most MISSING of them wanted from cells that have no more.

    A cell runs out at a sample of tokens / weight.  A tiny cell runs out early but is wanted for little, so it
    does not hold back the others.
    """
    first = Window.orderBy("most")
    ends = fitted.where("weight > 0").withColumn("most", F.col("tokens") / F.col("weight")).select(
        "most", F.sum("weight").over(first).alias("share"), F.sum("tokens").over(first).alias("tokens")
    )
    reached = ends.where(F.col("share") - F.col("tokens") / F.col("most") <= MISSING)
    size = F.max_by(F.col("tokens") / F.greatest(F.col("share") - MISSING, F.lit(1e-12)), "most")
    return reached.agg(size).first()[0] or 0.0


def mix_documents(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    evenness: float = 0.3,
    rounds: int = 10,
    seed: int = 1,
    tokens: int | None = None,
) -> DataFrame:
    """The sampled documents, with the columns of docs and no others.

    docs has doc_id, text, source and lang; a null source or language is a value of its own, written ''.  Tokens
    are counted as runs between spaces.  `tokens` is the expected size of the sample; without it, the sample is as
    large as it can be with MISSING of its tokens short in their own cells.  A cell with less than it should give is kept
    whole and the others make up for it.  The draw hashes doc_id, so a repeated run keeps the same documents.
    A document without text counts as one token.
    """
    size = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))), F.lit(0)) + 1
    cell = F.struct(
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"), topic().alias("topic")
    )
    marked = docs.select(F.struct(*docs.columns).alias("row"), cell.alias("cell"), size.cast("long").alias("size"))
    cells = saved(marked.groupBy("cell").agg(F.sum("size").alias("tokens"))).select("cell.*", "tokens")
    wanted = tokens or sample_size(saved(rake(cells, targets, evenness, rounds)))
    chance = F.col("weight") * wanted / F.col("tokens")
    chances = saved(rake(cells, targets, evenness, rounds, wanted).select(F.struct(*MARGINALS).alias("cell"), chance.alias("chance")))
    draw = F.pmod(F.xxhash64(F.col("row.doc_id"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return marked.join(chances, "cell").where(draw < F.col("chance")).select("row.*")
