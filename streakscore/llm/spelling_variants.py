"""Words of a collection that differ by one letter, and the common spelling that a rare one stands for.

All words lie in a trie whose nodes are rows: a node is the hash of the letters before it and the number of letters
still to come, so only words of fitting length meet.  A word follows its own path free of charge, leaves it with
one edit, and from there moves on only where the trie spells the rest of the word, a level at each join.  An edit in
the second half is looked for in the trie of the words, one in the first half in that of the words read backwards.
So states arise only at nodes with many letters before them, which few words share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.tables import saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
HELD_WORDS = 500_000


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """Words (word, n) of all texts: runs of Latin letters with A-Z as a-z, by number of occurrences.

    Only words of `shortest` letters and `fewest` occurrences or more are returned.  A null text has no words.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(w for w in LETTERS.findall(text.as_py().encode().lower().decode()) if len(w) >= shortest)
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _node(before: str) -> str:
    return f"xxhash64(backwards, {before})"


def _ahead(at: str, left: str) -> str:
    """The letters of one level: as many from `at` on as the lowest bit of `left`, the number still to come."""
    return f"substring(letters, {at} + 1, ({left}) & -({left}))"


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n), in both orders, of words that differ by one inserted, deleted or replaced letter.

    words has word (different, not null) and n.
    """
    spelt = words.selectExpr("word", "n", "explode(array(false, true)) as backwards").selectExpr(
        "*", "if(backwards, reverse(word), word) as letters", "length(word) as size"
    )
    # A level takes so many letters at once that words of any length end after a few levels.
    steps = spelt.selectExpr("*", "explode(sequence(size div 2, size - 1)) as at").selectExpr(
        "*", "size - at as left", f"{_node('left(letters, at)')} as node"
    )
    # A node is the hash of its path, so an edge need not name the node that it leads to.
    levels = steps.selectExpr("node", "left", f"{_ahead('at', 'left')} as rest")
    # The step that replaces a letter takes the letters of the next level along, so that few states leave their path.
    edits = steps.selectExpr("node", "left", "substring(letters, at + 1, 1) as letter", f"{_ahead('at + 1', 'left - 1')} as rest")
    levels, edits = (x.repartition("node", "left", "rest").distinct() for x in (levels, edits))
    levels = saved(levels)
    # A word read backwards may part from its path only after more than half of its letters; the others part forwards.
    own = steps.where("not backwards or at >= size - size div 2").selectExpr(
        "word", "n", "backwards", "letters", "node", "left", "left - 1 as after", "substring(letters, at + 1, 1) as own",
        f"{_ahead('at + 1', 'left - 1')} as rest",
    )

    def edited(letter: str) -> list[str]:
        """States whose letters have `letter` in place of their own one."""
        spelling = f"concat(left(letters, length(letters) - after - 1), {letter}, right(letters, after)) as letters"
        return ["word", "n", "backwards", spelling, "after - (after & -after) as left"]

    # A replaced letter is looked for from the smaller word only, an inserted one from the longer word only.
    replaced = own.join(edits, ["node", "left", "rest"]).where("letter > own").selectExpr(*edited("letter"))
    shorter = own.where("after > 0").drop("left").join(levels.withColumnRenamed("left", "after"), ["node", "after", "rest"], "left_semi")
    last = own.where("after = 0")
    frontier, ended = saved(replaced.union(shorter.selectExpr(*edited("''"))).union(last.selectExpr(*edited("''")))), []
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    for _ in range(((longest + 1) // 2).bit_length()):
        ended.append(frontier.where("left = 0"))
        ahead = frontier.where("left > 0").selectExpr(
            "*", f"{_node('left(letters, length(letters) - left)')} as node", f"{_ahead('length(letters) - left', 'left')} as rest"
        )
        moved = ahead.join(levels, ["node", "left", "rest"], "left_semi")
        frontier = saved(moved.selectExpr("word", "n", "backwards", "letters", "left - (left & -left) as left"))
    found = frontier.where("left = 0")
    for part in ended:
        found = found.union(part)
    # Hashes only choose the candidates; the whole spelling decides.
    spellings = found.selectExpr("word", "n", "if(backwards, reverse(letters), letters) as other")
    pairs = spellings.join(words.selectExpr("word as other", "n as other_n"), "other").select("word", "n", "other", "other_n").distinct()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """Per word of the texts: word, form, root, n, n_near and form_n.

    n counts occurrences and n_near the words one letter away.  form is the most frequent of those (of equally
    frequent ones the first in code-point order) if it occurs at least `ratio` (2 or more) times as often, and form_n its n.
    root is where following forms ends: the word itself if it has none.  See count_words for what counts as a word.
    docs needs a text column; an empty table gives no words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms lead to ever more frequent words")
    words = saved(count_words(docs, shortest, fewest))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = saved(
        words.join(near, "word", "left").selectExpr(
            "word", "n", "coalesce(n_near, 0L) as n_near", f"if(-best.less >= {ratio} * n, best.form, null) as form", "-best.less as best_n"
        )
    )
    roots = judged.where("form is not null").selectExpr("word", "form as root")
    most = words.agg(F.max("n")).first()[0] or 1
    # Each form is more than twice as frequent, and each pass doubles the forms followed.
    for _ in range(most.bit_length().bit_length()):
        further = roots.selectExpr("word as root", "root as beyond")
        roots = saved(roots.join(further, "root", "left").selectExpr("word", "coalesce(beyond, root) as root"))
    return judged.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) as root", "n", "n_near", "if(form is null, null, best_n) as form_n"
    )
