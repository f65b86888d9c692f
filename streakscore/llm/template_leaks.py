"""Benchmark questions inside documents, also with other numbers, names and units, in SQL functions.

Texts become templates: every number, number with a unit, and name turns into a placeholder of its type.
Windows of template words from the benchmark meet those of the documents in a hash join; windows that are mostly
placeholders meet on their original words instead.  For the few documents that meet any, the original words are
compared: a re-used question puts the same new value wherever the question had the same old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakscore.llm.tables import saved

WINDOW, LITERALS = 6, 3
# Items of so few words are everyday phrases, and only count where they are a whole sentence or line.
PHRASE = 3
UNITS = "km|cm|mm|kg|mg|ml|kwh|mph|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|feet|dollars?|euros?|percent|%|€|\\$|m|g|l|s|h"
WORD = rf"\p{{N}}++(?:[.,]\p{{N}}++)*+(?: ?(?i:{UNITS})(?![\p{{L}}\p{{N}}]))?|[\p{{L}}\p{{M}}]++[.!?]?"


def _words(text: str) -> F.Column:
    pattern = WORD.replace("\\", "\\\\")
    return F.expr(f"coalesce(regexp_extract_all({text}, '{pattern}', 0), array())")


def _template(words: str) -> F.Column:
    """Words in lower case without sentence marks; `#` for a number, `#u` with a unit, `@` for a name.

    A name is a capitalised word after a word that does not end a sentence, in a text not all in capitals.
    """
    return F.expr(
        f"transform({words}, (w, i) -> case when w = lower(w) then case when w >= 'a' then rtrim('.!?', w) "
        f"when w rlike '[^0-9.,]' then '#u' else '#' end when i > 0 and w <> upper(w) and "
        f"not right({words}[i - 1], 1) in ('.', '!', '?') then '@' else rtrim('.!?', lower(w)) end)"
    )


def _keys(length: str) -> str:
    """SQL for the hash of every window of `length` words, by template, or by own words where few are literal."""
    window = lambda words: f"slice({words}, i, {length})"
    literal = f"size(filter({window('template')}, w -> w >= 'a')) >= {LITERALS}"
    hashes = f"transform(sequence(1, size(own) - {length} + 1), i -> xxhash64(if({literal}, {window('template')}, {window('plain')})))"
    return f"if(size(own) >= {length}, {hashes}, array())"


def _plain(words: str) -> F.Column:
    return F.expr(f"transform({words}, w -> rtrim('.!?', lower(w)))")


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every window of every item; an item shorter than a window is one window of its own length.

    An item's first word may look like a name inside a document, so its first window has a key for that, too.
    `first` is the word that must then be the same.
    """
    words = benchmark.where("item_id is not null").select("item_id", _words("text").alias("own")).where("size(own) > 0").distinct()
    named = words.select("item_id", F.xxhash64("own").alias("wording"), "own", _plain("own").alias("plain"), _template("own").alias("template"), F.expr(f"least(size(own), {WINDOW})").alias("length"))
    inside = named.where("get(template, 0) >= 'a' and get(own, 0) <> lower(get(own, 0)) and get(own, 0) <> upper(get(own, 0))").withColumn(
        "template", F.expr("concat(array('@'), slice(template, 2, size(template)))")
    )
    keys = lambda items, last: items.select("*", F.posexplode(F.expr(f"slice({_keys('length')}, 1, {last})")).alias("number", "window"))
    return keys(named, "size(own)").union(keys(inside, "1")).select(
        "item_id",
        "wording",
        "length",
        (F.col("number") + 1).alias("item_at"),
        F.size("own").alias("item_words"),
        F.expr("slice(own, number + 1, length)").alias("item_own"),
        F.expr("if(number = 0 and get(template, 0) = '@', get(plain, 0), null)").alias("first"),
        "window",
    )


def _whole_phrases(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Sentences and lines of PHRASE words or fewer that are an item: doc_id, length, window and doc_own, the words."""
    cuts = ", ".join(f"split(text, '{cut}')" for cut in (r"(?<=[.!?])\\s+|\\n", r"\\n"))
    pieces = docs.select("doc_id", F.explode(F.expr(f"array_distinct(filter(concat({cuts}), p -> length(p) > 0))")).alias("text"))
    words = pieces.select("doc_id", _words("text").alias("own")).where(f"size(own) between 1 and {PHRASE}")
    keyed = words.select("doc_id", "own", _plain("own").alias("plain"), _template("own").alias("template"), F.size("own").alias("length"))
    windows = keyed.select("doc_id", "length", F.expr(f"{_keys('length')}[0]").alias("window"), F.col("own").alias("doc_own"))
    return windows.join(items.select("length", "window").distinct(), ["length", "window"], "left_semi").select("doc_id", "length", "window", "doc_own")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds a benchmark item, with its covered share and `exact`.

    docs has doc_id (unique, not null) and text, benchmark has item_id and text; other columns are ignored,
    and null texts match nothing.  Any shared run of WINDOW words is seen, an item with fewer words where it
    is there as a whole, and one of PHRASE words or fewer where it is a sentence or line of its own.  An item_id with several
    texts is found where any of them is.  A pair counts when such windows cover at least `least` of the item's words
    and its placeholders are filled consistently; exact says that all of them hold the item's own values.
    """
    items = saved(_benchmark_windows(benchmark))
    every_length = sorted(r.length for r in items.select("length").distinct().collect())
    lengths = [n for n in every_length if n > PHRASE]
    words = docs.select("doc_id", _words("text").alias("own"))
    named = words.select("doc_id", "own", _plain("own").alias("plain"), _template("own").alias("template"))
    by_length = F.expr(f"array({', '.join(f'named_struct("length", {n}, "keys", {_keys(str(n))})' for n in lengths or [WINDOW])})")
    windows = named.select("doc_id", F.explode(by_length).alias("w")).select("doc_id", "w.length", F.posexplode("w.keys").alias("number", "window"))
    met = saved(windows.join(items.select("length", "window").distinct(), ["length", "window"]).select("doc_id", "length", "number", "window"))
    per_document = met.groupBy("doc_id").agg(F.collect_list(F.struct("length", "number", "window")).alias("met"))
    own = docs.select("doc_id", "text").join(per_document, "doc_id").select("doc_id", "met", _words("text").alias("own"))
    cut = F.expr(
        "transform(met, m -> named_struct('length', m.length, 'window', m.window, 'own', slice(own, m.number + 1, m.length)))"
    )
    shared = own.select("doc_id", F.explode(cut).alias("m")).select("doc_id", "m.length", "m.window", F.col("m.own").alias("doc_own"))
    if every_length != lengths:
        shared = shared.union(_whole_phrases(docs, items))
    pairs = shared.join(items, ["length", "window"]).where("first is null or first = rtrim('.!?', lower(doc_own[0]))")
    slots = pairs.select(
        "doc_id", "item_id", "wording", "item_words", "item_at", "length", F.explode(F.arrays_zip("item_own", "doc_own")).alias("slot")
    ).select(
        "doc_id", "item_id", "wording", "item_words", "item_at", "length",
        F.expr("rtrim('.!?', lower(slot.item_own))").alias("old"), F.expr("rtrim('.!?', lower(slot.doc_own))").alias("new"),
    )
    values = slots.groupBy("doc_id", "item_id", "wording", "old").agg(F.min("new").alias("new"), F.max("new").alias("also"))
    filled = values.groupBy("doc_id", "item_id", "wording").agg(
        F.expr("avg(if(new <> also, 0, 1)) filter (where old <> new or old <> also)").alias("steady"),
        F.bool_and(F.expr("old = new and old = also")).alias("exact"),
    )
    covered = slots.groupBy("doc_id", "item_id", "wording", "item_words", "length").agg(F.collect_set("item_at").alias("starts")).select(
        "doc_id",
        "item_id",
        "wording",
        (
            F.size(F.array_distinct(F.flatten(F.expr("transform(starts, s -> sequence(s, s + length - 1))")))) / F.col("item_words")
        ).alias("covered"),
    )
    found = covered.where(F.col("covered") >= least).join(filled.where("coalesce(steady, 1) >= 0.75"), ["doc_id", "item_id", "wording"])
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("covered", "exact")).alias("best")).select("doc_id", "item_id", "best.*")
