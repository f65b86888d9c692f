"""Raking against a direct computation, and the shares of the sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streakscore.llm.mixing import mix_documents, rake


def test_rake_meets_every_marginal(spark):
    rows = [(s, lang, t, 10 + 7 * i % 90) for i, (s, lang, t) in enumerate((s, lang, t) for s in "abc" for lang in "xy" for t in "pq")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"p": 0.5, "q": 0.5}}
    found = {(r.source, r.lang, r.topic): r.weight for r in rake(cells, targets, 0, 12).collect()}
    direct = {r[:3]: float(r[3]) for r in rows}
    for _ in range(12):
        for i, name in enumerate(("source", "lang", "topic")):
            sums = {v: sum(w for k, w in direct.items() if k[i] == v) for v in targets[name]}
            direct = {k: w * targets[name][k[i]] / sums[k[i]] for k, w in direct.items()}
    assert found == pytest.approx(direct)
    for i, name in enumerate(("source", "lang", "topic")):
        for value, share in targets[name].items():
            assert sum(w for k, w in found.items() if k[i] == value) == pytest.approx(share, abs=1e-3)


def test_sample_shares(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"),
        F.lit(None).cast("string").alias("lang"), F.lit(7).alias("weight"), F.lit(8).alias("cell"),
    )
    kept = mix_documents(docs, {"source": {"small": 0.5, "large": 0.5}})
    assert kept.columns == docs.columns
    counts = {r.source: r["count"] for r in kept.groupBy("source").count().collect()}
    assert counts["small"] == 600
    assert abs(counts["large"] - 600) < 100


def test_tiny_cell_does_not_shrink_the_sample(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'a b c d' as text", "concat('s', least(id % 10, 3)) as source", "'en' as lang")
    stray = spark.createDataFrame([(9999, "one", "rare", "xx")], docs.schema)
    before, after = mix_documents(docs), mix_documents(docs.union(stray)).collect()
    assert abs(len(after) - before.count()) < 200
    assert len(after) > 1000
    assert 9999 in {r.doc_id for r in after}


def test_sample_of_a_given_size(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'a b c d' as text", "if(id % 10 = 0, 'small', 'large') as source", "'en' as lang")
    assert abs(mix_documents(docs, tokens=4000).count() - 1000) < 100


def test_odd_rows(odd_docs):
    kept = mix_documents(odd_docs, evenness=0)
    assert kept.count() == odd_docs.count()
    assert mix_documents(odd_docs.limit(0)).count() == 0
