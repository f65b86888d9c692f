"""Training corpus from raw documents: STAGES in order, each written as Parquet and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakscore.llm.language_model import identify, learn
from streakscore.llm.mixing import mix_documents
from streakscore.llm.queries import held_out, tokens_of
from streakscore.llm.similar_documents import similar_documents
from streakscore.llm.tables import saved, table
from streakscore.llm.template_leaks import find_leaks

MOST_BITS = 6.5
# Spark setting that names the new folder for the token files.
TOKEN_FOLDER = "spark.corpus.tokenFolder"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the learnt languages.

    Rejected are texts without a letter and those that even the best language needs over MOST_BITS a byte for,
    where a byte without any model takes 7.
    """
    found = identify(docs, learn(docs.where(~held_out())))
    rejected = found.where(f"lang_pred = 'und' or bits > {MOST_BITS}").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of similar ones."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with more even shares of source, language and topic."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the corpus, and each document's place in them.

    The files go to the folder that the setting TOKEN_FOLDER names, which must not exist yet, or where it is unset to a
    new one under spark.checkpoint.dir.
    """
    return tokens_of(spark, docs, spark.conf.get(TOKEN_FOLDER, None))


STAGES = [
    ("known languages", keep_known_languages),
    ("one of similar", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents; the last stage's result.

    Documents without a letter, null and empty texts among them, go in the first stage; of repeated texts one stays.  An
    empty table gives an empty result.
    """
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
