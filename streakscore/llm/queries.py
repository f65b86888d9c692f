"""The text operators applied to the tables of a data folder, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakscore.llm.bin_fingerprints import compare_with_edits
from streakscore.llm.language_model import identify, learn
from streakscore.llm.mixing import mix_documents
from streakscore.llm.page_wrappers import extract_main_text
from streakscore.llm.piece_tokens import decode_pieces, encode_pieces
from streakscore.llm.pivot_clusters import cluster_vectors
from streakscore.llm.pseudonyms import pseudonymise
from streakscore.llm.repeated_passages import remove_repeated_passages
from streakscore.llm.tables import saved, shared_folder, table
from streakscore.llm.template_leaks import find_leaks
from streakscore.llm.token_files import group_starts, read_token_files, write_token_files
from streakscore.llm.url_trust import judge_urls


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many an earlier document holds, and a digest of what is left."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy with a changed end."""
    return compare_with_edits(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to token files, and its place, length and checksum as read back from them."""
    return tokens_of(spark, table(spark, folder, "documents"))


def tokens_of(spark: SparkSession, docs: DataFrame, path: str | None = None) -> DataFrame:
    """Documents written to token files in path, a new folder, and their places as read back from there."""
    path = path or shared_folder(spark)
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    # As a table of its own, its few rows show Spark how small it is, so the ids are not shuffled for the join.
    starts = saved(group_starts(spark, path))
    return documents.join(starts, "first_doc").select(
        "doc_id", (F.col("group_start") + F.col("start_in_group")).alias("start"), "n_tokens", "ids_crc32"
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, chosen by their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from trees learnt on the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def private_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal numbers, dates, names in addresses and keys replaced by pseudonyms.

    The secret key is read from PSEUDONYM_KEY, without which the job stops.
    """
    return pseudonymise(table(spark, folder, "documents"), os.environ["PSEUDONYM_KEY"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other values."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to more even shares of source, language and topic."""
    return mix_documents(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of the SentencePiece model, and digests of the ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = decode_pieces(encode_pieces(table(spark, folder, "documents"), path), path)
    decimal = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with the spread of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(table(spark, folder, "embeddings"))
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    spread = spread.crossJoin(spread.agg(F.sum("cluster_inertia").alias("inertia")))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    # One row a cluster.
    about = F.broadcast(spread.join(centroids.select("cluster", digest), "cluster"))
    return assigned.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
