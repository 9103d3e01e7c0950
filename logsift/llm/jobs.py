"""Jobs that apply the operators to a folder of tables.

Each job is a function of a session and the folder that holds
``documents.parquet`` or ``conversations.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.config import new_run_dir
from logsift.llm import (
    bpe, chat, clusters, collocations, credentials, minhash, mixing, passages, quality, simhash, suffixes, tokenfiles,
)
from logsift.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of all conversations that are no snapshot of a longer one."""
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the verdict."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of them look live."""
    found = credentials.rated_spans(read_table(spark, tables_dir, "documents"))
    of_kind = lambda rank: F.filter("secrets", lambda s: s["rank"] == rank)
    base = F.filter("secrets", lambda s: s["rank"] < len(credentials.BASE_KINDS))
    return found.select(
        "doc_id",
        *[F.size(of_kind(rank)).cast("bigint").alias(f"n_{kind}") for rank, kind in enumerate(credentials.BASE_KINDS)],
        F.sha2(credentials.span_list(base), 256).alias("base_sha256"),
        credentials.span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur again."""
    cut = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def uncopied_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    cut = suffixes.remove_copied_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes from each document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), tokenizer_path(), with_text=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and the smallest id among its near-duplicates."""
    documents = read_table(spark, tables_dir, "documents")
    edited = minhash.edited_fingerprints(documents)
    groups = minhash.near_duplicates(documents).groupBy(F.col("id").alias("doc_id")).agg(F.min("group_id").alias("group_id"))
    return edited.join(groups, "doc_id", "left")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to binary files, and report what is read back from them."""
    folder = new_run_dir(spark, "tokens") + "/files"
    tokenfiles.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path(), folder)
    found = tokenfiles.read_tokens(spark, folder).select(
        "doc_id", "part", "number", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return tokenfiles.with_starts(found, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, with the distances summed over each cluster and over all."""
    assigned, centroids = clusters.cluster(read_table(spark, tables_dir, "embeddings"), dims=64, k=40, rounds=5, salt="2:")
    digests = [(i, clusters.centroid_digest(centroid)) for i, centroid in enumerate(centroids)]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(sums.agg(F.sum("cluster_inertia").alias("inertia")))
    sums = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def phrase_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
