"""Corpus jobs: each reads whole tables from a folder, runs one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.llm import byte_pairs
from crmforge.llm.decontaminate import find_benchmark_items
from crmforge.llm.embeddings import near_vectors
from crmforge.llm.filter_audit import audit_filters, posting_lists
from crmforge.llm.language import identify, train_languages
from crmforge.llm.licences import find_licences
from crmforge.llm.likelihood import score_texts
from crmforge.llm.pieces import decode, encode
from crmforge.llm.ranking import best_documents
from crmforge.llm.repeats import remove_repeats
from crmforge.llm.simhash import near_duplicates
from crmforge.llm.urls import judge_urls

#: Hosts with path beginnings whose pages are known to be wanted or not.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_vocabulary_path() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, its similarity and its place."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and whether decoding them returns its text."""
    path = piece_vocabulary_path()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode(encode(docs, path), path)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          (F.col("decoded") == F.translate("text", "\u2581", " ")).alias("restored"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once strings of 100 bytes that occurred earlier are cut out."""
    result = remove_repeats(_table(spark, folder, "documents"))
    return result.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, by fingerprints of 3-word shingles."""
    return near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document under a model learnt from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs.select("doc_id", "text", (~held_out).alias("is_training")), piece_vocabulary_path())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by the listed rules and by what they teach about each host."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name or quote."""
    return find_licences(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies each embedding has, and the first vector of its group."""
    return near_vectors(_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE token ids, and the digest of the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_pairs.decode(byte_pairs.encode(docs, path).drop("text"), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and order of five text filters, what each step removes and which good documents it costs."""
    return audit_filters(posting_lists(_table(spark, folder, "documents")), _table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
