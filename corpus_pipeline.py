"""From raw documents to piece ids: the corpus cleaning pipeline.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)`` and
returns the documents it keeps, with the columns of ``documents``; the last one
returns their piece ids. Rows may repeat ids and texts, and tables may be empty. Every stage is written and read again before the next,
so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmforge.llm.decontaminate import find_benchmark_items
from crmforge.llm.jobs import piece_vocabulary_path
from crmforge.llm.language import UNDETERMINED, identify, train_languages
from crmforge.llm.pieces import encode
from crmforge.llm.repeats import remove_repeats
from crmforge.llm.simhash import near_duplicates
from crmforge.session import written

#: Texts of which fewer n-grams than this share belong to the best language are not prose in any of them.
MIN_LANGUAGE_SCORE = 0.3


def _with_row_ids(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with an id for each row in a further column, and that column's name.

    The document ids serve if they are unique; otherwise the rows are numbered, and
    stored so that their numbers stay.
    """
    name = max(docs.columns, key=len) + "_row"
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(name, F.col("doc_id")), name
    return written(spark, docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in one of the languages that the corpus labels name.

    Null and blank texts go; without any labelled row no language is known and all go.
    """
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    scored = identify(rows, train_languages(docs))
    return scored.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def one_of_each_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of near copies, whatever the ids; null and blank texts are copies of one another."""
    rows, row = _with_row_ids(spark, docs)
    dropped = near_duplicates(rows, id_column=row).where("doc_id <> component_id").select(F.col("doc_id").alias(row))
    return rows.join(dropped, row, "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out long strings that occurred earlier; documents of which nothing is left go, null texts stay as empty ones."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct("doc_id", *rest).alias("document"))
    cut = remove_repeats(rows, whole_characters=True).withColumn("text", F.col("kept").cast("string")).where(
        (F.size("spans") == 0) | (F.trim("text") != ""))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows whose text contains an item of the benchmark; other rows under the same id stay."""
    rows, row = _with_row_ids(spark, docs)
    found = find_benchmark_items(rows.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts for training; a null text has null pieces, an empty one none."""
    return encode(docs.select("doc_id", "text"), piece_vocabulary_path()).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_copy),
    ("repeated_strings", without_repeats),
    ("benchmark", without_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), f"stage-{name}")
    return docs
