"""Cleans a table of documents for training a language model, and encodes what is left.

``STAGES`` are applied in order.  Each takes the documents that the stage before it kept, as a
table written by Spark, and returns those that it keeps with all their columns; the last one
returns token ids.  Labels and benchmark items are read from the folder of tables.

Rows that repeat a document are kept or dropped together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.llm.benchmark_overlap import benchmark_matches, is_contaminated
from hotcube.llm.byte_pairs import encode_and_decode, read_vocabulary, vocabulary_path
from hotcube.llm.folds import in_fold
from hotcube.llm.language import learn_languages, predict_language
from hotcube.llm.near_duplicates import near_duplicate_groups
from hotcube.llm.toxicity import learn_from_labels, toxicity_score
from hotcube.sources.tables import read_table
from hotcube.sources.workspace import fresh_path


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those that fit none of the corpus's languages."""
    models = learn_languages(documents.filter(~in_fold(F.col("doc_id"), 4, 2)))
    judged = documents.select(F.struct("*").alias("row"), predict_language(spark, F.col("text"), models).alias("p"))
    return judged.filter("NOT p.rejected").select("row.*")


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = learn_from_labels(documents, read_table(spark, folder, "labels"))
    judged = documents.select(F.struct("*").alias("row"), toxicity_score(spark, F.col("text"), model).alias("score"))
    return judged.filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(documents)
    others = groups.filter("doc_id != component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)


def drop_benchmark_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages make up 5% or more."""
    found = benchmark_matches(documents, read_table(spark, folder, "benchmark"))
    return found.filter(~is_contaminated()).select(documents.columns)


def encode_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document.

    The ids are decoded again: should they ever not give back their text, the job fails.
    """
    tokens = read_vocabulary(vocabulary_path())
    encoded = documents.select("doc_id", "text", encode_and_decode(spark, F.col("text"), tokens).alias("e"))
    decoded = encoded.select("doc_id", "text", "e.*")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    wrong = F.raise_error(F.concat(F.lit("the token ids of this document do not give back its text: "), F.col("doc_id").cast("string")))
    checked = decoded.select("doc_id", F.when(same, F.col("ids")).otherwise(wrong.cast("array<int>")).alias("ids"))
    return checked.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each result is written and read again."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
