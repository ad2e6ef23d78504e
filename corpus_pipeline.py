"""Turn raw documents into packed training sequences.

Each stage takes what the one before kept, as a table with the columns of `documents`, and
returns what it keeps.  `run` writes the result of every stage as Parquet in the shared work
folder and reads it back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.languages import UNDETERMINED, predict_languages, train_languages
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.packing import default_tokenizer, pack_documents
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.tables import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter; name the language of those that have none given.

    Columns of the documents that are named like a prediction stay as they are.
    """
    aside = {name: f"_own_{name}" for name in ("lang_pred", "score") if name in docs.columns}
    predicted = predict_languages(docs.withColumnsRenamed(aside), train_languages(docs))
    return predicted.where(F.col("lang_pred") != UNDETERMINED).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score").withColumnsRenamed(
        {kept: name for name, kept in aside.items()}).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and count the characters left."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table, copied or edited."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole `documents` table of `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
