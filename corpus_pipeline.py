"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, source_dir) and works on all that the one
before it kept. `run` writes every stage's result as Parquet to the shared work
folder and reads it again, so a stage that fails can be repeated from there.
All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import decontamination, packing, pii, similarity, toxicity
from loanbook.llm.jobs import read_table, tokenizer_file
from loanbook.session import new_work_dir


def drop_toxic(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below one half; null and empty texts stay."""
    model = toxicity.fit(spark, documents, read_table(spark, source_dir, "labels"))
    scored = documents.withColumn("_score", toxicity.score_texts(F.col("text"), model)["score"])
    return scored.where("_score < 0.5").drop("_score")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Of exactly repeated rows one stays; documents without words or number all stay.
    Different texts may share a doc_id, so a row is known by a hash of both.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    marked = documents.withColumn("_row", row)
    groups = similarity.near_duplicates(spark, marked.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(marked.select("_row", "doc_id"), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    kept = marked.join(first, "_row", "left_semi").select(documents.columns)
    return kept.union(documents.where("doc_id IS NULL")).dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.with_leaks(spark, documents, read_table(spark, source_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).drop("leaks")


def mask_personal_data(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and their length counted anew."""
    masked = pii.mask_personal_data(documents)
    return masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in sequences of 2048 tokens."""
    return packing.pack(spark, packing.token_pieces(documents, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed pieces of the folder's documents; `packing.sequences` joins them to whole sequences."""
    table = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, table, source_dir).write.parquet(folder)
        table = spark.read.parquet(folder)
    return table
