"""Exact copies among documents that keep arriving, found through state that never expires.

Documents are read as a stream of files. For every digest of a text, state on disk
keeps how often it came, the largest doc_id, and where that document's text lies (file and
row). A later run over the same store reads only new files. Where a digest comes again,
the full texts behind it are compared; should different texts share a digest, they are told
apart by their text.

Texts are equal when they are the same after lower-casing A-Z. The row with the largest
doc_id stays, of repeated rows one. Null texts count as empty; a null doc_id is the smallest.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.text import bit_table, stored
from loanbook.session import path_exists
from loanbook.sources.feeds import stream_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # otherwise every partition of the state takes 4 MB from the start
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}
#: The document of a text that stays, and how many have that text.
GROUP = "digest string, keeper struct<doc_id: long, file: string, row: long>, n long"


def normalised(text: str) -> Column:
    """The text with A-Z lower-cased and nothing else changed."""
    value = F.coalesce(F.col(text), F.lit(""))
    # the general function is much faster, and equal where all characters are ASCII
    return F.when(F.octet_length(value) == F.length(value), F.lower(value)).otherwise(F.translate(value, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each document's digest and normalised text, and its number with the place of its text."""
    place = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    found = documents.select(place.alias("source"), normalised("text").alias("text"))
    return found.select("source", "text", digest(F.col("text")).alias("digest"))


def remember(
    spark: SparkSession, path: str, store: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> None:
    """Take the new files at `path` into the state under `store`, and write the groups they change there.

    A batch that is repeated after a stop overwrites its own groups.
    """
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    reader = spark.readStream.schema(spark.read.parquet(path).select("doc_id", "text").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = located(reader.parquet(stream_path(path)), digest).select("digest", "source")
    state = arriving.groupBy("digest").agg(F.max("source").alias("keeper"), F.count("*").alias("n"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.where("n > 1").write.mode("overwrite").parquet(f"{store}/groups/batch={batch}")

    query = state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{store}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def groups(spark: SparkSession, store: str) -> DataFrame:
    """The latest state of every digest that came more than once."""
    folder = f"{store}/groups"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], GROUP)
    changes = spark.read.schema(f"{GROUP}, batch long").parquet(folder)
    latest = changes.groupBy("digest").agg(F.max_by(F.struct("keeper", "n"), "batch").alias("last"))
    return latest.select("digest", "last.*")


def exact_copies(
    spark: SparkSession, path: str, store: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> DataFrame:
    """One row per document at `path`: doc_id, keep_id, group_size, kept and digest."""
    remember(spark, path, store, digest, files_per_batch)
    repeated = stored(spark, groups(spark, store), "repeated-digests")
    table = spark.sparkContext.broadcast(bit_table(repeated.select(F.xxhash64("digest").alias("hash"))))  # fixed size

    @F.pandas_udf("boolean")
    def came_again(hashes: pd.Series) -> pd.Series:
        return pd.Series(table.value.has(hashes.to_numpy().view("uint64")))

    rows = located(spark.read.parquet(path), digest)
    rows = rows.select("source", "digest", F.when(came_again(F.xxhash64("digest")), F.col("text")).alias("text"))
    rows = stored(spark, rows, "document-digests")

    ends = rows.where("text IS NOT NULL").groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    unequal = stored(spark, ends.where("low < high").select("digest"), "shared-digests")
    if unequal.isEmpty():
        return marked(rows.join(repeated, "digest", "left"))
    mixed = rows.join(unequal, "digest")
    by_text = mixed.groupBy("digest", "text").agg(F.max("source").alias("keeper"), F.count("*").alias("n"))
    plain = rows.join(unequal, "digest", "left_anti").join(repeated, "digest", "left")
    return marked(plain).union(marked(mixed.join(by_text, ["digest", "text"])))


def marked(rows: DataFrame) -> DataFrame:
    """Documents with their group; one without a group is alone in it."""
    keeper = F.coalesce("keeper", "source")
    size = F.coalesce("n", F.lit(1)).alias("group_size")
    return rows.select("source.doc_id", keeper["doc_id"].alias("keep_id"), size, (keeper == F.col("source")).alias("kept"), "digest")
