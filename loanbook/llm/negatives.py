"""Hard negatives for training embeddings: rows of other labels that score nearly as high as a positive.

A positive's score gives a window: its negatives score between a lower and an upper
share of it. The windows of an anchor overlap. Their upper limits cut the scores into
disjoint slots, and tasks keep only the best rows of each slot. A window's best rows
then are the best of its own slot and all lower ones, so each row is scored and kept
once for all windows.

Anchors come in blocks of fixed size, each compared with all rows. Components become
integers, so scores are exact.

Rows with a null id, label or vector, or with a null or non-finite component take no part. Vectors of
different length compare as if the shorter one ended in zeros. Repeated rows count each
time, repeated anchors once. A negative or zero score of a positive leaves no negatives but equal ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.text import stored
from loanbook.session import new_work_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Window of a negative's score, in percent of the positive's.
LOWER_PERCENT, UPPER_PERCENT = 30, 90
#: Anchors compared with all rows at a time.
BLOCK_ANCHORS = 4096
#: Scores that a task holds at a time.
HELD_SCORES = 2_000_000
#: Largest sum of products that floating-point numbers hold exactly.
EXACT = 2.0**53
BEST = "anchor int, slot int, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as rows of integers, each ended with zeros or cut to `width`."""
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    width = int(length.max(initial=0)) if width is None else width
    if (length == width).all():
        return flat.reshape(len(length), width)
    out = np.zeros((len(length), width))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
    inside = place < width
    out[np.repeat(np.arange(len(length)), length)[inside], place[inside]] = flat[inside]
    return out


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact integer scores, rows by anchors."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1]
    if largest < EXACT:
        return (rows @ anchors.T).astype(np.int64)
    return rows.astype(np.int64) @ anchors.astype(np.int64).T


def near_best(scores: np.ndarray, allowed: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `keep` best allowed scores of each column, and of all that tie with the last one."""
    if len(scores) > keep:
        chosen = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (chosen >= np.partition(chosen, -keep, axis=0)[-keep])
    return np.nonzero(allowed)


def best_of_groups(found: np.ndarray, keep: int) -> np.ndarray:
    """Of rows (anchor, slot, vec_id, score), the `keep` best of each anchor and slot, ties to smaller ids."""
    anchor, slot, vec_id, score = found
    found = found[:, np.lexsort((vec_id, -score, slot, anchor))]
    change = (np.diff(found[0]) != 0) | (np.diff(found[1]) != 0)
    begins = np.r_[0, np.flatnonzero(change) + 1]
    place = np.arange(found.shape[1]) - np.repeat(begins, np.diff(np.r_[begins, found.shape[1]]))
    return found[:, place < keep]


class Anchors:
    """A block of anchors: ids, labels, vectors, and per anchor the upper limits of its slots, highest first."""

    def __init__(self, table: pa.Table, limits: np.ndarray | None = None):
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.vectors = matrix(table["vector"].combine_chunks())
        self.limits = limits

    def slots(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
        """Which scores belong to each slot: other rows of the anchor's label, or the negatives between two limits."""
        same = labels[:, None] == self.labels
        if self.limits is None:
            yield same & (ids[:, None] != self.ids)
            return
        for i, upper in enumerate(self.limits.T):
            inside = ~same & (scores <= upper)
            yield inside & (scores > self.limits[:, i + 1]) if i + 1 < self.limits.shape[1] else inside


def best_by_slot(rows: DataFrame, anchors: Broadcast, keep: int) -> DataFrame:
    """The `keep` best rows of every anchor and slot, ties to smaller ids."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Anchors = anchors.value
        step = max(1, HELD_SCORES // max(1, len(own.ids)))
        best, new, held = np.zeros((4, 0), np.int64), [], 0
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                scores = inner_products(matrix(part["vector"], own.vectors.shape[1]), own.vectors)
                for slot, allowed in enumerate(own.slots(scores, ids, labels)):
                    row, column = near_best(scores, allowed, keep)
                    new.append(np.stack([column, np.full(len(row), slot), ids[row], scores[row, column]]))
                    held += len(row)
                if held > HELD_SCORES // 4:
                    best, new, held = best_of_groups(np.hstack([best, *new]), keep), [], 0
        best = best_of_groups(np.hstack([best, *new]), keep)
        columns = [pa.array(column.astype(kind)) for column, kind in zip(best, (np.int32, np.int32, np.int64, np.int64), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "slot", "vec_id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(search, BEST).withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def usable(embeddings: DataFrame) -> DataFrame:
    """The rows that take part, as vec_id, label and vector."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # a NaN is above infinity
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))


def hard_negatives(spark: SparkSession, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within the positive's window.

    `embeddings` has vec_id, label and embedding; `is_anchor` tells which rows are anchors.
    """
    rows = usable(embeddings)
    chosen = stored(spark, usable(embeddings.where(is_anchor)).distinct(), "anchors")
    blocks = new_work_dir(spark, "anchor-blocks")
    parts = -(-chosen.count() // BLOCK_ANCHORS)
    chosen.repartition(max(1, parts)).write.option("maxRecordsPerFile", BLOCK_ANCHORS).parquet(blocks)

    found = []
    for file in spark.read.parquet(blocks).inputFiles():
        block = spark.read.schema(chosen.schema).parquet(file).toArrow()  # at most BLOCK_ANCHORS rows
        if len(block):
            found.append(stored(spark, negatives_of_block(spark, rows, block), "hard-negatives"))
    if not found:
        return spark.createDataFrame([], RESULT)
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result


def negatives_of_block(spark: SparkSession, rows: DataFrame, block: pa.Table) -> DataFrame:
    """The result for one block of anchors."""
    positives = best_by_slot(rows, spark.sparkContext.broadcast(Anchors(block)), POSITIVES)
    best = positives.toArrow()  # at most POSITIVES rows for each anchor of the block
    limits = np.full((len(block), POSITIVES), np.iinfo(np.int64).min)
    anchor, place = best["anchor"].to_numpy(), best["place"].to_numpy()
    limits[anchor, place - 1] = [UPPER_PERCENT * s // 100 for s in best["score"].to_pylist()]

    kept = best_by_slot(rows, spark.sparkContext.broadcast(Anchors(block, limits)), NEGATIVES)
    ids = block["vec_id"].to_numpy()[anchor]
    named = spark.createDataFrame(
        pa.table({"anchor": anchor, "anchor_id": ids, "slot": place - 1, "positive_id": best["vec_id"], "positive_score": best["score"]})
    )
    # from its own slot down, a window's rows are the best of all slots together
    windows = named.withColumnRenamed("slot", "from_slot").join(kept.drop("place"), "anchor").where("slot >= from_slot")
    order = Window.partitionBy("anchor", "from_slot").orderBy(F.desc("score"), "vec_id")
    inside = F.expr(f"{LOWER_PERCENT}BD * positive_score <= 100BD * score")
    ranked = windows.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= NEGATIVES) & inside)
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
