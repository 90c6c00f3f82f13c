"""Repeated passages across documents, removed through a compacted de Bruijn graph.

An edge of the graph is a window of 20 consecutive words. Of the word groups in a
window, the one with the smallest hash is its anchor, so equal windows have equal
anchors; a run of windows with one anchor is a path. A path is kept as a
single row while nothing branches at its anchor; only where different paths meet at
one anchor are they opened into edges. The earliest source coordinates (document,
word) of each path and edge tell which occurrence stays.

Most anchors occur once in the corpus. A first pass counts them all, and a bit table
of fixed size with the repeated ones keeps other paths from being shuffled. Where two
anchors share a bit, more paths are compared; the result is always exact.

Null texts have no words. Rows without a doc_id count as the first documents. Repeated
rows (same doc_id and text) have the same coordinates, so none removes the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.text import FACTOR, BitTable, bit_table, few_texts, mixed, stored, window_hashes, word_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Windows whose anchors are sought at a time; their places fit in the low bits of a hash.
PLACES = 1 << 18
PLACE_BITS = 20
PATHS = "key long, doc_id long, start int, edges int, anchor long, path long"


def anchors_of(groups: np.ndarray) -> np.ndarray:
    """For each window, where its first word group with the smallest hash begins; a hash's lowest bits don't count."""
    width = WINDOW_WORDS - ANCHOR_WORDS + 1
    low = np.uint64((1 << PLACE_BITS) - 1)
    anchors = np.empty(len(groups) - width + 1, np.int64)
    for first in range(0, len(anchors), PLACES):
        least = groups[first : first + PLACES + width - 1] & ~low
        least |= np.arange(len(least), dtype=np.uint64)
        size = 1
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        anchors[first : first + len(least)] = (least & low).astype(np.int64) + first
    return anchors


def find_paths(texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """For groups of texts: each path's text, first word, number of windows and anchor, and all window hashes with the paths' places in them."""
    for which, words, begins in word_hashes(texts):
        count = len(words) - WINDOW_WORDS + 1
        if count < 1:
            continue
        groups = window_hashes(words, ANCHOR_WORDS)
        at = np.arange(count)
        anchor = anchors_of(groups)
        owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[:count]
        inside = np.flatnonzero(at + WINDOW_WORDS <= begins[owner + 1])
        if not len(inside):
            continue
        step = (np.diff(anchor[inside]) != 0) | (np.diff(owner[inside]) != 0)
        first = inside[np.r_[True, step]]
        edges = np.diff(np.r_[np.flatnonzero(np.r_[True, step]), len(inside)])
        text = owner[first]
        yield text + which.start, first - begins[text], edges, groups[anchor[first]], window_hashes(words, WINDOW_WORDS), first


def repeated_anchors(texts: DataFrame) -> BitTable:
    """The table of every anchor that occurs more than once."""

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            for _, _, _, anchor, _, _ in find_paths(batch["text"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64))], ["hash"])

    return bit_table(texts.select("text").mapInArrow(anchors, "hash long").groupBy("hash").count().where("count > 1"))


def repeated_paths(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """The paths of all texts whose anchor may occur elsewhere; a hash stands for their windows."""
    table = spark.sparkContext.broadcast(repeated_anchors(texts))  # fixed size

    def paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            for text, start, edges, anchor, windows, first in find_paths(batch["text"].to_pylist()):
                hit = table.value.has(anchor)
                text, start, edges, anchor, first = (x[hit] for x in (text, start, edges, anchor, first))
                path = mixed((windows[first] * FACTOR + windows[first + edges - 1]) * FACTOR + edges.astype(np.uint64))
                own = [batch[name].take(pa.array(text)) for name in ("key", "doc_id")]
                places = [pa.array(x.astype(np.int32)) for x in (start, edges)]
                yield pa.RecordBatch.from_arrays([*own, *places, *(pa.array(x.view(np.int64)) for x in (anchor, path))], names)

    names = ["key", "doc_id", "start", "edges", "anchor", "path"]
    return stored(spark, texts.mapInArrow(paths, PATHS), "paths")


def place_hash(key: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of a path's place: its text and first word."""
    return mixed(key.view(np.uint64) * FACTOR + start.astype(np.uint64))


def windows_at(spark: SparkSession, texts: DataFrame, places: DataFrame) -> DataFrame:
    """The places (key, start) of paths with the hashes of their `windows`."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = place_hash(batch["key"].to_numpy(), batch["start"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    table = spark.sparkContext.broadcast(bit_table(places.select("key", "start").mapInArrow(hashes, "hash long")))  # fixed size

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            key = batch["key"].to_numpy()
            for text, start, edges, _, every, first in find_paths(batch["text"].to_pylist()):
                hit = table.value.has(place_hash(key[text], start))
                text, start, edges, first = (x[hit] for x in (text, start, edges, first))
                ends = np.r_[0, np.cumsum(edges)]
                own = every[np.repeat(first - ends[:-1], edges) + np.arange(ends[-1])].view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own))
                yield pa.RecordBatch.from_arrays([pa.array(key[text]), pa.array(start.astype(np.int32)), lists], ["key", "start", "windows"])

    found = texts.select("key", "text").mapInArrow(windows, "key long, start int, windows array<long>").dropDuplicates(["key", "start"])
    return found.join(places, ["key", "start"])


def repeated_windows(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Per document key, where paths start (`starts`) and which of their windows occur earlier (`masks`, as bits).

    Windows are only looked up where different paths meet at one anchor, and for one
    occurrence of each of these. The verdicts are stored before paths look them up: adaptive execution
    splits a very frequent path over many tasks only where no aggregation shares the join's stage.
    """
    paths = repeated_paths(spark, texts)
    kinds = paths.groupBy("path").agg(
        F.min(F.struct("doc_id", "start", "key")).alias("source"), F.any_value("anchor").alias("anchor"), F.count("*").alias("n")
    )
    kinds = stored(spark, kinds, "path-kinds")
    meeting = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    places = stored(spark, kinds.join(meeting, "anchor").select("path", "source.*"), "meeting-paths")
    edges = windows_at(spark, texts, places).select("path", "doc_id", "start", F.posexplode("windows").alias("place", "window"))
    edges = stored(spark, edges.select("path", "place", "window", F.struct("doc_id", (F.col("start") + F.col("place")).alias("start")).alias("own")), "edges")
    earliest = edges.groupBy("window").agg(F.min("own").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = edges.join(earliest, "window").where("first < own")
    masks = later.groupBy("path").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))
    source = F.struct("source.doc_id", "source.start").alias("source")
    verdicts = kinds.join(masks, "path", "left").where("n > 1 OR mask IS NOT NULL").select("path", source, "mask")
    verdicts = stored(spark, verdicts, "verdicts")
    judged = paths.select("key", "path", "start", "edges", F.struct("doc_id", "start").alias("own")).join(verdicts, "path")
    mask = F.when(F.col("own").eqNullSafe(F.col("source")), F.coalesce("mask", F.lit(0))).otherwise(F.expr("shiftleft(1L, edges) - 1"))
    marked = judged.select("key", F.struct("start", mask.alias("mask")).alias("mark")).where("mark.mask <> 0")
    marks = marked.groupBy("key").agg(F.collect_set("mark").alias("marks"))
    return stored(spark, marks.select("key", F.col("marks.start").alias("starts"), F.col("marks.mask").alias("masks")), "marks")


def covered(count: int, starts: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Which of a text's words lie in a marked window."""
    change = np.zeros(count + 1, np.int64)
    for bit in range(WINDOW_WORDS - ANCHOR_WORDS + 1):
        at = starts[(masks >> bit) & 1 == 1] + bit
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW_WORDS, -1)
    return np.cumsum(change)[:-1] > 0


def without_repeats(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and `text`, the words left, joined by one space.

    A word is removed when it lies in a window of 20 words that also starts
    earlier: in a document with a smaller doc_id, or further up in its own.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    marks = repeated_windows(spark, texts)
    table = spark.sparkContext.broadcast(bit_table(marks.select(F.col("key").alias("hash"))))  # fixed size

    @F.pandas_udf("boolean")
    def affected(keys: pd.Series) -> pd.Series:
        return pd.Series(table.value.has(keys.to_numpy().view(np.uint64)))

    def remove(batches: Iterable[pa.RecordBatch], marked: bool) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            if not marked:
                batch = batch.filter(pa.array(~table.value.has(batch["key"].to_numpy().view(np.uint64))))
            n_words, n_removed, left = [], [], []
            for i, value in enumerate(batch["text"].to_pylist()):
                words, gone = value.encode().split(), 0
                n_words.append(len(words))
                if marked and (starts := batch["starts"][i].values) is not None:
                    away = covered(len(words), starts.to_numpy(), batch["masks"][i].values.to_numpy())
                    gone = int(away.sum())
                    words = compress(words, (~away).tolist())
                n_removed.append(gone)
                left.append(b" ".join(words).decode())
            counts = [pa.array(n, pa.int64()) for n in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, pa.array(left, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    # only texts that lose words are moved to their marks
    result = "doc_id long, n_words long, n_removed long, text string"
    touched = texts.where(affected("key")).join(marks, "key", "left").select("doc_id", "text", "starts", "masks")
    return touched.mapInArrow(partial(remove, marked=True), result).union(texts.mapInArrow(partial(remove, marked=False), result))
