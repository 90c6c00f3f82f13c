"""Benchmark items that leaked into training documents, edited copies included.

Each benchmark item has seeds: three words in a row, or with one word left out between
them. An item is compared with every text that has one of them in either form, so neither a
changed, missing or added word every few words nor a common phrase hides a copy. The
passage around the seeds is scored against the item by Smith-Waterman alignment of words.
The score is the aligned share of the item, from 0 to 1. It can't exceed the share of the
item's words that the passage has at all, which settles most comparisons without aligning.

The benchmark is the query set: its items are taken in blocks of fixed size,
which every task holds in memory, and each block is sought in all documents. Items of
fewer than three words and null texts are never found; equal items are all reported.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.text import use_short_batches

#: Where a seed's second and third words stand after its first.
SEED_STEPS = ((1, 2), (1, 3), (2, 3))
LEAST_SCORE = 0.5
BLOCK_ITEMS = 20_000
#: Word numbers stay below this, so that a seed is one exact 64-bit number.
MOST_WORDS = 1 << 21
MATCH, MISMATCH, GAP = 2, -1, -1
SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
LEAKS = "array<struct<item_id long, score double, start int, end int>>"


def words_of(text: str) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates them."""
    return text.lower().encode().translate(SPACED).split()


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All seeds of known words, and the place of each one's first word. Unknown words are -1."""
    seeds, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for second, third in SEED_STEPS:
        n = max(len(words) - third, 0)
        a, b, c = words[:n], words[second : second + n], words[third:]
        at = np.flatnonzero((a >= 0) & (b >= 0) & (c >= 0))
        seeds.append((a[at] * MOST_WORDS + b[at]) * MOST_WORDS + c[at])
        places.append(at)
    return np.concatenate(seeds), np.concatenate(places)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment's score as a share of the item's own, and where it lies in the passage."""
    steps = np.arange(len(passage) + 1) * GAP
    row = np.zeros(len(passage) + 1)
    start = np.arange(len(passage) + 1)
    best, span = 0.0, (0, 0)
    for word in item:
        fresh = np.maximum(row + GAP, 0)
        origin = np.where(row + GAP > 0, start, np.arange(len(row)))
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        better = diagonal >= fresh[1:]
        fresh[1:][better], origin[1:][better] = diagonal[better], start[:-1][better]
        # a gap in the item: the best cell to the left, less what the distance costs
        reach = fresh - steps
        left = np.maximum.accumulate(reach)
        source = np.maximum.accumulate(np.where(reach == left, np.arange(len(row)), 0))
        row, start = left + steps, origin[source]
        at = int(row.argmax())
        if row[at] > best:
            best, span = float(row[at]), (int(start[at]), at)
    return best / (MATCH * len(item)), *span


def ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some ranges one after another, and which range each is from."""
    sizes = ends - begins
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) + (begins - np.cumsum(sizes) + sizes)[source], source


@dataclass
class BenchmarkBlock:
    """Some items as word numbers, and where each seed stands in which item.

    Item k has the words `numbers[bounds[k]:bounds[k + 1]]`. Seed i stands in the items
    `holders[first[i]:first[i + 1]]`, at the word given by `places`.
    """

    words: dict[bytes, int]
    item_ids: list[int]
    numbers: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> BenchmarkBlock:
        words: dict[bytes, int] = {}
        items = [np.array([words.setdefault(w, len(words)) for w in words_of(text)], np.int64) for _, text in rows]
        if len(words) >= MOST_WORDS:
            raise ValueError("a block of the benchmark has too many different words; use smaller blocks")
        own = [seeds_of(numbers) for numbers in items]
        every = np.concatenate([np.zeros(0, np.int64), *(seeds for seeds, _ in own)])
        order = np.argsort(every, kind="stable")
        seeds, first = np.unique(every[order], return_index=True)
        holders = np.repeat(np.arange(len(own)), [len(seeds) for seeds, _ in own])
        places = np.concatenate([np.zeros(0, np.int64), *(at for _, at in own)])
        return cls(
            words,
            [item_id for item_id, _ in rows],
            np.concatenate([np.zeros(0, np.int64), *items]),
            np.cumsum([0, *map(len, items)]),
            seeds,
            np.append(first, len(every)),
            holders[order],
            places[order],
        )

    def candidates(self, numbers: np.ndarray, least: float) -> Iterator[tuple[int, list[int]]]:
        """Items that share a seed and enough words with a text, each with the places where it may start."""
        seeds, at = seeds_of(numbers)
        near = np.minimum(np.searchsorted(self.seeds, seeds), len(self.seeds) - 1)
        same = self.seeds[near] == seeds
        at, near = at[same], near[same]
        if not len(at):
            return
        entries, source = ranges(self.first[near], self.first[near + 1])
        holders, starts = self.holders[entries], at[source] - self.places[entries]

        items = np.unique(holders)
        present = np.zeros(len(self.words), bool)
        present[numbers[numbers >= 0]] = True
        own, source = ranges(self.bounds[items], self.bounds[items + 1])
        common = np.bincount(source, present[self.numbers[own]], len(items))
        likely = np.zeros(len(self.item_ids), bool)
        likely[items[common / (self.bounds[items + 1] - self.bounds[items]) >= least]] = True

        kept = likely[holders]
        holders, starts = holders[kept], starts[kept]
        order = np.lexsort((starts, holders))
        holders, starts = holders[order], starts[order]
        cuts = np.flatnonzero(np.diff(holders)) + 1
        for part, k in zip(np.split(starts, cuts), holders[np.append(0, cuts)] if len(holders) else (), strict=False):
            yield int(k), np.unique(part).tolist()

    def leaks(self, text: str, least: float) -> list[dict]:
        """The items found in a text, each with its best score and the words it covers."""
        words = words_of(text)
        numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))  # -1: in no item
        out = []
        for k, ordered in self.candidates(numbers, least):
            item = self.numbers[self.bounds[k] : self.bounds[k + 1]]
            margin, best, until = len(item) // 2, (0.0, 0, 0), -1
            for i, begin in enumerate(ordered):  # starts that lie close share one passage
                first = begin if until < 0 else first
                until = begin + len(item) + margin
                if i + 1 < len(ordered) and ordered[i + 1] - margin < until:
                    continue
                low = max(0, first - margin)
                passage, until = numbers[low:until], -1
                if np.isin(item, passage).sum() / len(item) >= max(least, best[0]):
                    score, s, e = align(item, passage)
                    best = max(best, (score, low + s, low + e))
            if best[0] >= least:
                out.append({"item_id": self.item_ids[k], "score": best[0], "start": best[1], "end": best[2]})
        return sorted(out, key=lambda x: x["item_id"])


def leaks_column(spark: SparkSession, block: BenchmarkBlock, least: float) -> Column:
    shared = spark.sparkContext.broadcast(block)

    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shared.value.leaks(text, least))

    return find(F.coalesce("text", F.lit("")))


def with_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Adds `leaks`: the benchmark items found in each text, with score and place in words.

    `benchmark` has item_id and text. Documents without a leak have an empty list.
    """
    use_short_batches(spark)
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // BLOCK_ITEMS)
    found = []
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        block = BenchmarkBlock.build([tuple(r) for r in part.collect()])  # about BLOCK_ITEMS rows
        if len(block.seeds):
            found.append(leaks_column(spark, block, least_score))
    return documents.withColumn("leaks", F.concat(*found) if found else F.array().cast(LEAKS))
