"""Words of many texts as 64-bit hashes, for operators that compare word sequences.

Words are separated by ASCII white space. The texts of a group lie in one array,
so that numpy works on all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import new_work_dir

#: Texts, and characters of them, that a task takes out of a batch at a time, which bounds a Python worker's memory.
HELD_TEXTS = 1000
GROUP_CHARS = 2_000_000
#: Bytes of texts that Spark sends to a Python worker at a time. By itself it counts only rows.
BATCH_BYTES = "4m"
#: Bits of a table of hashes, as a power of two: 16 MB.
TABLE_BITS = 27
#: Odd multipliers of 64-bit hash mixing.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def use_short_batches(spark: SparkSession) -> None:
    """From now on the session sends few texts at a time to Python, which bounds the memory of both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def few_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches."""
    for batch in batches:
        for first in range(0, batch.num_rows, HELD_TEXTS):
            yield batch.slice(first, HELD_TEXTS)


def hashes_of(words: list[bytes], seed: int = 0) -> np.ndarray:
    """The words' hashes. Hashing a word again is faster than to look it up among many, and holds no memory."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words))


def word_hashes(texts: list[str], lower: bool = False) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each group of texts: which ones, all their word hashes, and where each text begins and the last ends."""
    first, held, parts = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode()
        parts.append(hashes_of((data.lower() if lower else data).split()))
        held += len(text)
        if held >= GROUP_CHARS or i == len(texts) - 1:
            yield slice(first, i + 1), np.concatenate(parts), np.cumsum([0, *map(len, parts)])
            first, held, parts = i + 1, 0, []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of the values over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the `width` words from each position on; shorter by width - 1.

    The sum of a window is put together from those of windows of 1, 2, 4... words.
    """
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    block, size, factor, done = words, 1, int(FACTOR), 0
    while count and size <= width:
        if width & size:
            total = total * np.uint64(factor) + block[done : done + count]
            done += size
        if 2 * size <= width:
            block = block[:-size] * np.uint64(factor) + block[size:]
        size, factor = 2 * size, factor * factor % 2**64
    return mixed(total)


class BitTable:
    """A set of hashes in a table of fixed size: it knows all its members, and a few others pass for one."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        """Only the filled words, so that a sparse table is sent to tasks as a small one."""
        places = np.flatnonzero(self.bits)
        return places.astype(np.int32), self.bits[places]

    def __setstate__(self, state: tuple[np.ndarray, np.ndarray]) -> None:
        places, words = state
        self.bits = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
        self.bits[places] = words

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - TABLE_BITS)
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def bit_table(hashes: DataFrame) -> BitTable:
    """The table of the hashes in the column `hash`; what reaches the driver is bounded by its size."""
    slot = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - TABLE_BITS}) & 63 as int))")
    return filled_table(hashes.select(F.shiftright(slot, 6).cast("int").alias("place"), bit.alias("bits")))


def filled_table(places: DataFrame) -> BitTable:
    """The table whose 64-bit words `place` hold all of their `bits`."""
    found = places.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return BitTable(table.view(np.uint64))


def stored(spark: SparkSession, table: DataFrame, label: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back, which ends its lineage."""
    folder = new_work_dir(spark, label)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
