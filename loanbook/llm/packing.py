"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, so the plan is
made on that histogram, which has at most `capacity` rows however large the
corpus. Pieces above a third of the capacity are matched greedily, at most two
to a sequence; smaller ones go, largest first, where they leave the least
room. The plan is a short list of runs: "pieces number i to j of this length go
to these sequences, at this offset". Spark numbers the pieces of each length in
parallel and joins them with the runs.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.tokens import encoder
from loanbook.session import new_work_dir

CAPACITY = 2048
END_OF_TEXT = 0
#: Pieces numbered by one task at a time, on average; a common length is spread over many such groups.
GROUP_ROWS = 20_000
LEAST_GROUPS = 128
#: Documents whose ids a task holds at a time.
HELD_DOCUMENTS = 1000

PIECES = "doc_id long, piece int, start long, length long, ids binary"
RUNS = "length long, first_item long, items long, per_sequence long, first_sequence long, run_offset long"


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids and an end mark, cut where longer than a sequence.

    Of a document that is cut, the first piece is the shorter one. `ids` holds
    little-endian unsigned 32-bit numbers, `start` the document's ids before the
    piece. A null text counts as empty: one piece with the end mark alone.
    """
    end = np.uint32(END_OF_TEXT).astype("<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, HELD_DOCUMENTS):
                some = batch.slice(first, HELD_DOCUMENTS)
                rows = []
                for doc_id, ids in zip(some["doc_id"].to_pylist(), bpe.encode(some["text"].to_pylist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    stops = range((total - 1) % capacity + 1, total + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = max(0, stop - capacity) if piece else 0
                        rows.append((doc_id, piece, start, stop - start, ids[start * 4 : stop * 4]))
                columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        bpe.forget()

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def packing_runs(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """The plan for so many pieces of each length, as rows of RUNS.

    Of a run's pieces, `per_sequence` follow each other in every sequence. The
    list's length depends on the number of distinct lengths, not of pieces.
    """
    left = {n: k for n, k in histogram.items() if k}
    taken: dict[int, int] = defaultdict(int)
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: ranges of sequences
    sizes: list[int] = []  # the keys of room, ascending
    runs, sequences = [], 0

    def place(length: int, items: int, per: int, sequence: int, offset: int) -> None:
        runs.append((length, taken[length], items, per, sequence, offset))
        taken[length] += items
        left[length] -= items

    def leave(free: int, sequence: int, count: int) -> None:
        if free and count:
            if not room[free]:
                bisect.insort(sizes, free)
            room[free].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        at = bisect.bisect_right(large, capacity - a)
        while at and not left[large[at - 1]]:
            large.pop(at := at - 1)
        b = large[at - 1] if at else None
        count = left[a] if b is None else left[a] // 2 if b == a else min(left[a], left[b])
        if b == a and not count:  # one piece of this length is left: its partner is a shorter one
            while at > 1 and not left[large[at - 2]]:
                large.pop(at - 2)
                at -= 1
            b, count = (large[at - 2], 1) if at > 1 else (None, 1)
        place(a, count, 1, sequences, 0)
        if b is not None:
            place(b, count, 1, sequences, a)
        leave(capacity - a - (b or 0), sequences, count)
        sequences += count

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect.bisect_left(sizes, n)
            if at == len(sizes):  # no sequence has the room: open as many as these pieces need
                count = -(-left[n] // (capacity // n))
                leave(capacity, sequences, count)
                sequences += count
                continue
            free = sizes[at]
            sequence, count = room[free].pop()
            if not room[free]:
                sizes.pop(at)
            per = min(free // n, left[n])
            used = min(count, left[n] // per)
            place(n, used * per, per, sequence, capacity - free)
            leave(free - per * n, sequence, used)
            leave(free, sequence + used, count - used)
    return runs


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces that have doc_id, piece and length.

    All columns are kept. The pieces are stored once in the shared work folder and
    shuffled once, so drop the ids where only the places are needed. Repeated rows are separate pieces; an empty
    table gives an empty result.
    """
    folder = new_work_dir(spark, "pieces")
    pieces.write.parquet(folder)
    stored = spark.read.schema(pieces.schema).parquet(folder)
    histogram = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}  # at most `capacity` rows
    groups = max(LEAST_GROUPS, sum(histogram.values()) // GROUP_ROWS)
    others = [c for c in stored.columns if c not in ("doc_id", "piece", "length")]
    grouped = stored.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", *others), F.lit(groups)))

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_rows"))
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", *others)
    numbered = (
        grouped.withColumn("_row", F.row_number().over(within) - 1)
        .join(sizes, ["length", "_group"])
        .withColumn("_item", F.col("_before") + F.col("_row"))
    )

    runs = spark.createDataFrame(packing_runs(histogram, capacity), RUNS)
    at = F.col("_item") - F.col("first_item")
    return (
        numbered.join(F.broadcast(runs), "length")  # the plan's size is bounded by the capacity
        .where((at >= 0) & (at < F.col("items")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(at / F.col("per_sequence")))
        .withColumn("offset", F.col("run_offset") + at % F.col("per_sequence") * F.col("length"))
        .select(*stored.columns, "sequence_id", "offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: `ids` of each, joined in order of offset."""
    part = F.struct("offset", "doc_id", "ids")
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, x: F.concat(ids, x["ids"]))
    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
