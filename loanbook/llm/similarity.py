"""Near-duplicate documents by an exact Jaccard join of word shingles.

Two documents link when the share of their common shingles reaches a threshold.
Documents with the same set are one class, and only classes are compared.

Each class lists a prefix of its shingles; two sets that link share one of them. First
in the order come shingles of a single text, which need no list at all, then rare ones
before common ones. They are known from a table of fixed size that all shingles go
through once; it changes the work but never the result. A shingle's place in the prefix
bounds what two sets can have in common from there on, so the list of a shingle skips
members that stand too far back.

Whole groups are answered through a similar set: the member at the head of a list has
the fewest shingles of its own, all others are first compared with it, and pairs of sets
known to belong together are skipped. A list within one component is settled for good.
When that joins nothing more, or few pairs are left, all remaining pairs of different
components that sizes and places allow are compared. So no link between components is
lost, and a group of n near copies takes about n comparisons instead of n * n.

Texts that are null or have no words have an empty set and link with nothing. Rows
without a doc_id are returned but link nothing. Repeated rows are one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.text import TABLE_BITS, BitTable, filled_table, mixed, stored, use_short_batches, window_hashes, word_hashes

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: Places of the sketch of common shingles, as a power of two, and the texts that make one common.
SKETCH_BITS = 22
COMMON = 8
#: Shingles that a task sorts at a time, and characters of text for each range of hashes.
BLOCK_SHINGLES = 1_000_000
RANGE_CHARS = 16_000_000
#: Rows up to which a list of numbers is sent to all tasks; larger ones are joined by shuffling.
BROADCAST_ROWS = 500_000
#: Remaining pairs per list entry below which all of them are compared.
FEW_PAIRS = 2
PROFILE = "doc_id long, n int, class long, alone int, prefix array<long>"


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, words, begins in word_hashes(texts, lower=True):
        whole = window_hashes(words, width)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(whole[a : b - width + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit signature of a whole set."""
    total = int(mixed(shingles).sum(dtype=np.uint64)) * 31 + len(shingles)
    return (total + (1 << 63)) % (1 << 64) - (1 << 63)


def texts_of(documents: DataFrame, *columns: str) -> DataFrame:
    return documents.select(*columns, F.coalesce("text", F.lit("")).alias("text"))


def blocks_of_shingles(documents: DataFrame, width: int, range_bits: int) -> DataFrame:
    """The shingles of many texts at a time, sorted and cut into 2^range_bits ranges of hashes.

    Of each, two suffice to see that it is repeated. Within a range 32 bits tell hashes apart.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def cut() -> pd.DataFrame:
            every = np.sort(np.concatenate(held))
            every = every[np.r_[True, True, every[2:] != every[:-2]][: len(every)]]
            bounds = np.searchsorted(every, np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits))
            low = ((every << np.uint64(range_bits)) >> np.uint64(32)).astype("<u4")
            parts = [(i, part.tobytes()) for i, part in enumerate(np.split(low, bounds[1:])) if len(part)]
            return pd.DataFrame(parts, columns=["range", "low"])

        for batch in batches:
            for shingles in shingle_sets(batch.text.tolist(), width):
                held.append(shingles)
                size += len(shingles)
                if size > BLOCK_SHINGLES:
                    yield cut()
                    held, size = [], 0
        if size:
            yield cut()

    return texts_of(documents).mapInPandas(blocks, "range int, low binary")


def repeated_shingles(spark: SparkSession, documents: DataFrame, width: int) -> tuple[BitTable, np.ndarray]:
    """A table of all shingles that occur in more than one text, and a sketch of how common frequent ones are."""
    chars = documents.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    range_bits = max(3, (chars // RANGE_CHARS).bit_length())

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        low = np.sort(np.concatenate([np.frombuffer(part, "<u4") for part in rows.low]))
        begins = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        count = np.diff(np.r_[begins, len(low)])
        again = count > 1
        start = np.uint64(int(rows["range"].iloc[0]) << (64 - range_bits))
        hashes = start | (low[begins[again]].astype(np.uint64) << np.uint64(32 - range_bits))
        slot = hashes >> np.uint64(64 - TABLE_BITS)
        place, first = np.unique(slot >> np.uint64(6), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (slot & np.uint64(63)), first) if len(first) else slot
        often = count[again] >= COMMON
        common = hashes[often] >> np.uint64(64 - SKETCH_BITS)
        level = np.log2(count[again][often]).astype(np.int64)
        kind = np.repeat([0, 1], [len(place), len(common)]).astype(np.int32)
        return pd.DataFrame({"kind": kind, "place": np.r_[place, common].astype(np.int32), "bits": np.r_[bits.view(np.int64), level]})

    blocks = blocks_of_shingles(documents, width, range_bits)
    found = stored(spark, blocks.groupBy("range").applyInPandas(repeated, "kind int, place int, bits long"), "repeated-shingles")
    levels = found.where("kind = 1").groupBy("place").agg(F.max("bits").alias("level")).toArrow()
    sketch = np.zeros(1 << SKETCH_BITS, np.uint8)
    sketch[levels["place"].to_numpy()] = levels["level"].to_numpy()
    return filled_table(found.where("kind = 0").select("place", "bits")), sketch


def profiles(spark: SparkSession, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set size, class, and those shingles of its prefix that other texts may have too.

    Shingles of no other text come first in the order, then rare ones before common ones.
    """
    tables = spark.sparkContext.broadcast(repeated_shingles(spark, documents, width))  # fixed size

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, sketch = tables.value
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.text.tolist(), width):
                n = len(shingles)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                shared = shingles[table.has(shingles)]
                alone = n - len(shared)
                often = sketch[shared >> np.uint64(64 - SKETCH_BITS)]
                first = shared[np.lexsort((shared, often))[: max(0, keep - alone)]].astype(np.int64)
                rows.append((n, class_of(shingles), alone, first))
            out = pd.DataFrame(rows, columns=["n", "class", "alone", "prefix"])
            out.insert(0, "doc_id", batch.doc_id.to_numpy())
            yield out

    return texts_of(documents, F.col("doc_id").cast("long").alias("doc_id")).mapInPandas(profile, PROFILE)


def parity_of(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls to each of 1024 places, as bits of 16 numbers."""
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sent(table: DataFrame) -> DataFrame:
    """A table of a few numbers per row for a join: sent to all tasks when its counted rows are few, else shuffled."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def sets_of_classes(spark: SparkSession, documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingles of the wanted classes (doc_id, class), read from one document each."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch.text.tolist(), width))
            out = pd.DataFrame({"class": map(class_of, sets), "n": map(len, sets)})
            out["parity"], out["shingles"] = [parity_of(x) for x in sets], [x.astype(np.int64) for x in sets]
            yield out[out["class"] == batch["class"].to_numpy()]

    chosen = documents.withColumn("doc_id", F.col("doc_id").cast("long")).join(sent(wanted), "doc_id")
    columns = "class long, n int, parity array<long>, shingles array<long>"
    return stored(spark, texts_of(chosen, "class").mapInPandas(shingles, columns), "shingle-sets")


def linked(spark: SparkSession, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of classes whose sets reach the threshold.

    Two sets differ in at least as many shingles as their parity bits differ, which
    settles most pairs that don't link before any set is moved.
    """
    pairs = stored(spark, pairs, "pairs")
    for end in ("a", "b"):
        bits = sets.select(F.col("class").alias(end), F.struct("n", "parity").alias(f"bits_{end}"))
        pairs = bits.join(sent(pairs), end)
    apart = F.aggregate(
        F.zip_with("bits_a.parity", "bits_b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x
    )
    likely = pairs.where((100 + percent) * apart <= (100 - percent) * (F.col("bits_a.n") + F.col("bits_b.n")))
    likely = stored(spark, likely.select("a", "b").distinct(), "likely-pairs")

    ends = likely.select("a", "b", F.explode(F.array("a", "b")).alias("class"))
    sides = sets.select("class", "shingles").join(sent(ends), "class").groupBy("a", "b")
    both = sides.agg(
        F.any_value(F.when(F.col("class") == F.col("a"), F.col("shingles")), ignoreNulls=True).alias("x"),
        F.any_value(F.when(F.col("class") == F.col("b"), F.col("shingles")), ignoreNulls=True).alias("y"),
    )
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the links (a, b), as (class, component)."""
    edges = stored(spark, links.union(links.select("b", "a")).distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("class")).agg(F.least("a", F.min("b")).alias("component"))
    labels = stored(spark, labels, "labels")
    while True:
        near = edges.join(labels.select(F.col("class").alias("b"), "component"), "b").groupBy(F.col("a").alias("class"))
        least = near.agg(F.min("component").alias("near")).join(labels, "class")
        least = least.select("class", "component", F.least("near", "component").alias("near"))
        onward = labels.select(F.col("class").alias("near"), F.col("component").alias("far"))
        moved = least.join(onward, "near").select("class", F.col("component").alias("old"), F.least("near", "far").alias("component"))
        moved = stored(spark, moved, "labels")
        labels = moved.select("class", "component")
        if moved.where("old <> component").isEmpty():
            return labels


def fits(x: str, y: str, percent: int) -> str:
    """Whether two list members can link if this is their first common shingle, by their sizes and places."""
    behind = f"least({x}.n - {x}.place, {y}.n - {y}.place)"
    return f"100 * least({x}.n, {y}.n) >= {percent} * greatest({x}.n, {y}.n) AND {100 + percent} * {behind} >= {percent} * ({x}.n + {y}.n)"


def pairs_to_compare(lists: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs (a, b) of classes of different components: all that may link, or of each class the one with the best head of its lists."""
    x = lists.alias("x")
    if every:
        y = lists.alias("y")
        pairs = x.join(y, F.expr(f"x.shingle = y.shingle AND x.component < y.component AND {fits('x', 'y', percent)}"))
        pairs = pairs.select(F.col("x.class").alias("class"), F.col("y.class").alias("other"))
    else:
        head = F.min_by(F.struct("class", "component", "n", "place"), F.struct(F.col("place") / F.col("n"), "class"))
        heads = lists.groupBy("shingle").agg(head.alias("y"))
        near = x.join(heads, "shingle").where(f"x.component <> y.component AND {fits('x', 'y', percent)}")
        order = F.struct(F.col("y.place") / F.col("y.n"), F.col("y.class"))
        pairs = near.groupBy("x.class").agg(F.min_by("y.class", order).alias("other"))
    return pairs.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()


def with_components(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """Rows of classes with the component of each; a class without links is one of its own."""
    if known is None:
        return rows.withColumn("component", F.col("class"))
    return rows.join(known, "class", "left").withColumn("component", F.coalesce("component", "class"))


def near_duplicates(
    spark: SparkSession, documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    use_short_batches(spark)
    documents = documents.select("doc_id", "text")
    every = stored(spark, profiles(spark, documents, width, percent), "profiles")
    filled = every.where("n > 0 AND doc_id IS NOT NULL")
    own = F.any_value(F.struct("n", "alone", "prefix")).alias("own")
    classes = stored(spark, filled.groupBy("class").agg(F.min("doc_id").alias("doc_id"), own).select("class", "doc_id", "own.*"), "classes")
    sharing = classes.where(F.size("prefix") > 0)
    sets = sets_of_classes(spark, documents, sharing.select("doc_id", "class"), width)

    # at first each class is only listed under its rarest shared shingle, which joins most of a large group of copies
    listed = sharing.withColumn("prefix", F.slice("prefix", 1, 1)).withColumn("component", F.col("class"))
    links, known, lists, joined, first = spark.createDataFrame([], "a long, b long"), None, None, True, True
    while True:
        if lists is None:
            lists = listed.select("class", "n", "component", F.posexplode("prefix").alias("place", "shingle"), "alone")
            lists = lists.withColumn("place", F.col("place") + F.col("alone")).drop("alone")
        parts = lists.groupBy("shingle", "component").count()
        size, inside = F.sum("count").alias("size"), F.sum(F.col("count") * F.col("count")).alias("inside")
        unsolved = parts.groupBy("shingle").agg(size, inside, F.count("*").alias("parts")).where("parts > 1")
        unsolved = stored(spark, unsolved, "unsolved")
        entries, pairs_left = unsolved.agg(F.sum("size"), F.sum((F.col("size") * F.col("size") - F.col("inside")) / 2)).first()
        if entries:
            open_lists = stored(spark, lists.join(unsolved.select("shingle"), "shingle"), "open-lists")
            last = not first and (not joined or pairs_left <= FEW_PAIRS * entries)
            pairs = pairs_to_compare(open_lists, percent, last)
            found = stored(spark, linked(spark, pairs, sets, percent), "new-links")
            joined = not found.isEmpty()
            if joined:
                links = links.union(found)
                known = components(spark, links)
            if last:
                break
        elif not first:
            break
        if first:  # now under all shingles of its prefix
            listed, lists = with_components(sharing, known), None
        else:  # a list within one component stays settled
            lists = with_components(open_lists.drop("component"), known)
        first = False

    if known is None:
        known = spark.createDataFrame([], "class long, component long")
    named = classes.join(known, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = named.join(smallest, "component").select("class", "component_id")
    rest = every.where("n = 0 OR doc_id IS NULL").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return filled.join(by_class, "class").select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id").union(rest)
