"""Collocations: word sequences that occur together far more often than their parts would.

A phrase of up to five words is scored by its weakest cut into two parts: how many
times more often it occurs than the parts' counts suggest, in thousandths.

Phrases grow word by word from counted prefixes, the whole corpus at a time. With
r >= a, a cut after the first word gives 1000 * a * n / (l * r) <= 1000 * n / l, so
the count of its first word bounds the score of whatever a prefix may grow into.
Once a language has enough surviving phrases, prefixes whose bound is below the
lowest of these are dropped; each longer length raises that limit. Ties with the
lowest one are kept. Only phrases that may be among the best are looked up in the
texts again, to see whether they occur outside one longer phrase.

Two passes over the texts count their words and store them as arrays of frequent
words; all further passes read these arrays. Tasks add up counts before they are
shuffled, so a phrase of any frequency is few rows. Tables of fixed size tell tasks
which phrases are wanted; what passes by chance is removed by exact joins.

Null and empty texts have no words; a null language is `und`. Repeated rows count
each time. Two words of one language are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.text import BitTable, bit_table, few_texts, hashes_of, stored, window_hashes

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
#: Words between these marks form a piece; no phrase crosses a mark.
MARKS = ".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # a byte that no UTF-8 text holds
TRANSLATION = bytes(0xFF if chr(b) in MARKS else 0x20 if b == 0x09 else b for b in range(256))
#: Words of running text, and distinct words, that a task holds at a time.
HELD_WORDS = 800_000
HELD_DISTINCT_WORDS = 150_000
ID_BYTES = 8
#: Phrases looked up in the texts at first, as a multiple of those wanted, and how much each further portion grows.
FIRST_PORTION = 2
PORTION_GROWTH = 4
RESULT = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"


def pieces(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with a BREAK after each piece."""
    return (text.lower().translate(TRANSLATION) + BREAK).replace(BREAK, b" \xff ").split()


def language_seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode())


def texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    return zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True)


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs per language (`id`, `lang`, `word`, `n`); a null word stands for all of them."""

    def rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        lang, word, n, ids = [], [], [], []
        for name, words in counts.items():
            words.pop(BREAK, None)
            seed = language_seed(name)
            lang += [name] * (len(words) + 1)
            word += [*(w.decode() for w in words), None]
            n += [*words.values(), words.total()]
            ids += [*(xxhash.xxh3_64_intdigest(w, seed).to_bytes(ID_BYTES, "little") for w in words), b""]
        columns = [pa.array(ids, pa.binary()), pa.array(lang, pa.string()), pa.array(word, pa.string()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in few_texts(batches):
            for lang, text in texts_by_language(batch):
                counts[lang].update(pieces(text))
            if sum(map(len, counts.values())) > HELD_DISTINCT_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    found = documents.mapInArrow(count, "id binary, lang string, word string, n long")
    return found.groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def encode(documents: DataFrame, frequent: Broadcast) -> DataFrame:
    """Each text as `words`: the hashes of its frequent words, runs of anything else being one 0."""

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_texts(batches):
            parts = []
            for lang, text in texts_by_language(batch):
                seed = language_seed(lang)
                own = hashes_of(pieces(text), seed)
                own[own == np.uint64(xxhash.xxh3_64_intdigest(BREAK, seed))] = 0
                parts.append(own)
            if not parts:
                continue
            flat = np.concatenate(parts)
            flat[~frequent.value.has(window_hashes(flat, 1))] = 0
            keep = flat != 0
            ends = np.cumsum([len(p) for p in parts])
            keep[ends - 1] = True  # the break at a text's end
            keep[1:] |= flat[:-1] != 0
            offsets = np.r_[0, np.cumsum(keep)[ends - 1]].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat[keep].view(np.int64)))
            yield pa.RecordBatch.from_arrays([lists], ["words"])

    return documents.mapInArrow(codes, "words array<long>")


def running_text(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word hashes of many texts in one array, a 0 between them."""
    parts, held = [np.zeros(1, np.uint64)], 1
    for batch in few_texts(batches):
        parts.append(batch["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64))
        held += len(parts[-1])
        if held > HELD_WORDS:
            yield np.concatenate(parts)
            parts, held = [np.zeros(1, np.uint64)], 1
    yield np.concatenate(parts)


def phrase_places(flat: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the `width` words from each place on, and whether no break lies in them."""
    hashes = window_hashes(flat, width)
    whole = np.ones(len(hashes), bool)
    for i in range(width):
        whole &= flat[i : i + len(hashes)] != 0
    return hashes, whole


def as_bytes(flat: np.ndarray, places: np.ndarray, width: int) -> pa.Array:
    """The phrases at these places as the bytes of their word hashes."""
    words = np.ascontiguousarray(flat[places[:, None] + np.arange(width)], dtype="<u8") if len(places) else np.zeros(0, "<u8")
    size = ID_BYTES * width
    offsets = np.arange(len(places) + 1, dtype=np.int32) * np.int32(size)
    return pa.BinaryArray.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(words)])


def count_phrases(corpus: DataFrame, width: int, tables: list[tuple[int, Broadcast, int]]) -> DataFrame:
    """How often each phrase of `width` words occurs.

    Each of `tables` (words, table, at) tells which so many words it must have at a place.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in running_text(batches):
            hashes, whole = phrase_places(flat, width)
            for words, table, at in tables:
                whole &= table.value.has(window_hashes(flat, words)[at : at + len(whole)])
            places = np.flatnonzero(whole)
            _, first, n = np.unique(hashes[places], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([as_bytes(flat, places[first], width), pa.array(n)], ["phrase", "n"])

    return corpus.mapInArrow(count, "phrase binary, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def phrase_table(phrases: DataFrame) -> BitTable:
    """The fixed-size table of a column of phrases of any lengths."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_hashes(words, len(words)) for p in batch["phrase"].to_pylist() if len(words := np.frombuffer(p, "<u8"))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["hash"])

    return bit_table(phrases.select("phrase").mapInArrow(hashes, "hash long"))


def observe(spark: SparkSession, corpus: DataFrame, phrases: DataFrame, widths: Iterable[int]) -> DataFrame:
    """Of the listed phrases, all occurrences `n`, and `enclosed`: whether each has the same word before it, or behind it."""
    table = spark.sparkContext.broadcast(phrase_table(phrases))  # fixed size

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in running_text(batches):
            for width in widths:
                hashes, whole = phrase_places(flat, width)
                places = np.flatnonzero(whole & table.value.has(hashes))
                if not len(places):
                    continue
                order = np.argsort(hashes[places], kind="stable")
                places = places[order]
                begins = np.flatnonzero(np.r_[True, np.diff(hashes[places]) != 0])
                columns = [as_bytes(flat, places[begins], width), pa.array(np.diff(np.r_[begins, len(places)]))]
                for beside in (places - 1, places + width):
                    words = flat[np.minimum(beside, len(flat) - 1)]  # a text ends with a break
                    same = np.minimum.reduceat(words, begins) == np.maximum.reduceat(words, begins)
                    columns.append(pa.array(np.where(same, words[begins], 0).astype(np.uint64).view(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["phrase", "n", "before", "behind"])

    found = corpus.mapInArrow(look, "phrase binary, n long, before long, behind long").groupBy("phrase")

    def constant(word: str) -> Column:
        return (F.min(word) == F.max(word)) & (F.min(word) != 0)

    seen = found.agg(F.sum("n").alias("n"), (constant("before") | constant("behind")).alias("enclosed"))
    return seen.join(phrases, "phrase", "left_semi")


def part(phrase: str, first: Column | int, words: Column | int) -> Column:
    """`words` words of a phrase from word `first` on."""
    return F.substring(phrase, F.lit(first) * ID_BYTES + 1, F.lit(words) * ID_BYTES)


def weakest_cut(found: DataFrame, counts: DataFrame, width: int) -> DataFrame:
    """Scores phrases (`lang`, `total`, `phrase`, `a`) by their weakest cut, ties to the shortest first part."""
    cuts = found.withColumn("cut", F.explode(F.array(*map(F.lit, range(1, width)))))
    ends = cuts.withColumn("first", part("phrase", 0, F.col("cut"))).withColumn("rest", part("phrase", F.col("cut"), width - F.col("cut")))
    for side, name in (("first", "l"), ("rest", "r")):
        ends = ends.join(counts.select(F.col("phrase").alias(side), F.col("n").alias(name)), side)
    score = F.expr("(1000BD * cast(a AS decimal(15, 0)) * cast(total AS decimal(18, 0))) div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    return ends.groupBy("lang", "total", "phrase", "a").agg(best).select("lang", "total", "phrase", "a", "best.l", "best.r", "best.score")


def reaching(scored: DataFrame, limits: DataFrame | None) -> DataFrame:
    """Phrases whose score is not below the limit of their language, if it has one."""
    if limits is None:
        return scored
    close = scored.join(limits.select("lang", "limit"), "lang", "left")
    return close.where("limit IS NULL OR score >= limit").select(scored.columns)


def best_free(spark: SparkSession, corpus: DataFrame, scored: DataFrame, width: int, top: int) -> DataFrame:
    """Each language's `top` phrases by score, with all ties of the last, that occur outside one longer phrase.

    Those not yet known to be `free` have `width` words. They are looked up in the texts from
    the best one on, in growing portions, until no other can come in.
    """
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reach = FIRST_PORTION * top
    while True:
        scored = stored(spark, scored.withColumn("place", place), "best-phrases")
        if scored.where(F.col("place") <= top).where("NOT free").isEmpty():
            return scored.where(F.col("place") <= top).drop("place")
        wanted = scored.where(F.col("place") <= reach).where("NOT free").select("phrase")
        seen = observe(spark, corpus, wanted, [width]).select("phrase", "enclosed")
        looked = scored.drop("place").join(seen, "phrase", "left").where("enclosed IS NULL OR NOT enclosed")
        scored = looked.withColumn("free", F.col("free") | F.col("enclosed").isNotNull()).drop("enclosed")
        reach *= PORTION_GROWTH


def collocations(
    spark: SparkSession, documents: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT, longest: int = LONGEST
) -> DataFrame:
    """Each language's `top` phrases: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r the two parts of its weakest cut, n all words of the
    language. Phrases that never occur outside one longer phrase are left out.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = stored(spark, count_words(texts).where(f"n >= {least_count} OR word IS NULL"), "words")
    totals = counted.where("word IS NULL").select("lang", F.col("n").alias("total"))
    words = counted.where("word IS NOT NULL").join(totals, "lang").select(F.col("id").alias("phrase"), "lang", "word", "n", "total")
    words = stored(spark, words, "frequent-words")

    frequent = spark.sparkContext.broadcast(phrase_table(words))  # fixed size
    corpus = stored(spark, encode(texts, frequent), "frequent-text")

    first = words.select(F.col("phrase").alias("first"), "lang", "total", F.col("n").alias("often"))
    counts, scored, limits, tables, pairs = words.select("phrase", "n"), None, None, [], None
    for width in range(2, longest + 1):
        some = count_phrases(corpus, width, tables).where(f"n >= {least_count}")
        found = stored(spark, some.withColumnRenamed("n", "a"), "phrases")
        if found.isEmpty():
            break
        counts = counts.union(found)
        known = found.withColumn("first", part("phrase", 0, 1)).join(first, "first")
        own = weakest_cut(known, counts, width)
        # words and pairs are all counted; longer ends may belong to prefixes that were not grown
        at = range(1, width - 2)
        if at:  # cuts with such an end can only lower a score
            likely = stored(spark, reaching(own, limits), "likely-phrases")
            ends = likely.select(F.explode(F.array(*[part("phrase", i, width - i) for i in at])).alias("phrase")).distinct()
            wanted = ends.join(counts, "phrase", "left_anti")
            seen = stored(spark, observe(spark, corpus, wanted, [width - i for i in at]), "observed")
            counts = counts.union(seen.select("phrase", "n"))
            own = weakest_cut(likely.select("lang", "total", "phrase", "a"), counts, width)

        own = reaching(own, limits).withColumn("free", F.lit(width == longest))
        scored = best_free(spark, corpus, own if scored is None else scored.unionByName(own), width, top)
        limits = scored.groupBy("lang").agg(F.min("score").alias("limit"), F.count("*").alias("n")).where(F.col("n") >= top)
        if width < longest:
            hopeful = reaching(known.withColumn("score", F.expr("(1000BD * total) div often")), limits)
            # a phrase grows from a hopeful prefix, and its last two words must be frequent too
            pairs = pairs or spark.sparkContext.broadcast(phrase_table(found))
            tables = [(width, spark.sparkContext.broadcast(phrase_table(hopeful)), 0), (2, pairs, width - 1)]
    if scored is None:
        return spark.createDataFrame([], RESULT)
    return ranked(scored, words, top)


def ranked(scored: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language as text; equal ones by the bytes of their text."""
    order = [F.desc("score"), F.desc("a")]
    close = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    size = (F.octet_length("phrase") / ID_BYTES).cast("int")
    parts = close.select("*", F.posexplode(F.transform(F.sequence(F.lit(0), size - 1), lambda i: part("phrase", i, 1))).alias("at", "id"))
    named = parts.join(words.select(F.col("phrase").alias("id"), "word"), "id").groupBy("lang", "phrase", "a", "l", "r", "total", "score")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    texts = named.agg(text.alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text")).cast("long")
    rows = texts.withColumn("rank", place).where(F.col("rank") <= top)
    return rows.select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", F.col("total").alias("n"), "score")
