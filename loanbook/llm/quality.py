"""Quality rules over documents: repetition inside a text, and lines that recur across documents.

A line is normalised and hashed. Lines that more than a tenth of a host's different
texts share, and more than `line_limit` of them, are boilerplate: they are removed, and a document is
rejected when too little of it is left. Exact copies of a text count once, so a
copied article isn't boilerplate. All of it runs as Spark expressions; only
line hashes are shuffled, never texts.

A null or empty text has no words and is rejected; a null host is a host of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_SHARE_LEFT = 0.5
#: Boilerplate is in a larger share of a host's texts than this, and in more texts than the limit.
LINE_SHARE = 0.1
LINE_LIMIT = 10


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def line_hash(line: Column) -> Column:
    """Lines equal but for case and surrounding blanks have one hash."""
    return F.xxhash64(F.lower(F.trim(line)))


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and drops the text.

    n_repeat_words counts the words inside three-word windows found twice or
    more. The windows are sorted together with their positions, so equal ones
    are neighbours: a text of n words takes n log n steps.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    found = documents.select(
        *others,
        words_of(text).alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    counted = found.select(
        *others,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_lines", lambda x: F.struct(line_hash(x).alias("hash"), F.size(words_of(x)).alias("words"))).alias("lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hash"),
    )
    windows = F.greatest(F.size("_hash") - 2, F.lit(0))
    first, second, third = (F.slice("_hash", F.lit(i), windows).alias(c) for i, c in ((1, "a"), (2, "b"), (3, "c")))
    at = F.slice(F.sequence(F.lit(0), windows), F.lit(1), windows).alias("at")
    ordered = counted.withColumn("_sorted", F.sort_array(F.arrays_zip(first, second, third, at))).drop("_hash")

    def same(x: Column, y: Column) -> Column:
        return (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"])

    twice = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i - 1)) | same(x, F.get("_sorted", i + 1)))
    starts = ordered.withColumn("_starts", F.when(F.size("_sorted") > 1, F.sort_array(F.transform(twice, lambda x: x["at"]))))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda done, at: F.struct((done["n"] + F.least(at - done["last"], F.lit(3))).alias("n"), at.alias("last")),
        lambda done: done["n"],
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_sorted", "_starts")


def judge_quality(spark: SparkSession, documents: DataFrame, host: str = "source", line_limit: int = LINE_LIMIT) -> DataFrame:
    """Statistics, `boilerplate` (hashes of recurring lines), `base_failed` and `kept`, one row per document.

    Repeated rows are judged one by one. The statistics are stored once in the
    shared work folder, since line counts and verdicts both need them.
    """
    folder = new_work_dir(spark, "text-statistics")
    columns = [c for c in documents.columns if c != "text"]
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    marked = documents.withColumns({"_row": F.monotonically_increasing_id(), "_text": text_hash})
    with_text_statistics(marked).write.parquet(folder)
    stored = spark.read.parquet(folder)

    site = F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("_host")
    sizes = stored.select(site, "_text").distinct().groupBy("_host").agg(F.count("*").alias("_texts"))
    lines = stored.select("_row", "_text", site, F.explode("lines").alias("line"))
    lines = lines.select("_row", "_text", "_host", "line.hash", "line.words")
    texts = lines.select("_host", "hash", "_text").distinct()
    frequent = texts.groupBy("_host", "hash").count().where(F.col("count") > line_limit)
    recurring = frequent.join(sizes, "_host").where(F.col("count") > LINE_SHARE * F.col("_texts")).select("_host", "hash")
    removed = (
        lines.join(recurring, ["_host", "hash"])
        .groupBy("_row")
        .agg(F.sum("words").alias("_removed"), F.collect_set("hash").alias("boilerplate"))
    )
    left = F.col("n_words") - F.coalesce("_removed", F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return stored.join(removed, "_row", "left").select(
        *(F.col(f"`{c}`") for c in columns),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "boilerplate"),
        left.alias("n_words_left"),
        failed.alias("base_failed"),
        (~failed & (left >= LEAST_SHARE_LEFT * F.col("n_words"))).alias("kept"),
    )


def without_lines(text: Column, boilerplate: Column) -> Column:
    """The text without the lines whose hashes are in `boilerplate`."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(F.coalesce(boilerplate, F.array()), line_hash(line)))
    return F.array_join(kept, "\n")
