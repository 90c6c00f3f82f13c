"""Runnable jobs of the text operators, each `job(spark, source_dir)`.

The folder holds documents, labels, pages and benchmark as Parquet. The folder
of tokenizer files is a parameter that defaults to TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import copies, decontamination, html, packing, phrases, pii, quality, similarity, substrings, tokens, toxicity, urls
from loanbook.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
BASE_KINDS = ("email", "ip", "card", "phone")
TOKEN_LIMIT = 512
#: The site list of the page filter.
SITE_RULES = (
    urls.ListedRule("allow", "org/"),
    urls.ListedRule("block", "example.org/es/"),
    urls.ListedRule("block", "example.org/en/1"),
    urls.ListedRule("allow", "com/fr/"),
    urls.ListedRule("block", "com/de/"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts of the base kinds, their digest, and all spans as text."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents).drop("text")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    based = found.withColumn("_base", F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS)))
    counts = [F.size(F.array_remove(F.transform("_base", lambda s: s["kind"] == kind), False)).cast("long") for kind in BASE_KINDS]
    digest = F.sha2(joined("_base"), 256).alias("base_sha256")
    named = [count.alias(f"n_{kind}") for kind, count in zip(BASE_KINDS, counts, strict=True)]
    return based.select("doc_id", *named, digest, joined("personal_data").alias("spans"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit."""
    documents = read_table(spark, source_dir, "documents")
    counted = documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        tokens.token_count(F.col("text"), tokenizer_file()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(read_table(spark, source_dir, "documents"), tokenizer_file())
    return packing.pack(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    judged = quality.judge_quality(spark, documents)
    return judged.drop("source", "boilerplate")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by its URL; a page shares its number with the labelled document."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    labels = read_table(spark, source_dir, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return urls.judge_urls(pages, labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")), SITE_RULES).drop("url")


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by a checksum of their number, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.fit(spark, documents, labels)
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.score_texts(F.col("text"), model)["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", html.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose text it holds, with the alignment score."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(spark, documents, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by four-word shingles with a Jaccard similarity of 0.85 or more."""
    return similarity.near_duplicates(spark, read_table(spark, source_dir, "documents"), width=4, percent=85)


def unrepeated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, how many repeat an earlier passage, and the digest of the rest."""
    left = substrings.without_repeats(spark, read_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return phrases.collocations(spark, read_table(spark, source_dir, "documents"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    marked = copies.exact_copies(spark, f"{source_dir}/documents.parquet", new_work_dir(spark, "exact-copies"))
    return marked.withColumnRenamed("digest", "text_sha256")
