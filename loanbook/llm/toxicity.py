"""Toxic passages by maximum-scoring segments of token log-odds.

Each word has the log of its odds in toxic against clean labelled documents,
with a Dirichlet prior that pulls rare words to the overall rate. Words not met
often take the score of their first letters, which joins the forms of one stem.
All other words cost a little, so the best segments of a text are where toxic
words lie close together; one pass over the text finds them all.

How large a score arises by chance follows an extreme-value law: in a clean
text of n words, about n * exp(-rate * score) segments reach it. The surprise of
all significant segments together gives the document's evidence, which a
two-parameter logistic curve turns into a probability.

The model is fitted on at most `training_rows` labelled documents, the first by
a hash of their number; scoring covers every text whole. Null and empty texts
have no segments and get the lowest score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.text import use_short_batches
from loanbook.session import new_work_dir

TRAINING_ROWS = 20_000
STEM_CHARS = 4
#: Documents that must have a word or stem before it gets a score of its own.
LEAST_DOCUMENTS = 4
#: Strength of the Dirichlet prior, in documents at the overall rate.
PRIOR_DOCUMENTS = 1.0
LEAST_LOG_ODDS = 1.5
#: What a word without a score costs a segment.
COST = 0.02
WORDS = re.compile(r"\w+")
#: Words whose scores are remembered while a task scores its texts.
REMEMBERED = 200_000
RESULT = "score double, segments array<struct<start int, end int, score double>>"


def segments(places: list[int], scores: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, score) of a text whose words cost `cost` but at `places`.

    Linear in the number of scored words: each candidate keeps the total before
    and after it, and joins earlier ones while that raises its own score. It also
    keeps the nearest candidate with a lower total before it, so that a search
    jumps over all those in between.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, lower one
    total, last = 0.0, 0
    for at, score in zip(places, scores, strict=True):
        start, before = at, total - cost * (at - last)
        total, last = before + score, at + 1
        lower = len(found) - 1
        while lower >= 0 and found[lower][2] >= before:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < total:
            start, _, before, _, onward = found[lower]
            del found[lower:]
            lower = onward
        found.append((start, last, before, total, lower))
    return [(s, e, after - before) for s, e, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Scores of toxic words and stems, the chance rate of segment scores, and the logistic curve."""

    scores: dict[str, float]
    rate: float = 1.0
    slope: float = 1.0
    shift: float = -1.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def score_of(self, word: str) -> float:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        value = self.scores.get(word)
        if value is None:
            value = self.scores.get(word[:STEM_CHARS] + "*", 0.0)
        self.known[word] = value
        return value

    def passages(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The evidence of a text and its significant segments, in words."""
        words = WORDS.findall(text.lower())
        known = self.known
        values = [known[w] if w in known else self.score_of(w) for w in words]
        places = [i for i, v in enumerate(values) if v > 0]
        if not places:
            return 0.0, []
        level = np.log(len(words) + 1)
        surprise = [(s, e, self.rate * x - level) for s, e, x in segments(places, [values[i] for i in places])]
        kept = [x for x in surprise if x[2] > 0]
        return sum(x[2] for x in kept), kept

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.shift, -30, 30))))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve by damped Newton steps, with a weak pull towards a slope of 1."""
        x = np.c_[np.log1p(evidence), np.ones(len(evidence))]
        weak = np.array([0.1, 1e-3])

        def loss(beta: np.ndarray) -> float:
            z = x @ beta
            return float(np.sum(np.logaddexp(0, z) - toxic * z) + np.sum(weak * (beta - [1, 0]) ** 2) / 2)

        beta = np.array([1.0, -2.0])
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            gradient = x.T @ (p - toxic) + weak * (beta - [1, 0])
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(weak), gradient)
            size = 1.0
            while size > 1e-6 and loss(beta - size * step) > loss(beta):
                size /= 2
            beta = beta - size * step
            if np.abs(size * step).max() < 1e-6:
                break
        self.slope, self.shift = max(float(beta[0]), 1e-3), float(beta[1])


def word_odds(sample: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words and stems that lean towards toxic documents, with their log-odds and share of clean ones."""
    words = F.array_remove(F.array_distinct(F.split(F.lower("text"), r"(?U)\W+")), "")
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM_CHARS), lambda w: F.concat(F.left(w, F.lit(STEM_CHARS)), F.lit("*")))
    units = sample.select("toxic", F.explode(F.array_union(words, stems)).alias("unit"))
    counts = units.groupBy("unit").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    share = toxic / (toxic + clean)
    t = F.col("t") + PRIOR_DOCUMENTS * share
    c = F.col("n") - F.col("t") + PRIOR_DOCUMENTS * (1 - share)
    odds = F.log(t / toxic) - F.log(c / clean)
    # two standard errors less, so that a word counts as far as its number of documents supports it
    certain = odds - 2 * F.sqrt(1 / (t + 1) + 1 / (c + toxic / clean * t + 1))
    return counts.select("unit", certain.alias("score"), c.alias("clean")).where(F.col("score") >= LEAST_LOG_ODDS)


def fit(spark: SparkSession, documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from `labels` (doc_id, toxic 0 or 1) and the documents' texts.

    Exact copies of a text count once. What reaches the driver is bounded by
    `training_rows`. Without both labels the model finds nothing toxic.
    """
    use_short_batches(spark)
    folder = new_work_dir(spark, "toxicity-sample")
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(folder)  # at most training_rows
    stored = spark.read.schema("text string, toxic int").parquet(folder)
    sample = stored.groupBy("text").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({})
    rows = word_odds(sample, counts[1], counts[0]).collect()
    model = ToxicityModel({r["unit"]: r["score"] for r in rows})

    # the rate at which chance scores fall off: the mean of exp(rate * score) over clean words is 1
    words = sample.where("toxic = 0").select(F.sum(F.size(F.split("text", r"\s+")))).first()[0]
    score, often = np.array([(r["score"], r["clean"]) for r in rows if not r["unit"].endswith("*")] or [(1.0, 1.0)]).T
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = np.sum(often / words * np.exp(np.minimum(rate * score, 50))) + max(0.0, 1 - often.sum() / words) * np.exp(-rate * COST)
        low, high = (rate, high) if mean < 1 else (low, rate)
    model.rate = low

    evidence = score_texts(F.col("text"), model, raw=True)
    scored = sample.select("toxic", evidence["score"].alias("evidence")).toPandas()
    model.calibrate(scored.evidence.to_numpy(float), scored.toxic.to_numpy(float))
    return model


def score_texts(text: Column, model: ToxicityModel, raw: bool = False) -> Column:
    """`score` from 0 to 1 and the toxic `segments` (in words) of each text; raw: the evidence as score."""

    def rows(texts: Iterable[str]) -> Iterator[tuple]:
        for value in texts:
            evidence, found = model.passages(value)
            yield (evidence if raw else model.probability(evidence), found)

    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame(rows(texts), columns=["score", "segments"])
            out["segments"] = [[{"start": s, "end": e, "score": x} for s, e, x in found] for found in out.segments]
            yield out
        model.known.clear()

    return score(F.coalesce(text, F.lit("")))
