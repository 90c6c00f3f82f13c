"""Phrase mining against a plain count of all phrases. The texts are made up."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from loanbook.llm import phrases


def expected(rows, top, least, longest=5):
    """The same result from counts of every phrase, without growing or bounds."""
    count, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    own = count.setdefault(lang, Counter())
                    own[tuple(words[i : i + k])] += 1
    out = []
    for lang, f in count.items():
        n = total[lang]
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        enclosed = {
            p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in enclosed:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["The", "of", "é", "É", "a", "new\xa0", "york", "city", "\x1c", "x", *(f"w{i}" for i in range(60))]
    fixed = ["New York City hall", "a a a", "one of the few", "rare bird", "a  tale\tof two cities"]
    marks = [" ", " ", " ", " ", " ", ", ", ".\n", "\t"]

    def text(n):
        return "".join(draw.choice(fixed if draw.random() < 0.3 else words) + draw.choice(marks) for _ in range(n))

    made = [(draw.choice(["en", "en", "de", None]), text(draw.randrange(60))) for _ in range(500)]
    return [*made, ("en", None), (None, ""), ("fr", "  ,"), ("en", made[0][1]), ("en", text(20_000))]


@pytest.mark.parametrize("top, longest", [(3, 5), (25, 5), (2000, 5), (2000, 3), (2000, 2)])
def test_phrases_equal_a_full_count(spark, rows, top, longest):
    documents = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, text string, phrase long").repartition(5)
    found = phrases.collocations(spark, documents, top=top, least_count=12, longest=longest)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, top, 12, longest)


def test_only_the_best_phrases_are_looked_up_again(spark, monkeypatch):
    """Of 400 pairs that always stand alone, the rarest have the best scores."""
    looked, observe = [], phrases.observe

    def counted(spark, corpus, wanted, widths):
        looked.append(wanted.count())
        return observe(spark, corpus, wanted, widths)

    monkeypatch.setattr(phrases, "observe", counted)
    rows = [("en", f"a{i} b{i}. " * (3 + i % 50)) for i in range(400)]
    found = phrases.collocations(spark, spark.createDataFrame(rows, "lang string, text string"), top=5, least_count=3)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 5, 3)
    assert 0 < sum(looked) < 100


def test_no_documents_and_no_frequent_phrase(spark):
    documents = spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")
    assert phrases.collocations(spark, documents).count() == 0
    assert phrases.collocations(spark, documents.limit(0)).columns[:3] == ["lang", "rank", "phrase"]


def test_scores_of_large_counts_are_exact(spark):
    """Counts whose product passes 64 bits."""
    a, total, left, right = 3 * 10**12 + 1, 10**15 + 7, 4 * 10**12 + 3, 5 * 10**12 + 9
    found = spark.createDataFrame([("en", total, bytearray(b"1" * 8 + b"2" * 8), a)], "lang string, total long, phrase binary, a long")
    counts = spark.createDataFrame([(bytearray(b"1" * 8), left), (bytearray(b"2" * 8), right)], "phrase binary, n long")
    assert phrases.weakest_cut(found, counts, 2).first().score == 1000 * a * total // (left * right)


def test_running_text_of_a_long_batch_comes_in_parts():
    words = pa.array([[1] * 100] * 20_000, pa.list_(pa.int64()))
    parts = list(phrases.running_text([pa.RecordBatch.from_arrays([words], ["words"])]))
    assert sum(int(x.sum()) for x in parts) == 2_000_000 and max(map(len, parts)) < 1_000_000
