"""Hard negatives against a plain search. The vectors are made up."""

import math
import random

from pyspark.sql import functions as F

from loanbook.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, is_anchor):
    """Each anchor compared with every row, each window searched on its own."""
    vectors = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, label, v in {(i, label, tuple(v)) for i, label, v in vectors if is_anchor(i)}:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in vectors)
        for positive, j, _ in [x for x in scored if x[2] and x[1] != i][:5]:
            window = [(s, k) for s, k, same in scored if not same and -30 * positive <= -100 * s <= -90 * positive][:10]
            out += [(i, j, rank, k, -positive, -s) for rank, (s, k) in enumerate(window, 1)]
    return sorted(out)


def made_rows(n, scale=1.0):
    draw = random.Random(6)
    centres = [[draw.gauss(0, scale) for _ in range(6)] for _ in range(4)]

    def vector(label):
        return [float(f"{x + draw.gauss(0, scale):.3g}") for x in centres[label]]

    rows = [(i, vector(i % 4), draw.randrange(4), "x") for i in range(n)]
    ties = [(n + i, rows[10][1], i % 3, None) for i in range(40)]
    odd = [(None, rows[0][1], 1, ""), (7000, None, 1, ""), (7001, rows[0][1], None, ""), (7010, [1.0, None] * 3, 1, "")]
    odd += [(7020, [math.nan] * 6, 1, ""), (7030, [math.inf] * 6, 1, ""), (7040, [1.0, 2.0], 1, ""), (7050, [], 1, "")]
    return rows + ties + odd + rows[5:9]


def float32(rows):
    import numpy as np

    return [(i, v and [x if x is None else float(np.float32(x)) for x in v], label, s) for i, v, label, s in rows]


def test_windows_equal_a_plain_search(spark, monkeypatch):
    for block, held in ((4096, 2_000_000), (7, 300)):
        monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
        monkeypatch.setattr(negatives, "HELD_SCORES", held)
        rows = float32(made_rows(600))
        table = spark.createDataFrame(rows, SCHEMA).repartition(5)
        found = negatives.hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
        assert sorted(tuple(r) for r in found.collect()) == expected(rows, lambda i: i % 10 == 0)


def test_scores_beyond_floating_point_are_exact(spark):
    rows = float32(made_rows(60, scale=300_000.0))
    found = negatives.hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    result = sorted(tuple(r) for r in found.collect())
    assert result == expected(rows, lambda i: i % 10 == 0) and max(r[4] for r in result) > 2**53


def test_without_rows_anchors_or_negatives(spark):
    table = spark.createDataFrame(float32(made_rows(20)), SCHEMA)
    assert negatives.hard_negatives(spark, table.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(spark, table, F.lit(False)).count() == 0
    assert negatives.hard_negatives(spark, table.withColumn("label", F.lit(1)), F.lit(True)).count() == 0
