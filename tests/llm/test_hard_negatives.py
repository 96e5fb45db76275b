"""Hard negatives against a plain search over small made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from ludoscope.llm.hard_negatives import hard_negatives


def plain_search(rows, every):
    """All results by comparing each anchor with every row."""
    kept = {}
    for i, label, vector in sorted(
            (r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2]))):
        kept.setdefault(i, (label, [math.floor(256 * x) for x in vector]))

    def score(a, b):
        return sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    out = []
    for a in (i for i in kept if i % every == 0):
        ranked = sorted(((-score(a, i), i) for i in kept))
        positives = [r for r in ranked if kept[r[1]][0] == kept[a][0] and r[1] != a][:5]
        for p, positive in positives:
            fit = [r for r in ranked if kept[r[1]][0] != kept[a][0] and -30 * p <= -100 * r[0] <= -90 * p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit[:10], 1)]
    return sorted(out)


def found(spark, rows, every=5):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("block", F.lit("x"))
    return sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % every == 0).collect())


def test_equals_plain_search(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(3)]
    rows = [(i, i % 3, [float(round(c + rng.gauss(0, 1), 2)) for c in centres[i % 3]]) for i in range(300)]
    rows = [(i, label, [x / 4 for x in map(lambda x: round(x * 64) / 16, v)]) for i, label, v in rows]
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(12)]  # equal scores go by id
    rows += [(400, 0, [0.5]), (401, 1, []), (405, 2, [0.0] * 12)]  # short, empty and zero vectors
    rows += [(5, 2, [9.0] * 12), rows[10]]  # repeated ids
    rows += [(500, None, [1.0]), (505, 1, None), (510, 1, [1.0, None]), (515, 1, [float("nan")]),
             (520, 1, [float("inf")]), (None, 1, [1.0])]
    got = found(spark, rows)
    assert len(got) > 1000
    assert got == plain_search(rows, 5)


def test_no_rows_and_one_label(spark):
    assert found(spark, []) == []
    assert found(spark, [(i, 1, [1.0, float(i)]) for i in range(20)]) == []
