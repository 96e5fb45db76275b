"""Networks, near-miss matching, sketches and samples against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ludoscope.plans import estimates, fuzzy, fuzzy_sql, networks, reports, sales
from tests.conftest import data_dir, duckdb_rows, normalise


def lev(a, b):
    """Levenshtein distance over code points."""
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_matches_equal_brute_force(spark):
    words = ["abcdefg", "abcdefh", "abcdxfg", "xbcdefgh", "abcdefgij", "zzzzzzz", "abcde", "bcdefg",
             "café au lait", "cafe au lait", "cafés au laits"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = {(r["l"], r["r"], r["distance"]) for r in fuzzy.near_matches(df, df).collect()}
    want = {(a, b, lev(a, b)) for a in words for b in words if a != b and lev(a, b) <= 2}
    assert got == want


def test_titles_that_share_a_third_are_not_compared(spark):
    rng = random.Random(3)
    left, right = ([("the garden " + "".join(rng.choices("abcdefghij", k=19)),) for _ in range(300)] for _ in range(2))
    right.append((left[0][0] + "s",))
    pairs = fuzzy.candidates(spark.createDataFrame(left, "s string"), spark.createDataFrame(right, "s string"))
    assert 0 < pairs.count() < 300


def test_titles_that_share_beginning_and_end_are_not_compared(spark):
    rng = random.Random(4)
    left, right = ([("the garden" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=16)) + "night tale",)
                    for _ in range(300)] for _ in range(2))
    right.append((left[0][0][1:],))
    pairs = fuzzy.candidates(spark.createDataFrame(left, "s string"), spark.createDataFrame(right, "s string"))
    assert 0 < pairs.count() < 300


def test_near_matches_find_edits_anywhere(spark):
    rng = random.Random(5)

    def edited(text: str) -> str:
        for _ in range(2):
            at, new = rng.randint(0, len(text)), rng.choice(["", "x", "ab"])
            text = text[:at] + new[:1] + text[at + rng.randint(0, 1):]
        return text
    left = sorted({"".join(rng.choices("ab c", k=rng.randint(1, 14))) for _ in range(150)})
    right = sorted({edited(t) for t in left for _ in range(3)})
    got = {tuple(r) for r in fuzzy.near_matches(spark.createDataFrame([(t,) for t in left], "s string"),
                                                spark.createDataFrame([(t,) for t in right], "s string")).collect()}
    assert got == {(a, b, lev(a, b)) for a in left for b in right if a != b and lev(a, b) <= 2}


def test_fuzzy_title_match_equals_reference_sql(spark):
    root = data_dir("sf0.01")
    got = normalise(fuzzy.fuzzy_title_match_query(spark, root).collect())
    _, cands = duckdb_rows(fuzzy_sql.FUZZY_TITLE_CANDIDATES_SQL, root, ["sales_rows", "game_records"])
    want = [(s, g, c, lev(l, r)) for s, g, c, l, r in cands if lev(l, r) <= 2]
    assert got and got == normalise(want)


def test_studio_components_equal_union_find(spark):
    stg = sales.stg_sales(spark, data_dir("sf0.01"))
    got = {r["studio"]: (r["component"], r["size"]) for r in networks.studio_components(stg).collect()}
    rows = stg.select("publisher", "developer").collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for p, d in rows:
        for v in (p, d):
            if v:
                parent.setdefault(v, v)
        if p and d:
            a, b = find(p), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def test_pagerank_solves_its_equation(spark):
    # Two groups of linked nodes and two nodes without links.
    weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("d", "e"): 5}
    names = list("abcdefg")
    w = np.zeros((7, 7))
    for (x, y), n in weights.items():
        w[names.index(x), names.index(y)] = w[names.index(y), names.index(x)] = n
    out = w.sum(axis=1, keepdims=True)
    steps = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / 7)
    want = np.linalg.solve(np.eye(7) - 0.85 * steps.T, np.full(7, 0.15 / 7))
    edges = spark.createDataFrame([(x, y, n) for (a, b), n in weights.items() for x, y in ((a, b), (b, a))],
                                  "src string, dst string, weight bigint")
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r["node"]: r["score"] for r in networks.pagerank(nodes, edges).collect()}
    assert np.allclose([got[n] for n in names], want, atol=1e-9)


def test_platform_rank_uses_shared_title_counts(spark):
    rows = [("A", "P1"), ("A", "P2"), ("B", "P1"), ("B", "P2"), ("B", "P3"), ("C", "P4")]
    fct = spark.createDataFrame(rows, "game_name string, platform_code string")
    weights = {(r["src"], r["dst"]): r["weight"] for r in networks.shared_titles(fct).collect()}
    assert weights == {("P1", "P2"): 2, ("P2", "P1"): 2, ("P1", "P3"): 1, ("P3", "P1"): 1,
                       ("P2", "P3"): 1, ("P3", "P2"): 1}
    ranked = networks.platform_title_rank(fct).collect()
    assert math.isclose(sum(r["score"] for r in ranked), 1.0)
    assert [r["platform_code"] for r in ranked][:2] == ["P1", "P2"]


def test_sketches_within_their_bounds(spark):
    m = reports.SalesMarts(spark, data_dir("sf0.01"))
    est = {r["platform_code"]: r["distinct_titles"]
           for r in estimates.approx_distinct_titles(m.fct).collect()}
    exact = {r["platform_code"]: r["n"] for r in
             m.fct.groupBy("platform_code").agg(F.count_distinct("game_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = estimates.approx_sales_quantiles(m.fct).collect()
    values: dict = {}
    for r in m.fct.where("global_sales IS NOT NULL").select("genre_name", "global_sales").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in q:
        vs = values[r["genre_name"]]
        n = len(vs)
        assert r["n"] == n
        for qq, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vs
            assert sum(x < v for x in vs) <= (qq + 0.01) * n
            assert sum(x <= v for x in vs) >= (qq - 0.01) * n


def test_sample_is_stratified_and_repeatable(spark):
    fct = sales.fct_sales(spark, data_dir("sf0.01"))
    f = 0.1
    a = estimates.stratified_sample(fct, f, seed=3)
    b = estimates.stratified_sample(fct.repartition(5), f, seed=3)
    assert normalise(a.collect()) == normalise(b.collect())
    counts = {r[0]: r[1] for r in fct.groupBy("platform_code").count().collect()}
    drawn = {r[0]: r[1] for r in a.groupBy("platform_code").count().collect()}
    for k, n in counts.items():
        assert abs(drawn.get(k, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
