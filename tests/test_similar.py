"""Similar games on a few made-up games."""

from __future__ import annotations

from itertools import combinations
import random

from ludoscope.plans.similar import similar_games

SCHEMA = ("game_id string, game_name string, ratings_count bigint, "
          "genres array<string>, platforms array<string>")


def by_hand(games, shown):
    labels = {g[0]: {("g", v) for v in g[3] or [] if v is not None} | {("p", v) for v in g[4] or [] if v is not None}
              for g in games}
    out = []
    for g in games:
        near = []
        for o in games:
            common = len(labels[g[0]] & labels[o[0]])
            if o[0] != g[0] and common:
                score = common / len(labels[g[0]] | labels[o[0]])
                near.append((-score, o[2] is None, -(o[2] or 0), o[0], o[1]))
        out += [(g[0], i + 1, n[3], n[4], -n[0]) for i, n in enumerate(sorted(near)[:shown])]
    return sorted(out)


def test_equals_comparing_all_pairs_with_long_lists_too(spark):
    rng = random.Random(5)
    pools = [list(c) for n in range(5) for c in combinations(["Action", "Puzzle", "PC", "Racing"], n)]
    games = [(f"{n:03}", f"Game {n}", rng.choice([None, 0, 3, 3, 9]), rng.choice(pools + [None, ["PC", None, "PC"]]),
              rng.choice([[], None, ["PC"], ["PC", "Web"], ["Web", "Web"]])) for n in range(120)]
    df = spark.createDataFrame(games, SCHEMA)
    for longest in (12, 2):
        got = sorted(tuple(r) for r in similar_games(df, shown=4, longest=longest).collect())
        assert got == by_hand(games, 4)


def test_no_games(spark):
    assert similar_games(spark.createDataFrame([], SCHEMA)).collect() == []


def test_subsets_of_labels_are_not_broadcast(spark, capsys):
    games = spark.createDataFrame([("1", "One", 3, ["Action"], ["PC"]), ("2", "Two", 4, ["Action"], ["Web"])], SCHEMA)
    similar_games(games).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert not [line for line in joins if "Broadcast" in line and ("shared#" in line or "label#" in line)]
    assert [line for line in joins if "SortMergeJoin [shared#" in line]
