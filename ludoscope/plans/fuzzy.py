"""Near-miss title matches between sales and catalogue (edit distance <= 2).

Comparing every sales title with every catalogue title does not scale, so
candidates come from an exact filter (after the partition scheme of Pass-Join,
Li et al., VLDB 2011): cut a title into k + 4 segments; k edits fall into at most k of
them and leave the rest as it was, each piece shifted by the edits before
it. An equi-join on the length and all that is left without k segments therefore finds
every candidate pair. For two edits that is two thirds of a title, so titles that share a
common beginning, ending or both are not compared. Only hashes are shuffled; candidates are
then verified with Spark's bounded ``levenshtein``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions.text import loose_title
from ludoscope.plans import catalog, sales
from ludoscope.session import stored

MAX_DISTANCE = 2
MIN_LENGTH = 5
#: Segments of a title that are left as they were, however the edits fall.
SPARED = 4


def _ways(k: int) -> list[tuple[int, ...]]:
    """How ``k`` edits can spare the other segments: the ``k`` segments left out, then the shift after each.

    Every run of left-out segments need hold no more edits than segments: further edits in
    one segment are counted for its neighbours. So what follows a run is shifted by its length at most.
    """
    def shifts(out: tuple[int, ...], run: int, before: int) -> list[tuple[int, ...]]:
        if len(out) > 1 and out[1] == out[0] + 1:  # nothing stands between the two
            return [(0, *rest) for rest in shifts(out[1:], run + 1, before)]
        after = range(before - run, before + run + 1)
        return [(a, *rest) for a in after for rest in (shifts(out[1:], 1, a) if len(out) > 1 else [()])]
    return [out + way for out in combinations(range(k + SPARED), k) for way in shifts(out, 1, 0)]


def _keys(texts: DataFrame, name: str, k: int, ways: list[tuple[int, ...]]) -> DataFrame:
    """(``name``, key) for each way: hashes of a text ``s`` and of what it keeps without the left-out segments.

    The segments are those of the unedited text, which is shorter by the last shift.
    """
    names = [*[f"out{i}" for i in range(k)], *[f"shift{i}" for i in range(k)]]
    each = F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, way)]) for way in ways]))
    length, parts = F.length("s") - F.col(names[-1]), k + SPARED

    def start(i: Column) -> Column:
        """Where segment ``i`` starts; the last ``length % parts`` segments are longer by one."""
        return i * F.floor(length / parts).cast("int") + F.greatest(F.lit(0), i - parts + length % parts)

    starts = [F.lit(0), *[start(F.col(n) + 1) for n in names[:k]]]
    ends = [*[start(F.col(n)) for n in names[:k]], length]
    pieces = [F.substring("s", first + shift + 1, end - first)
              for first, end, shift in zip(starts, ends, [F.lit(0), *map(F.col, names[k:])])]
    return texts.select("s", each).where(length >= 0) \
        .select(F.xxhash64("s").alias(name), F.xxhash64(length, *names[:k], *pieces).alias("key"))


def candidates(left: DataFrame, right: DataFrame, k: int = MAX_DISTANCE) -> DataFrame:
    """Hashes (l, r) of texts that are equal but for ``k`` segments: all within edit distance ``k`` and few others."""
    plain = [(*out, *[0] * k) for out in combinations(range(k + SPARED), k)]
    return _keys(left, "l", k, plain).join(_keys(right, "r", k, _ways(k)).hint("merge"), "key") \
        .select("l", "r").distinct()


def near_matches(left: DataFrame, right: DataFrame, k: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (l, r) of distinct strings within edit distance ``k``, with the distance.

    ``left`` and ``right`` each have one string column ``s`` (distinct values). ``right``
    should be the smaller one, as more is looked up for each of its strings.
    """
    left, right = stored(left, "left-texts"), stored(right, "right-texts")
    pairs = candidates(left, right, k).withColumnsRenamed({"l": "_l", "r": "_r"})
    return pairs.join(left.select(F.xxhash64("s").alias("_l"), F.col("s").alias("l")), "_l") \
        .join(right.select(F.xxhash64("s").alias("_r"), F.col("s").alias("r")), "_r").where("l != r") \
        .select("l", "r", F.levenshtein("l", "r", k).alias("distance")) \
        .where(F.col("distance").between(0, k))


def fuzzy_title_match(stg_sales: DataFrame, stg_catalog: DataFrame,
                      k: int = MAX_DISTANCE, min_length: int = MIN_LENGTH) -> DataFrame:
    """Sales titles and catalogue games whose loose titles differ by 1..k edits."""
    s_names = stg_sales.select(F.col("game_name").alias("sales_name")).distinct() \
        .withColumn("s", loose_title("sales_name")).where(F.length("s") >= min_length)
    c_games = stg_catalog.select(F.col("game_id").alias("catalog_game_id"),
                                 F.col("game_name").alias("catalog_name")) \
        .withColumn("s", loose_title("catalog_name")).where(F.length("s") >= min_length)
    matches = near_matches(s_names.select("s").distinct(), c_games.select("s").distinct(), k)
    return matches.join(s_names.withColumnRenamed("s", "l"), "l") \
        .join(c_games.withColumnRenamed("s", "r"), "r") \
        .select("sales_name", "catalog_game_id", "catalog_name", F.col("distance").cast("int"))


def fuzzy_title_match_query(spark: SparkSession, root: str) -> DataFrame:
    return fuzzy_title_match(sales.stg_sales(spark, root), catalog.stg_catalog(spark, root))
