"""Learned models meet their quality bars on held-out rows."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ludoscope.plans import learning, sales
from tests.conftest import data_dir


def auc(score, label) -> float:
    s = pd.Series(score).fillna(-math.inf)
    ranks = s.rank(method="average")
    pos = label == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_models_beat_their_baselines(spark):
    fct = sales.fct_sales(spark, data_dir("sf0.01"))
    test = fct.where(F.col("global_sales").isNotNull() & F.col("release_year").between(2014, 2016)) \
        .select("game_name", "platform_code", "global_sales", "critic_score").toPandas()
    hits = test.merge(learning.hit_prediction(fct).toPandas(), on=["game_name", "platform_code"])
    assert len(hits) == len(test)
    assert hits.probability.between(0, 1).all()
    y = (hits.global_sales >= 1.0).astype(int).reset_index(drop=True)
    assert auc(hits.probability.reset_index(drop=True), y) >= \
        auc(hits.critic_score.reset_index(drop=True), y) - 0.02
    reg = test.merge(learning.sales_from_scores(fct).toPandas(), on=["game_name", "platform_code"])
    mean_y = fct.where(F.col("global_sales").isNotNull() & (F.col("release_year") <= 2013)) \
        .select(F.avg(F.log1p("global_sales"))).first()[0]
    truth = reg.global_sales.map(math.log1p)
    rmse = ((reg.predicted_log_sales - truth) ** 2).mean() ** 0.5
    assert rmse <= ((mean_y - truth) ** 2).mean() ** 0.5


def test_hits_are_predicted_in_a_session_that_observed_a_table(spark):
    spark.range(1).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    fct = spark.createDataFrame(
        [(f"Game {n}", "PC", "a" if n % 2 else None, 2000 + n, 50.0 + n, 10.0, 7.5, 20.0, float(n % 3)) for n in range(17)],
        "game_name string, platform_code string, genre_id string, release_year int, critic_score double, "
        "critic_count double, user_score double, user_count double, global_sales double")
    assert {r["game_name"] for r in learning.hit_prediction(fct).collect()} == {"Game 14", "Game 15", "Game 16"}


def test_genre_imputation_predicts_seen_genres(spark):
    stg = sales.stg_all_sales(spark, data_dir("sf0.01"))
    out = learning.genre_imputation(stg)
    labelled = stg.where(F.col("genre") != "")
    train = labelled.where(~F.col("game_platform_id").endswith("0"))
    seen = {r[0] for r in train.select("genre").distinct().collect()}
    rows = out.collect()
    assert {r["predicted_genre"] for r in rows} <= seen
    expected = stg.where(~F.coalesce(F.col("genre") != "", F.lit(False))
                         | F.col("game_platform_id").endswith("0")).count()
    assert len(rows) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_genre_imputation_beats_the_most_common_genre(spark, scale):
    stg = sales.stg_all_sales(spark, data_dir(scale))
    truth = stg.where(F.col("genre") != "").select("game_name", "platform", "genre", "game_platform_id").toPandas()
    held = truth.game_platform_id.str.endswith("0")
    mode = truth[~held].genre.value_counts().idxmax()
    got = learning.genre_imputation(stg).where("is_validation").toPandas() \
        .merge(truth[held], on=["game_name", "platform"])
    assert (got.predicted_genre == got.genre).mean() >= 1.2 * (got.genre == mode).mean()
