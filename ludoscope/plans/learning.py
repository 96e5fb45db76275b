"""Models learned from the marts with Spark ML.

Training runs distributed (Spark ML estimators aggregate gradients and
statistics across partitions); predictions are plain DataFrame columns.
Nulls are allowed in every feature: numeric features are imputed with the
training mean and get a "was missing" flag, categorical ones get their own
"unseen or missing" category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (Imputer, OneHotEncoder, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.operators.pick import ASC, DESC, first_per_key
from ludoscope.plans import catalog, sales
from ludoscope.plans.titles import title_family
from ludoscope.session import fresh_dir, stored

NUMERIC = ["critic_score", "critic_count", "user_score", "user_count", "release_year"]
# Publisher ids are many and mostly rare; one-hot encoded they overfit the
# training years, so the models use genre and platform as categories.
CATEGORICAL = ["genre_id", "platform_code"]
HIT_UNITS = 1.0          # a hit sells at least one million units
LAST_TRAIN_YEAR = 2013   # train on releases up to this year ...
TEST_YEARS = (2014, 2016)  # ... and evaluate on these later years
SEED = 7


def _features(df: DataFrame) -> DataFrame:
    """Numeric features as doubles with a missing flag each; categories as text."""
    return df.select(
        *[c for c in df.columns if c not in NUMERIC],
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC],
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(f"{c}_cat") for c in CATEGORICAL])


def _feature_stages() -> list:
    """Impute, index and one-hot encode, assemble. The models standardise
    features themselves, so no scaler stage is needed."""
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="mean")
    indexer = StringIndexer(inputCols=[f"{c}_cat" for c in CATEGORICAL],
                            outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_f" for c in NUMERIC] + [f"{c}_missing" for c in NUMERIC]
        + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    return [imputer, indexer, encoder, assembler]


def _split(fct: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training (up to 2013) and test (2014-2016) rows with known sales.

    The feature rows are cached: fitting the feature stages and the model
    reads them many times.
    """
    valued = _features(fct.where(F.col("global_sales").isNotNull())).cache()
    train = valued.where(F.col("release_year") <= LAST_TRAIN_YEAR)
    test = valued.where(F.col("release_year").between(*TEST_YEARS))
    return train, test, valued


def hit_prediction(fct: DataFrame) -> DataFrame:
    """Probability that each 2014-2016 release sells a million units."""
    train, test, cached = _split(fct)
    label = (F.col("global_sales") >= HIT_UNITS).cast("double")
    model = Pipeline(stages=_feature_stages() + [
        LogisticRegression(featuresCol="features", labelCol="hit", regParam=0.1,
                           elasticNetParam=0.0, maxIter=50, standardization=True)]) \
        .fit(train.withColumn("hit", label))
    cached.unpersist()
    # A model fresh from training holds its session, which can't always be sent to
    # executors. One that was saved and loaded holds its coefficients only.
    path = fresh_dir(fct.sparkSession, "hit-model")
    model.stages[-1].save(path)
    scored = PipelineModel([*model.stages[:-1], LogisticRegressionModel.load(path)]).transform(test)
    p = vector_to_array("probability")[1]
    return scored.select("game_name", "platform_code", p.alias("probability"),
                         (p >= 0.5).alias("predicted"))


def sales_from_scores(fct: DataFrame) -> DataFrame:
    """Predicted ln(1 + global sales) for 2014-2016 releases."""
    train, test, cached = _split(fct)
    y = F.log1p("global_sales")
    model = Pipeline(stages=_feature_stages() + [
        LinearRegression(featuresCol="features", labelCol="y", regParam=0.1,
                         elasticNetParam=0.0, maxIter=50, standardization=True)]) \
        .fit(train.withColumn("y", y))
    cached.unpersist()
    return model.transform(test).select("game_name", "platform_code",
                                        F.col("prediction").alias("predicted_log_sales"))


KMEANS_FEATURES = ["user_rating", "metacritic_score", "average_playtime_hours"]


def catalog_clusters(fct_catalog: DataFrame, k: int = 5) -> DataFrame:
    """Catalogue games grouped into k clusters by rating, press score and playtime.

    Features are mean-imputed and standardised so no unit dominates.
    """
    df = fct_catalog.select("game_id", "game_name",
                            *[F.col(c).cast("double").alias(c) for c in KMEANS_FEATURES]).cache()
    stages = [Imputer(inputCols=KMEANS_FEATURES, outputCols=[f"{c}_f" for c in KMEANS_FEATURES]),
              VectorAssembler(inputCols=[f"{c}_f" for c in KMEANS_FEATURES], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")]
    model = Pipeline(stages=stages).fit(df)
    df.unpersist()
    return model.transform(df).select("game_id", "game_name", *KMEANS_FEATURES,
                                      F.col("cluster").cast("int"))


VOTE_KEYS = ("game_name", "family", "publisher", "developer")
PRIOR_ROWS = 5.0    # rows of the overall genre mix added to every vote


def _majority(train: DataFrame, key: str, mix: DataFrame) -> DataFrame:
    """For each value of ``key``: its dominant genre with its smoothed share."""
    counts = train.where(F.col(key).isNotNull() & (F.col(key) != "")) \
        .groupBy(key, "genre").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(key).agg(F.sum("_n").alias("_total"))
    top = first_per_key(counts, {key: key}, [("_n", DESC), ("genre", ASC)], ["genre", "_n"])
    share = (F.col("_n") + PRIOR_ROWS * F.col("_share")) / (F.col("_total") + PRIOR_ROWS)
    return top.join(totals, key).join(mix, "genre") \
        .select(key, F.struct(share.alias("share"), "genre").alias(f"_by_{key}"))


def _voted(train: DataFrame, target: DataFrame) -> DataFrame:
    """``target`` with the most common training genre (_mode) and the vote (_vote)."""
    counts = train.groupBy("genre").agg(F.count(F.lit(1)).alias("_n"))
    mix = counts.select("genre", (F.col("_n") / counts.agg(F.sum("_n")).scalar()).alias("_share"))
    mode = mix.orderBy(F.col("_share").desc(), F.col("genre").asc()).limit(1) \
        .select(F.struct(F.col("_share").alias("share"), "genre")).scalar()
    for key in VOTE_KEYS:
        target = target.join(_majority(train, key, mix), key, "left")
    return target.withColumn("_top", mode).withColumn("_mode", F.col("_top.genre")) \
        .withColumn("_vote", F.greatest(*[f"_by_{k}" for k in VOTE_KEYS], "_top")["genre"])


def genre_imputation(stg: DataFrame) -> DataFrame:
    """Fill blank genres by majority vote of similar training rows.

    The title, its family (sequels and editions), the publisher and the developer
    each propose their dominant training genre; the one with the greatest share
    of its rows, smoothed towards the overall mix, is taken. A part of the training rows checks first whether such votes tell
    more than the most common genre does; otherwise that is predicted
    throughout. Validation rows (key ending in '0') are held out of training
    and predicted the same way.
    """
    labelled = F.coalesce(F.col("genre") != "", F.lit(False))
    rows = stored(stg.withColumn("_labelled", labelled).withColumn("family", title_family("game_name"))
                  .withColumn("is_validation", labelled & F.col("game_platform_id").endswith("0")), "labelled-sales")
    train = rows.where(F.col("_labelled") & ~F.col("is_validation"))
    target = rows.where(~F.col("_labelled") | F.col("is_validation"))
    held = F.col("game_platform_id").rlike("[1-4]$")
    vote, mode = _voted(train.where(~held), train.where(held)).agg(
        F.count_if(F.col("genre") == F.col("_vote")),
        F.count_if(F.col("genre") == F.col("_mode"))).first()
    # Better by more than two standard errors of the difference.
    learned = vote - mode > 2 * (vote + mode) ** 0.5
    return _voted(train, target).select(
        "game_name", "platform", F.col("_vote" if learned else "_mode").alias("predicted_genre"),
        "is_validation")


# ---- query entry points over a folder of raw tables -------------------------

def hit_prediction_query(spark: SparkSession, root: str) -> DataFrame:
    return hit_prediction(sales.fct_sales(spark, root))


def sales_from_scores_model(spark: SparkSession, root: str) -> DataFrame:
    return sales_from_scores(sales.fct_sales(spark, root))


def catalog_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return catalog_clusters(catalog.fct_catalog(spark, root), k)


def genre_imputation_query(spark: SparkSession, root: str) -> DataFrame:
    return genre_imputation(sales.stg_all_sales(spark, root))
