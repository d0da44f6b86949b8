"""Chance that a tested sample is positive.

A logistic regression (Spark ML, trained distributed) on the sample's camp,
age band, sex, nationality and sample type, plus the recent positivity level:
the share of positive tests over the ``level_weeks`` ISO weeks before the
sample's week, known at the time the sample is tested.  The level carries the
epidemic wave, so predictions for later weeks follow the current level
instead of the average of all past waves.

Training uses detection dates before the last ``holdout_weeks`` ISO weeks;
the samples of those weeks are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitrep.functions import cut_bands, week_start
from sitrep.functions.classify import DECADE_BANDS, MISSING
from sitrep.operators import materialize
from sitrep.plans.lab import TEST_INPUTS, current_samples, tests_of
from sitrep.sources import read_register

CATEGORICAL = ["camp", "band", "sex", "nationality", "sample_type"]


def labelled_tests(current: DataFrame) -> DataFrame:
    tests = tests_of(current, camps_only=False).where(F.col("date_of_case_detection").isNotNull())
    return tests.select(
        "sample_id", week_start("date_of_case_detection").alias("week_start"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in ("camp", "sex", "nationality",
                                                                     "sample_type")],
        cut_bands("age", DECADE_BANDS, missing=MISSING).alias("band"),
        F.coalesce("age", F.lit(-1.0)).alias("age_value"),
        F.col("positive").cast("double").alias("label"))


def weekly_level(tests: DataFrame, cutoff, level_weeks: int = 4) -> DataFrame:
    """Per ISO week: log-odds of positivity over the ``level_weeks`` weeks
    before it, using only weeks before ``cutoff`` (the holdout is unknown)."""
    weekly = materialize(tests.groupBy("week_start").agg(
        F.sum("label").alias("x"), F.count(F.lit(1)).alias("n")), "weekly_level")
    known = weekly.where(F.col("week_start") < cutoff)
    # One row per week of the whole span (a few hundred): an ordered window
    # over this small frame is cheap.
    w = Window.orderBy("week_start").rowsBetween(-level_weeks, -1)
    all_weeks = weekly.select("week_start").join(known, "week_start", "left")
    x = F.coalesce(F.sum(F.coalesce("x", F.lit(0.0))).over(w), F.lit(0.0))
    n = F.coalesce(F.sum(F.coalesce("n", F.lit(0))).over(w), F.lit(0))
    # Weeks after the cutoff take the level of the last known weeks.
    last_known = known.where(F.col("week_start") >= F.date_sub(cutoff, 7 * level_weeks)).agg(
        F.sum("x").alias("lx"), F.sum("n").alias("ln"))
    p = (x + 0.5) / (n + 1.0)
    level = all_weeks.select("week_start", F.log(p / (1 - p)).alias("level"))
    lx, ln = last_known.select("lx").scalar(), last_known.select("ln").scalar()
    p_last = (F.coalesce(lx, F.lit(0.0)) + 0.5) / (F.coalesce(ln, F.lit(0)) + 1.0)
    return level.select("week_start", F.when(F.col("week_start") >= cutoff,
                                             F.log(p_last / (1 - p_last)))
                        .otherwise(F.col("level")).alias("level"))


def risk_scores(current: DataFrame, holdout_weeks: int = 8, level_weeks: int = 4) -> DataFrame:
    """Scores of the samples of the last ``holdout_weeks`` ISO weeks from a
    model trained on the weeks before."""
    # The labelled tests feed the cut-off week, the weekly level, the
    # optimiser's passes and the scoring: written once, so the raw register is read and aggregated once.
    tests = materialize(labelled_tests(current), "risk_tests")
    last_week = tests.agg(F.max("week_start")).scalar()
    cutoff = F.date_sub(last_week, 7 * (holdout_weeks - 1))
    data = tests.join(weekly_level(tests, cutoff, level_weeks), "week_start")
    # Every value is hashed to its place in the feature vector, so no list of
    # values is gathered, however many spellings a typed column holds.
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "level"], outputCol="features", numFeatures=1 << 14)
    model = Pipeline(stages=[hasher, LogisticRegression(maxIter=50, regParam=0.001)])
    fitted = model.fit(data.where(F.col("week_start") < cutoff))
    scored = fitted.transform(data.where(F.col("week_start") >= cutoff))
    return scored.select("sample_id",
                         vector_to_array("probability")[1].alias("probability"), "label")


def positivity_risk_model(spark: SparkSession, root: str) -> DataFrame:
    current = current_samples(read_register(spark, root, "lab_samples"),
                              [*TEST_INPUTS, "nationality", "age", "sex"])
    return risk_scores(current).select("sample_id", "probability")
