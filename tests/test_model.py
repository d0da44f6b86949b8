"""The positivity model is judged on the weeks it did not see."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sitrep.plans import model
from sitrep.plans.lab import current_samples
from sitrep.sources import read_register


def test_held_out_weeks_ranked_and_calibrated(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = model.risk_scores(current_samples(read_register(spark, root, "lab_samples")))
    scored = scored.cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability",
                                        labelCol="label").evaluate(scored)
    mean_p, share, bad = scored.agg(
        F.avg("probability"), F.avg("label"),
        F.count_if((F.col("probability") < 0) | (F.col("probability") > 1))).first()
    assert auc >= 0.60
    assert abs(mean_p - share) <= 0.05
    assert bad == 0
    assert scored.select("sample_id").distinct().count() == scored.count()
