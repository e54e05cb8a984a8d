"""Held-out quality of the login-failure model and sanity of the anomaly scores."""

from pyspark.sql import functions as F

from authtrail.operators import scoring as SC
from authtrail.operators.reports import instant
from authtrail.plans.report_jobs import audit_rows


def test_login_failure_model_held_out(spark, sf001):
    ex = SC.login_failure_examples(audit_rows(spark, sf001))
    res = SC.train_login_failure_model(ex, instant("2025-04-01T00:00:00Z"))
    m = SC.evaluate_scores(res.scores).collect()[0]
    assert m.auc >= 0.60
    assert abs(m.mean_p_fail - m.failure_rate) <= 0.03
    assert res.scores.filter((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0


def test_scores_equal_the_fitted_model_in_repeated_runs(spark, sf0001):
    ex = SC.login_failure_examples(audit_rows(spark, sf0001)).checkpoint()
    for _ in range(3):
        res = SC.train_login_failure_model(ex, instant("2025-04-01T00:00:00Z"))
        got = res.scores.orderBy("log_id").limit(5).collect()
        assert len(got) == 5 and all(0 < r.p_fail < 1 for r in got)
    # The chance of a row whose features are all 0 is that of the intercept.
    zero = spark.range(1).select(*[F.lit(0.0).alias(n) for n in SC.MODEL_FEATURES])
    p = zero.select(SC._failure_chance(res.model).alias("p")).first().p
    lr = res.model.stages[-1]
    from pyspark.ml.linalg import Vectors

    assert abs(p - lr.predictProbability(Vectors.zeros(len(SC.MODEL_FEATURES)))[1]) < 1e-12
    one = spark.range(1).select(*[F.lit(k / 7).alias(n) for k, n in enumerate(SC.MODEL_FEATURES)])
    scaled = Vectors.dense([k / 7 / s if s else 0.0 for k, s in enumerate(res.model.stages[1].std)])
    assert abs(one.select(SC._failure_chance(res.model).alias("p")).first().p - lr.predictProbability(scaled)[1]) < 1e-12


def test_anomaly_scores_rank_failure_bursts_first(spark, sf001):
    scores = SC.account_anomaly_scores(audit_rows(spark, sf001))
    top = scores.orderBy(F.col("score").desc()).limit(20).agg(F.avg("failed_logins")).collect()[0][0]
    overall = scores.agg(F.avg("failed_logins")).collect()[0][0]
    assert top > overall
