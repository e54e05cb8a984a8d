"""Unsupervised anomaly scores and a supervised login-failure model."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.functions import email_domain, is_failure_status, is_success_status
from authtrail.operators.activity import timed, with_account
from authtrail.operators.temporal import earlier_totals
from authtrail.session import work_root

ANOMALY_FEATURES = ["rows", "failed_logins", "failed_tokens", "reset_tokens", "categories"]


def account_day_features(logs: DataFrame) -> DataFrame:
    """Authentication behaviour per (account, UTC date)."""
    rows = with_account(timed(logs))
    failed_token = (F.col("action") == "ATTEMPT") & F.col("category").isin("VERIFICATION", "PASSWORD_RESET") & ~is_success_status("status")
    return rows.groupBy("account", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("category") == "LOGIN") & ~is_success_status("status")).alias("failed_logins"),
        F.count_if(failed_token).alias("failed_tokens"),
        F.count_if((F.col("category") == "PASSWORD_RESET") & (F.col("action") == "TOKEN_GENERATED")).alias("reset_tokens"),
        F.count_distinct("category").alias("categories"),
    )


def account_anomaly_scores(logs: DataFrame) -> DataFrame:
    """Score each account-day by how far its features exceed the typical account-day.

    For every feature the population median and median absolute deviation
    come from one approximate-percentile aggregate (a single row, broadcast);
    the score is the sum of positive robust z-scores, so busy failure days
    rank first.  No labels are used.  The features are stored once for the
    medians, the deviations and the scores.
    """
    work_root(logs.sparkSession)
    feats = account_day_features(logs).checkpoint()
    med = feats.agg(*[F.percentile_approx(F.col(f).cast("double"), 0.5, 1000).alias("m_" + f) for f in ANOMALY_FEATURES])
    with_med = feats.crossJoin(F.broadcast(med))
    dev = with_med.select(*feats.columns, *[F.abs(F.col(f) - F.col("m_" + f)).alias("d_" + f) for f in ANOMALY_FEATURES])
    mad = dev.agg(*[F.percentile_approx("d_" + f, 0.5, 1000).alias("s_" + f) for f in ANOMALY_FEATURES])
    scored = with_med.crossJoin(F.broadcast(mad))
    score: Column = F.lit(0.0)
    for f in ANOMALY_FEATURES:
        z = (F.col(f) - F.col("m_" + f)) / (F.col("s_" + f) * 1.4826 + 1.0)
        score = score + F.greatest(z, F.lit(0.0))
    return scored.select("account", "date", *ANOMALY_FEATURES, F.round(score, 4).alias("score"))


# ------------------------------------------------------------------ login failure model

MODEL_FEATURES = [
    "hour",
    "day_of_week",
    "log_attempt",
    "attempt_is_one",
    "log_prior_rows",
    "log_prior_logins",
    "prior_fail_rate",
    "prior_success_rate",
    "domain_fail_rate",
    "prev_failed",
    "prev_known",
    "log_gap",
    "has_registered",
    "has_verified",
    "night",
    "attempt_is_two",
    "attempt_is_three",
    "attempt_large",
    "quick_after_ok",
    "quick_after_fail",
]


class LoginModelResult(NamedTuple):
    model: object
    scores: DataFrame
    features: list[str]


def login_failure_examples(logs: DataFrame) -> DataFrame:
    """LOGIN rows with a label and features known before each row's outcome.

    Account history features sum the same account's strictly earlier rows
    (bucketed windows, so a busy account is spread over many tasks); the
    previous login of the account (outcome and time gap) comes from a
    skew-safe as-of join.  The row's own status, reason and token are never
    features.
    """
    from authtrail.operators.temporal import latest_at_or_before

    # History and previous logins read the rows several times; stored, they are parsed and de-duplicated once.
    work_root(logs.sparkSession)
    rows = with_account(timed(logs)).select("log_id", "account", "email_id", "category", "action", "ts", "attempt_number", "status").checkpoint()
    is_login = F.col("category") == "LOGIN"
    hist = earlier_totals(
        rows,
        ["account"],
        {
            "prior_rows": F.lit(1),
            "prior_logins": is_login.cast("int"),
            "prior_login_fail": (is_login & F.col("status").isNotNull() & ~is_success_status("status")).cast("int"),
            "prior_login_ok": (is_login & is_success_status("status")).cast("int"),
            "prior_registered": (F.col("action") == "REGISTERED").cast("int"),
            "prior_verified": ((F.col("category") == "VERIFICATION") & is_success_status("status")).cast("int"),
        },
    )
    lg = hist.filter(is_login & F.col("status").isNotNull()).checkpoint()
    # Previous login of the same account, strictly earlier in time.
    prev_events = rows.filter(is_login).select("account", "ts", "log_id", (~is_success_status("status")).cast("double").alias("failed"))
    probes = lg.withColumn("_probe_ts", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"))
    probes = probes.withColumnRenamed("ts", "row_ts").withColumnRenamed("_probe_ts", "ts")
    prev = latest_at_or_before(probes, prev_events, ["account"], ["failed"], prefix="p_")
    prev = prev.withColumnRenamed("ts", "_probe_ts").withColumnRenamed("row_ts", "ts")
    gap = (F.unix_micros("ts") - F.unix_micros("p_ts")) / 1e6
    return prev.select(
        "log_id",
        "ts",
        email_domain("email_id").alias("domain"),
        (~is_success_status("status")).cast("double").alias("label"),
        F.hour("ts").cast("double").alias("hour"),
        F.dayofweek("ts").cast("double").alias("day_of_week"),
        F.log1p(F.coalesce(F.col("attempt_number"), F.lit(0)).cast("double")).alias("log_attempt"),
        (F.col("attempt_number") == 1).cast("double").alias("attempt_is_one"),
        F.log1p(F.col("prior_rows").cast("double")).alias("log_prior_rows"),
        F.log1p(F.col("prior_logins").cast("double")).alias("log_prior_logins"),
        ((F.col("prior_login_fail") + 0.4) / (F.col("prior_logins") + 1.0)).alias("prior_fail_rate"),
        ((F.col("prior_login_ok") + 0.6) / (F.col("prior_logins") + 1.0)).alias("prior_success_rate"),
        F.coalesce(F.col("p_failed"), F.lit(0.4)).alias("prev_failed"),
        F.col("p_ts").isNotNull().cast("double").alias("prev_known"),
        F.coalesce(F.log1p(gap), F.lit(20.0)).alias("log_gap"),
        (F.col("prior_registered") > 0).cast("double").alias("has_registered"),
        (F.col("prior_verified") > 0).cast("double").alias("has_verified"),
        (F.hour("ts") < 6).cast("double").alias("night"),
        (F.col("attempt_number") == 2).cast("double").alias("attempt_is_two"),
        (F.col("attempt_number") == 3).cast("double").alias("attempt_is_three"),
        (F.col("attempt_number") >= 10).cast("double").alias("attempt_large"),
        F.coalesce((gap < 60) & (F.col("p_failed") == 0), F.lit(False)).cast("double").alias("quick_after_ok"),
        F.coalesce((gap < 60) & (F.col("p_failed") == 1), F.lit(False)).cast("double").alias("quick_after_fail"),
    ).na.fill(0.0, subset=["attempt_is_two", "attempt_is_three", "attempt_large", "attempt_is_one"])


def train_login_failure_model(examples: DataFrame, split_at: Column, seed: int = 7) -> LoginModelResult:
    """Fit a logistic regression on rows before ``split_at``; score the rest.

    The domain failure rate is learned from the training rows only (a small
    per-domain table) and joined to both sides.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    train = examples.filter(F.col("ts") < split_at)
    test = examples.filter(F.col("ts") >= split_at)
    prior = train.agg(F.avg("label").alias("p"))
    dom = train.groupBy("domain").agg(F.sum("label").alias("f"), F.count(F.lit(1)).alias("c")).crossJoin(prior).select(
        "domain", ((F.col("f") + 20 * F.col("p")) / (F.col("c") + 20)).alias("domain_fail_rate")
    )

    def enrich(df: DataFrame) -> DataFrame:
        return df.join(dom, "domain", "left").crossJoin(prior).withColumn(
            "domain_fail_rate", F.coalesce("domain_fail_rate", "p")
        ).drop("p")

    train_e, test_e = enrich(train), enrich(test)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipe.fit(train_e)
    return LoginModelResult(model, test_e.select("log_id", "label", _failure_chance(model).alias("p_fail")), list(MODEL_FEATURES))


def _failure_chance(model) -> Column:
    """The fitted regression as an expression on the feature columns, so that scoring needs no vectors."""
    _, scaler, regression = model.stages
    total = F.lit(float(regression.intercept))
    for name, weight, std in zip(MODEL_FEATURES, regression.coefficients.toArray(), scaler.std.toArray(), strict=True):
        if std > 0:
            total = total + F.col(name) * F.lit(float(weight / std))
    return 1 / (1 + F.exp(-total))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """One row: test AUC, mean predicted failure and observed failure rate."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label", metricName="areaUnderROC").evaluate(scores)
    return scores.agg(
        F.lit(auc).alias("auc"), F.avg("p_fail").alias("mean_p_fail"), F.avg("label").alias("failure_rate"), F.count(F.lit(1)).alias("rows")
    )


__all__ = [
    "account_anomaly_scores",
    "account_day_features",
    "evaluate_scores",
    "login_failure_examples",
    "train_login_failure_model",
    "is_failure_status",
]
