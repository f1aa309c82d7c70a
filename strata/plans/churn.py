"""Churn likelihood per subscription from its billing and messaging history.

Labels: status 10 or 99 is churned (1), status 6 retained (0), anything else
unlabelled.  Features use only the subscription's creation time, carrier,
campaign presence and its messages -- never its status, status changes or
stored revenue.  A logistic regression (Spark ML) is trained on labelled
subscriptions with an even id and scores every subscription; odd ids are
held out to measure it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import codes
from strata.functions import count_if, epoch_seconds
from strata.operators.metrics import per_subscription
from strata.tables import TableSet

NUMERIC = ["log_messages", "log_billing", "success_rate", "failure_rate", "active_days", "idle_days",
           "age_days", "messages_per_day", "has_campaign", "content_share"]


def churn_features(t: TableSet) -> DataFrame:
    """One row per subscription with ``label`` (NULL when unlabelled) and numeric features."""
    m = t.subscription_messages
    billing = F.col("type") == codes.BILLING
    stats = per_subscription(m, {
        "messages": F.count(F.lit(1)),
        "billing": count_if(billing),
        "billed": count_if(billing & (F.col("status") == codes.SUCCESSFUL)),
        "failed": count_if(F.col("status") == codes.FAILED),
        "content": count_if(F.col("type") == codes.CONTENT),
        "last_at": F.max("created_at"),
    })
    end = m.agg(epoch_seconds(F.max("created_at")).alias("_end"))
    subs = t.subscriptions.select("id", "status", "network_id", "campaign_id", "created_at")
    df = (subs.join(stats.withColumnRenamed("subscription_id", "id"), "id", "left")
          .crossJoin(F.broadcast(end)))
    n = F.coalesce(F.col("messages"), F.lit(0)).cast("double")
    nb = F.coalesce(F.col("billing"), F.lit(0)).cast("double")
    created = epoch_seconds("created_at")
    last = F.coalesce(epoch_seconds("last_at"), created)
    day = 86400.0
    age = F.greatest((F.col("_end") - created) / day, F.lit(0.0))
    label = (F.when(F.col("status").isin(*codes.UNSUBSCRIBE_CODES), 1.0)
             .when(F.col("status") == codes.ACTIVE, 0.0))
    return df.select(
        "id", label.alias("label"), F.coalesce(F.col("network_id").cast("string"), F.lit("none")).alias("network"),
        F.log1p(n).alias("log_messages"), F.log1p(nb).alias("log_billing"),
        F.coalesce(F.col("billed") / F.when(nb > 0, nb), F.lit(0.0)).alias("success_rate"),
        F.coalesce(F.col("failed") / F.when(n > 0, n), F.lit(0.0)).alias("failure_rate"),
        F.greatest((last - created) / day, F.lit(0.0)).alias("active_days"),
        F.greatest((F.col("_end") - last) / day, F.lit(0.0)).alias("idle_days"),
        age.alias("age_days"),
        (n / (age + 1.0)).alias("messages_per_day"),
        F.col("campaign_id").isNotNull().cast("double").alias("has_campaign"),
        F.coalesce(F.col("content") / F.when(n > 0, n), F.lit(0.0)).alias("content_share"),
    )


def churn_model() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="network", outputCol="network_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["network_ix"], outputCols=["network_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + ["network_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def churn_score(t: TableSet) -> DataFrame:
    """``id, churn_score``: probability of having churned, trained on labelled even ids."""
    # One row per subscription, read by every fitting step and by scoring.
    features = churn_features(t).checkpoint()
    train = features.where(F.col("label").isNotNull() & (F.pmod(F.col("id"), F.lit(2)) == 0))
    model = churn_model().fit(train)
    scored = model.transform(features)
    return scored.select("id", vector_to_array("probability")[1].alias("churn_score"))
