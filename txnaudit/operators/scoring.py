"""Learning which exceptions reviewers confirm, with Spark ML.

Each review becomes one feature row: its control (one-hot), whether that
control fires on a typed row carrying the reviewed id (left out for duplicate
invoices, which depend on other transactions), and simple
facts about those rows (count, amount, known vendor and cost center, days).
A regularized logistic regression over the control, the per-control
evidence and the row facts is fitted on decided reviews outside the holdout
and scores every review; the fitted pipeline is saved so later days can be
scored without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.operators import rules as R

NUMERIC_FEATURES = ["evidence", "fired", "rows", "log_amount", "vendor_known", "cost_center_known", "days",
                    "null_fields", "approved", "pending", "non_positive", "vendor_missing",
                    "invoice_missing", "other_currency", "placeholder", "posting_lag",
                    "posting_missing"]


def row_facts(typed: DataFrame, vendors: DataFrame, cost_centers: DataFrame,
              default_currency: str = "CAD") -> DataFrame:
    """Per non-NULL transaction_id: facts about the typed rows carrying it."""
    t = R.attach_membership(typed, vendors, "vendor_id", R.VENDOR_KNOWN)
    t = R.attach_membership(t, cost_centers, "cost_center", R.COST_CENTER_KNOWN)
    nulls = sum(F.col(c).isNull().cast("int") for c in R.REQUIRED_COLUMNS)
    return t.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.log1p(F.max(F.abs(F.col("amount")).cast("double"))).alias("log_amount"),
        F.max(F.col(R.VENDOR_KNOWN).cast("double")).alias("vendor_known"),
        F.max(F.col(R.COST_CENTER_KNOWN).cast("double")).alias("cost_center_known"),
        F.count_distinct("ingested_date").cast("double").alias("days"),
        F.max(nulls).cast("double").alias("null_fields"),
        F.max((F.col("approval_status") == "APPROVED").cast("double")).alias("approved"),
        F.max((F.col("approval_status") == "PENDING").cast("double")).alias("pending"),
        F.max((F.col("amount") <= 0).cast("double")).alias("non_positive"),
        F.max(F.col("vendor_id").isNull().cast("double")).alias("vendor_missing"),
        F.max(F.col("invoice_id").isNull().cast("double")).alias("invoice_missing"),
        F.max((F.col("currency") != default_currency).cast("double")).alias("other_currency"),
        F.max((~F.col("invoice_id").rlike("[0-9]")).cast("double")).alias("placeholder"),
        F.max(F.datediff("ingested_date", "posting_date").cast("double")).alias("posting_lag"),
        F.max(F.col("posting_date").isNull().cast("double")).alias("posting_missing"))


def review_features(reviews: DataFrame, exceptions: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per review with label (NULL while pending) and features."""
    fired = exceptions.where(F.col("transaction_id").isNotNull() & (F.col("rule_name") != "DUPLICATE_INVOICE")).select(
        "transaction_id", "rule_name").distinct().withColumn("fired", F.lit(1.0))
    f = (reviews.join(fired, ["transaction_id", "rule_name"], "left")
         .join(facts, "transaction_id", "left"))
    label = (F.when(F.col("decision") == "CONFIRMED", 1.0)
             .when(F.col("decision") == "DISMISSED", 0.0))
    f = f.withColumn("label", label)
    f = f.fillna(0.0, subset=[c for c in NUMERIC_FEATURES if c != "evidence"])
    return f.withColumn("evidence", evidence())


# The fact each control is about, for the review of that control: a control
# can be right about a row even where its exact condition did not fire (an
# approval is pending below the threshold, an invoice number without digits is
# a placeholder).
def evidence():
    rule = F.col("rule_name")
    return (F.when(rule == "REQUIRED_FIELDS", (F.col("null_fields") > 0).cast("double"))
            .when(rule == "POSITIVE_AMOUNT", F.col("non_positive"))
            .when(rule == "DUPLICATE_INVOICE", F.col("placeholder"))
            .when(rule == "VALID_VENDOR", 1 - F.col("vendor_known"))
            .when(rule == "VALID_COST_CENTER", 1 - F.col("cost_center_known"))
            .when(rule == "APPROVAL_REQUIRED", F.greatest("pending", 1 - F.col("approved")))
            .when(rule == "CURRENCY_MISMATCH", F.col("other_currency"))
            .when(rule == "STALE_POSTING", (F.col("posting_lag") > 45).cast("double"))
            .when(rule.isin("BAD_POSTING_DATE"), F.col("posting_missing"))
            .otherwise(F.col("fired")))


def build_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="rule_name", outputCol="rule_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["rule_idx"], outputCols=["rule_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["rule_vec", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                           regParam=0.01, elasticNetParam=0.0),
    ])


def is_holdout(review_id: str = "review_id"):
    """Reviews kept out of training to measure ranking quality."""
    return (F.col(review_id) % 5) == 0


def fit(features: DataFrame, path: str) -> PipelineModel:
    """Fit on decided reviews outside the holdout, store the pipeline at
    ``path`` and return it as loaded back from there. The stored model is
    what later days are scored with; it carries no training summary, which
    would otherwise tie the model to the session that fitted it."""
    train = features.where(F.col("label").isNotNull() & ~is_holdout())
    build_pipeline().fit(train).write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """features + p_confirmed in [0, 1]."""
    scored = model.transform(features)
    return scored.withColumn("p_confirmed", vector_to_array("probability")[1])


def holdout_auc(scored: DataFrame) -> float:
    """ROC AUC on decided holdout reviews."""
    test = scored.where(F.col("label").isNotNull() & is_holdout())
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_confirmed",
                                       metricName="areaUnderROC")
    return ev.evaluate(test)
