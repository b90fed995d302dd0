"""Lead conversion propensity: learn from closed leads, score open ones.

Features come only from each lead's earliest version, so nothing learned
leaks from how the lead later progressed. A logistic regression over hashed
categorical attributes and log company size is fitted with Spark ML; one
eighth of the training leads (by a hash of the id) is held out to measure the
area under the ROC curve; the regularization strength is chosen on a
validation split of the remaining training leads. The fitted model is stored
next to the scores.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import source_key
from strata.operators.windows import latest_per_key
from strata.plans.common import inputs, job_store
from strata.plans.staging import stage_leads
from strata.schemas import CLOSED_STATUSES
from strata.session import run_dir

log = logging.getLogger(__name__)

CATEGORICAL = ["lead_source", "industry", "leader_segment", "country", "currency", "created_month"]


def first_versions(landing: DataFrame) -> DataFrame:
    """Each lead's earliest version (oldest update time, NULLs last, then oldest load) as features."""
    earliest = latest_per_key(landing.where(F.col("ID").isNotNull()), ["ID"],
                              [F.col("SFK_RECORD_UPDATE_DT").asc_nulls_last(), F.col("LOAD_DATETIME").asc_nulls_last()],
                              rank_col=None)
    employees = F.col("NUMBEROFEMPLOYEES").cast("double")
    return earliest.select(
        F.col("ID").alias("lead_id"),
        source_key("LEADSOURCE").alias("lead_source"),
        source_key("INDUSTRY").alias("industry"),
        source_key("LEADERSEGMENT__C").alias("leader_segment"),
        source_key("COUNTRY").alias("country"),
        source_key("CURRENCYISOCODE").alias("currency"),
        F.coalesce(F.month("CREATEDDATE").cast("string"), F.lit("unknown")).alias("created_month"),
        F.log1p(F.greatest(F.coalesce(employees, F.lit(0.0)), F.lit(0.0))).alias("log_employees"),
        employees.isNull().cast("double").alias("employees_missing"))


def feature_hasher() -> FeatureHasher:
    """Hashes the features to a fixed width, so no list of distinct free-text values is ever built."""
    return FeatureHasher(inputCols=[*CATEGORICAL, "log_employees", "employees_missing"], outputCol="features",
                         numFeatures=1 << 12)


# Regularization strengths tried on a validation split of the training leads.
REG_PARAMS = [0.01, 0.1, 1.0]


def _fit(train: DataFrame) -> PipelineModel:
    """Fits the regression on hashed features, with its strength chosen on a training split.

    Only the training leads are used: the regularization is picked on a
    validation split of them, so the held-out leads stay unseen.
    """
    hasher = feature_hasher()
    vectors = hasher.transform(train).select("features", "label").cache()
    lr = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=50)
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_PARAMS).build()
    search = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.75, seed=7, parallelism=3,
                                  evaluator=BinaryClassificationEvaluator(labelCol="label",
                                                                          metricName="areaUnderROC"))
    best = search.fit(vectors).bestModel
    vectors.unpersist()
    return PipelineModel(stages=[hasher, best])


def held_out(lead_id) -> F.Column:
    """The hashed eighth of leads kept out of training: MD5 hex of the id ends in 0 or 1."""
    return F.substring(F.md5(lead_id), 32, 1).isin("0", "1")


def fit_and_score(landing: DataFrame) -> tuple[PipelineModel, float, DataFrame]:
    """Fits on closed leads outside the hold-out; returns the model, held-out AUC and open-lead scores."""
    staged = stage_leads(landing).where(F.col("ID").isNotNull()).select(
        F.col("ID").alias("lead_id"), "STATUS", "ISCONVERTED")
    features = first_versions(landing)
    closed = staged.where(F.col("STATUS").isin(*CLOSED_STATUSES)).select(
        "lead_id", F.col("ISCONVERTED").cast("double").alias("label")).join(features, "lead_id")
    closed = closed.cache()
    train = closed.where(~held_out(F.col("lead_id")))
    test = closed.where(held_out(F.col("lead_id")))
    model = _fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    open_leads = staged.where(~F.coalesce(F.col("STATUS").isin(*CLOSED_STATUSES), F.lit(False))).select("lead_id")
    scored = model.transform(open_leads.join(features, "lead_id"))
    scores = scored.select("lead_id", vector_to_array("probability")[1].alias("propensity"))
    closed.unpersist()
    return model, auc, scores


def lead_conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Fits the model, stores it with its held-out AUC, and writes the open-lead scores."""
    (landing,) = inputs(spark, root, "lead_landing")
    model, auc, scores = fit_and_score(landing)
    base = run_dir(spark, "conversion_propensity")
    model.write().save(f"{base}/model")
    store = job_store(spark, "conversion_propensity")
    store.write("model_metrics", spark.createDataFrame([(float(auc),)], "heldout_roc_auc double"))
    log.info("conversion propensity: held-out ROC AUC %.4f", auc)
    return store.write("lead_propensity", scores)
