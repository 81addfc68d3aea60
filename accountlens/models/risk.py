"""One-year churn risk scores and explanations for each customer."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import REPORT_TIME
from accountlens.functions.hashing import hash_bucket
from accountlens.models.evaluation import area_under_roc
from accountlens.models.risk_features import (
    RISK_FEATURES,
    FEATURE_GROUPS,
    build_customer_features,
)
from accountlens.operators.joins import union_all
from accountlens.sources.extracts import Extracts
from accountlens.sources.literals import create_small_dataframe
from accountlens.sources.scratch import materialize, output_folder
from accountlens.sources.tables import Table, staging

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 7, 1)
FOLDS = 3
RIDGE_PENALTY = 0.02
# Fallback score when there is no training data.
DEFAULT_RISK = 0.5


def get_risk_model_table(spark: SparkSession, output: str) -> Table:
    """Return the table of saved model versions; each commit is an MLlib model directory."""
    return Table(spark, f"{output}/churn_risk_model")


def get_risk_metrics_table(spark: SparkSession, output: str) -> Table:
    """Return the table of held-out evaluation metrics for the latest model."""
    return Table(spark, f"{output}/churn_risk_metrics")


def load_risk_model(spark: SparkSession, output: str) -> LogisticRegressionModel:
    """Load the latest model that ``churn_risk_scores`` saved in ``output``."""
    return LogisticRegressionModel.load(
        get_risk_model_table(spark, output).current()[-1].path
    )


def churn_risk_scores(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score each customer's churn risk for the year after ``cutoff``, using features from before it.

    Each account's ``risk`` is an out-of-fold prediction, so the scores reflect accuracy on unseen data. Their ROC AUC
    is logged and stored, and a model fitted on all accounts is saved for later runs.
    """
    customers = build_customer_features(Extracts(spark, source), cutoff).withColumn(
        "fold", hash_bucket(FOLDS, "account_id")
    )
    customers = materialize(customers)
    folds = [F.col("fold") == fold for fold in range(FOLDS)]
    predictions = union_all(
        with_risk(customers.filter(fold), fit_risk_model(customers.filter(~fold)))
        for fold in folds
    )
    scores = predictions.select("account_id", "churned", "risk")

    output_dir = output_folder(spark, output)
    model = fit_risk_model(customers)
    if model:
        model_table = get_risk_model_table(spark, output_dir)
        with staging(spark, model_table.path) as staging_path:
            model.save(staging_path)
            model_table.publish(staging_path)
    auc = area_under_roc(scores, "risk", "churned")
    logger.info("held-out area under the ROC curve: %s", auc)
    get_risk_metrics_table(spark, output_dir).replace(
        create_small_dataframe(spark, [(auc,)], "held_out_auc double")
    )
    return scores


def churn_explanations(
    spark: SparkSession,
    source: str,
    *,
    model_folder: str | None = None,
    report_time: datetime = REPORT_TIME,
    risk_factor: float = 1.5,
    reasons: int = 3,
) -> DataFrame:
    """Return the top churn drivers for each current high-risk customer.

    High risk means at least ``risk_factor`` times the mean risk. The model is linear in the log odds, so a feature
    contributes exactly its coefficient times its deviation from the mean on the log scale. Features in one ``theme``
    are redundant, so they form one reason: their summed ``contribution``, with the top ``feature`` as evidence.

    Loads the model that ``churn_risk_scores`` saved in ``model_folder`` if given; otherwise fits a new one.
    """
    extracts = Extracts(spark, source)
    if model_folder:
        model = load_risk_model(spark, model_folder)
    else:
        model = fit_risk_model(
            materialize(build_customer_features(extracts, TRAINING_CUTOFF))
        )
    customers = with_risk(
        materialize(build_customer_features(extracts, report_time)), model
    )
    averages = customers.agg(
        F.avg("risk"), *(F.avg(F.log1p(name)) for name in RISK_FEATURES)
    )
    mean_risk, *feature_means = averages.fillna(0).first()
    weights = (
        model.coefficients.toArray().tolist() if model else [0.0] * len(RISK_FEATURES)
    )

    feature_effects = {
        name: F.struct(
            ((F.log1p(name) - mean) * weight).alias("size"),
            F.lit(name).alias("feature"),
            F.col(name).alias("value"),
            F.expm1(F.lit(mean)).alias("typical_value"),
        )
        for name, mean, weight in zip(RISK_FEATURES, feature_means, weights)
    }

    def build_reason(theme: str) -> Column:
        effects = [feature_effects[name] for name in FEATURE_GROUPS[theme]]
        contribution = sum(effect["size"] for effect in effects).alias("contribution")
        return F.struct(
            contribution,
            F.lit(theme).alias("theme"),
            F.array_max(F.array(*effects)).alias("evidence"),
        )

    top_reasons = F.slice(
        F.sort_array(F.array(*map(build_reason, FEATURE_GROUPS)), asc=False), 1, reasons
    )
    return (
        customers.filter(F.col("risk") >= mean_risk * risk_factor)
        .select("*", F.posexplode(top_reasons).alias("place", "reason"))
        .filter(F.col("reason.contribution") > 0)
        .select(
            "account_id",
            "owner_id",
            "risk",
            (F.col("place") + 1).alias("reason_rank"),
            "reason.theme",
            "reason.contribution",
            *(
                f"reason.evidence.{field}"
                for field in ("feature", "value", "typical_value")
            ),
        )
    )


def fit_risk_model(customers: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression of ``churned`` on log-transformed ``RISK_FEATURES``; return None for empty input."""
    if customers.isEmpty():
        return None
    training_df = _with_feature_vector(customers).withColumn(
        "label", F.col("churned").cast("double")
    )
    return LogisticRegression(family="binomial", regParam=RIDGE_PENALTY).fit(
        training_df
    )


def with_risk(customers: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the ``risk`` predicted by ``model`` to the output of ``build_customer_features``."""
    if model is None:
        return customers.withColumn("risk", F.lit(DEFAULT_RISK))
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_feature_vector(customers)).select(
        *customers.columns, risk.alias("risk")
    )


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, RISK_FEATURES)))
    )
