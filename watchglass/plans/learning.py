"""Machine learning queries: fraud, dispute and category prediction, term discovery and merchant outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchglass.jobs import training
from watchglass.models.outliers import rank_outliers
from watchglass.models.term_discovery import propose_terms
from watchglass.plans.inputs import run, table, terms
from watchglass.scratch import create_scratch_dir

TRAIN_CUTOFF = "2025-03-22 00:00:00"


def card_fraud_model(
    spark: SparkSession, data_dir: str, cut_off: str = TRAIN_CUTOFF
) -> DataFrame:
    """Train on card transactions before the cutoff and score the fraud risk of those at or after it."""
    lines = table(spark, data_dir, "card_lines", spread=True)
    predictions = training.model_card_fraud(
        spark, lines, create_scratch_dir(spark), cut_off
    ).rows
    return predictions.withColumnsRenamed(
        {"label": "is_fraud", "estimate": "fraud_score"}
    )


def complaint_dispute_model(
    spark: SparkSession, data_dir: str, cut_off: str = TRAIN_CUTOFF
) -> DataFrame:
    """Train on complaints before the cutoff and score the dispute risk of those at or after it."""
    predictions = run(
        training.model_disputes, spark, data_dir, "complaints", cut_off=cut_off
    ).rows
    return predictions.withColumnsRenamed(
        {"label": "disputed", "estimate": "dispute_score"}
    )


def complaint_category_model(
    spark: SparkSession, data_dir: str, cut_off: str = TRAIN_CUTOFF
) -> DataFrame:
    """Train on complaint narratives before the cutoff and predict the issue category of those at or after it."""
    predictions = run(
        training.model_categories, spark, data_dir, "complaints", cut_off=cut_off
    ).rows
    return predictions.withColumnsRenamed(
        {"label": "issue_category", "estimate": "predicted_category"}
    )


def watch_term_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new dictionary terms from names used like existing terms in complaints and payment descriptions."""
    narratives = table(spark, data_dir, "complaints", spread=True).select(
        "complaint_text"
    )
    descriptions = table(spark, data_dir, "payments", spread=True).select("description")
    return propose_terms(
        narratives.union(descriptions).toDF("text"), terms(spark, data_dir)
    )


def merchant_behaviour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by deviation from their peers in payment volume, amounts, hours and senders."""
    return rank_outliers(table(spark, data_dir, "payments"))
