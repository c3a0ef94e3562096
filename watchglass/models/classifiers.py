"""Supervised models: card fraud, complaint disputes and complaint categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    StringIndexer,
    VarianceThresholdSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, log1p, regexp_replace, when

from watchglass.functions.arrays import array_or_fallback
from watchglass.functions.text import words
from watchglass.functions.times import event_ms, is_night


@dataclass(frozen=True)
class RiskRanker:
    """Logistic regression of a boolean ``label`` on hashed ``features``. Accepts null and unseen feature values."""

    features: tuple[str, ...]
    hashed_width: int = 4096
    regularisation: float = 0.002

    def fit(self, examples: DataFrame) -> PipelineModel:
        hasher = FeatureHasher(
            inputCols=list(self.features),
            outputCol="features",
            numFeatures=self.hashed_width,
        )
        regression = LogisticRegression(
            labelCol="target", family="binomial", regParam=self.regularisation, tol=1e-4
        )
        return Pipeline(stages=[hasher, regression]).fit(
            examples.withColumn("target", col("label").cast("double"))
        )

    def predict(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Add ``estimate``, the positive-class probability, or 0.5 if ``model`` is None."""
        if model is None:
            return df.withColumn("estimate", lit(0.5))
        return model.transform(df).select(
            *df.columns, vector_to_array(col("probability"))[1].alias("estimate")
        )

    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        labelled = predictions.select(col("label").cast("double"), "estimate").dropna()
        if labelled.select("label").distinct().count() < 2:
            return {"area_under_roc": None}
        return {
            "area_under_roc": BinaryClassificationEvaluator(
                rawPredictionCol="estimate"
            ).evaluate(labelled)
        }


@dataclass(frozen=True)
class TextClassifier:
    """Multinomial naive Bayes classifier that predicts a string ``label`` from an array of ``words``.

    Uses feature hashing, so every word contributes and no vocabulary is collected.
    """

    hashed_width: int = 2**18
    smoothing: float = 1.0

    def fit(self, examples: DataFrame) -> PipelineModel:
        indexer = StringIndexer(
            inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
        )
        hasher = HashingTF(
            inputCol="words", outputCol="hashed", numFeatures=self.hashed_width
        )
        # Drop unused hash buckets, since smoothing them would favour the labels with the most text.
        # With one empty text added, the unused buckets are exactly those with zero variance.
        texts = examples.select("words").union(
            examples.sparkSession.sql("SELECT array()")
        )
        selector = VarianceThresholdSelector(
            featuresCol="hashed", outputCol="features"
        ).fit(hasher.transform(texts))
        naive_bayes = NaiveBayes(labelCol="target", smoothing=self.smoothing)
        return Pipeline(stages=[indexer, hasher, selector, naive_bayes]).fit(examples)

    def predict(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Add ``estimate``, the predicted label, or null if ``model`` is None."""
        if model is None:
            return df.withColumn("estimate", lit(None).cast("string"))
        indexer, *scoring_stages = model.stages
        label = get(lit(indexer.labels), col("prediction").cast("int"))
        return (
            PipelineModel(scoring_stages)
            .transform(df)
            .select(*df.columns, label.alias("estimate"))
        )

    def quality(self, predictions: DataFrame) -> dict[str, float | None]:
        return {
            "accuracy": predictions.select(
                avg((col("estimate") == col("label")).cast("int"))
            ).first()[0]
        }


FRAUD_MODEL = RiskRanker(("log_amount", "at_night", "merchant_category"))
DISPUTE_MODEL = RiskRanker(
    ("severity_score", "severity_unknown", "timely_response", "response_status")
)
CATEGORY_MODEL = TextClassifier()


def build_fraud_examples(card_payments: DataFrame) -> DataFrame:
    """Build examples from successfully parsed card payments. No card details are used as features."""
    return card_payments.where(col("reason").isNull()).select(
        "line_id",
        "transaction_id",
        col("timestamp_ms").alias("event_ms"),
        col("is_fraud").alias("label"),
        log1p(F.abs("amount")).alias("log_amount"),
        is_night(col("timestamp_ms")).alias("at_night"),
        "merchant_category",
    )


def build_dispute_examples(complaints: DataFrame) -> DataFrame:
    """Build examples from complaints, using their severity and response fields as features."""
    disputed = col("consumer_disputed")
    return complaints.select(
        *_example_base_columns(when(disputed.isin("Yes", "No"), disputed == "Yes")),
        "severity_score",
        col("severity_score").isNull().alias("severity_unknown"),
        "timely_response",
        "response_status",
    )


def build_category_examples(complaints: DataFrame) -> DataFrame:
    """Build examples from complaints with non-blank text, using its words as features."""
    with_text = complaints.where(col("complaint_text").rlike(r"\S"))
    # Map all numbers to one token. Texts with no tokens get a placeholder, so each has at least one feature.
    tokens = words(regexp_replace("complaint_text", r"\d+", "0"))
    return with_text.select(
        *_example_base_columns(col("issue_category")),
        array_or_fallback(tokens, lit("")).alias("words"),
    )


def _example_base_columns(label: Column) -> list[Column]:
    return [col("msg_id"), event_ms().alias("event_ms"), label.alias("label")]
