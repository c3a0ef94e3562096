"""Jobs that train a model on rows before a cut-off time and score the rows at or after it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from watchglass import files
from watchglass.functions.times import epoch_ms
from watchglass.jobs.result import JobResult, finish_job
from watchglass.models import classifiers
from watchglass.operators.exports import parse_card_payments
from watchglass.scratch import materialize_with
from watchglass.sinks.batches import BatchOutput, get_batch_path, next_batch
from watchglass.sources.tables import read_table


def model_card_fraud(
    spark: SparkSession, card_lines: DataFrame, out: str, cut_off: str
) -> JobResult:
    """Train a fraud risk model on labelled card transactions and score those at or after the cut-off."""
    examples_df = classifiers.build_fraud_examples(parse_card_payments(card_lines))
    return _train_and_score(
        spark,
        classifiers.FRAUD_MODEL,
        examples_df,
        ["line_id", "transaction_id"],
        out,
        cut_off,
    )


def model_disputes(
    spark: SparkSession, complaints: str, out: str, cut_off: str
) -> JobResult:
    """Train a model to predict which complaints end in a dispute and score those at or after the cut-off."""
    examples_df = classifiers.build_dispute_examples(
        read_table(spark, complaints, "complaints")
    )
    return _train_and_score(
        spark, classifiers.DISPUTE_MODEL, examples_df, ["msg_id"], out, cut_off
    )


def model_categories(
    spark: SparkSession, complaints: str, out: str, cut_off: str
) -> JobResult:
    """Train an issue category classifier on complaint narratives and classify those at or after the cut-off."""
    examples_df = classifiers.build_category_examples(
        read_table(spark, complaints, "complaints", spread=True)
    )
    return _train_and_score(
        spark, classifiers.CATEGORY_MODEL, examples_df, ["msg_id"], out, cut_off
    )


def _train_and_score(
    spark: SparkSession,
    estimator: classifiers.RiskRanker | classifiers.TextClassifier,
    examples_df: DataFrame,
    id_columns: Sequence[str],
    out: str,
    cut_off: str,
) -> JobResult:
    """Train and save a new model version, then write the ``label`` and ``estimate`` of each holdout row."""
    is_holdout = col("event_ms") >= epoch_ms(cut_off)
    is_training = ~is_holdout & col("label").isNotNull()
    examples_df, training_count = materialize_with(examples_df, count_if(is_training))
    model = None
    if training_count:
        model_path = get_batch_path(f"{out}/model", next_batch(spark, f"{out}/model"))
        with files.staging(spark, model_path) as staging_path:
            estimator.fit(examples_df.where(is_training)).save(staging_path)
            files.commit(spark, staging_path, model_path)
        model = PipelineModel.load(model_path)
    predictions_df = estimator.predict(model, examples_df.where(is_holdout)).select(
        *id_columns, "label", "estimate"
    )
    scores_output = BatchOutput(spark, f"{out}/scores", predictions_df.schema)
    metrics = {
        "training_rows": training_count,
        "scored_rows": scores_output.replace(predictions_df),
    }
    return finish_job(
        scores_output.latest(), {**metrics, **estimator.quality(scores_output.latest())}
    )
