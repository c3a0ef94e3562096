"""Tests for the ML models, evaluated on held-out data."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.support import T0, data_dir, make_input_df, collect_tuples
from watchglass.functions.times import DAY, HOUR
from watchglass.jobs import training
from watchglass.models.classifiers import CATEGORY_MODEL
from watchglass.models.outliers import rank_outliers
from watchglass.models.term_discovery import propose_terms
from watchglass.operators.matching import match_phrases
from watchglass.plans import inputs, learning


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_fraud_model_meets_and_reports_holdout_auc(spark, tmp_path):
    card_lines_df = inputs.table(spark, data_dir("sf0.01"), "card_lines")
    result = training.model_card_fraud(
        spark, card_lines_df, str(tmp_path), learning.TRAIN_CUTOFF
    )
    scored_pdf = result.rows.toPandas()
    auc = area_under_roc(scored_pdf.label, scored_pdf.estimate)
    assert scored_pdf.estimate.between(0, 1).all() and auc > 0.85
    assert result.figures["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert list(tmp_path.glob("model/batch=*/metadata"))


def test_dispute_model_meets_holdout_auc(spark):
    scored_pdf = learning.complaint_dispute_model(spark, data_dir("sf0.01")).toPandas()
    labeled_pdf = scored_pdf.dropna()
    assert scored_pdf.dispute_score.between(0, 1).all() and len(labeled_pdf) < len(
        scored_pdf
    )
    assert area_under_roc(labeled_pdf.disputed, labeled_pdf.dispute_score) > 0.76


def test_category_model_meets_holdout_accuracy(spark):
    scored_pdf = learning.complaint_category_model(spark, data_dir("sf0.01")).toPandas()
    labeled_pdf = scored_pdf.dropna()
    assert scored_pdf.predicted_category.notna().all()
    assert (labeled_pdf.issue_category == labeled_pdf.predicted_category).mean() > 0.68


@pytest.mark.parametrize(
    ("past", "dispute", "category"),
    [
        ([], 0.5, None),
        (
            [
                {
                    "consumer_disputed": "No",
                    "issue_category": "Only",
                    "complaint_text": "?",
                }
            ],
            0.0,
            "Only",
        ),
    ],
)
def test_models_score_every_row_when_training_lacks_classes(
    spark, tmp_path, past, dispute, category
):
    holdout_row = {
        "timestamp_ms": T0 + 30 * DAY,
        "complaint_text": "unseen words",
        "issue_category": "New",
    }
    path = str(tmp_path / "complaints")
    make_input_df(spark, "complaints", [*past, holdout_row]).write.parquet(path)
    for job, expected in (
        (training.model_disputes, dispute),
        (training.model_categories, category),
    ):
        result = job(spark, path, str(tmp_path / job.__name__), learning.TRAIN_CUTOFF)
        assert collect_tuples(result.rows.select("estimate")) == [(expected,)]


def test_rare_word_in_large_vocabulary_still_determines_category(spark):
    common_words_df = spark.range(700).selectExpr(
        "transform(sequence(0, 99), n -> concat('w', id * 100 + n)) AS words"
    )
    train_df = common_words_df.withColumn("label", explode(lit(["a", "b"]))).union(
        spark.createDataFrame(
            [(["decisive"], "b"), (["other"], "a")], "words array<string>, label string"
        )
    )
    test_df = spark.createDataFrame([(["decisive"],)], "words array<string>")
    assert (
        CATEGORY_MODEL.predict(CATEGORY_MODEL.fit(train_df.coalesce(2)), test_df)
        .first()
        .estimate
        == "b"
    )


def test_term_discovery_recovers_held_out_terms(spark):
    input_dir = data_dir("sf0.01")
    narratives_df = inputs.table(spark, input_dir, "complaints").select(
        "complaint_text"
    )
    texts_df = narratives_df.union(
        inputs.table(spark, input_dir, "payments").select("description")
    ).toDF("text")
    terms_df = inputs.terms(spark, input_dir)
    is_held_out = col("term").rlike("^[B-H][a-z]")
    expected = {
        key
        for (key,) in collect_tuples(
            match_phrases(texts_df, "text", terms_df.where(is_held_out)).select(
                "term_key"
            )
        )
    }
    proposed = {
        key
        for (key,) in collect_tuples(
            propose_terms(texts_df, terms_df.where(~is_held_out)).select("term_key")
        )
    }
    assert len(expected) > 100 and len(expected & proposed) > 0.7 * len(expected)
    assert not proposed & {
        "my",
        "since",
        "despite",
        "they",
        "according",
        "fraud",
        "hidden fee",
    }


def test_rank_outliers_puts_injected_anomalies_first(spark):
    rng = random.Random(10)
    anomalies = {
        "night_share": lambda: {
            "timestamp_ms": T0 + rng.randrange(30) * DAY + 2 * HOUR
        },
        "amount_level": lambda: {"amount": rng.lognormvariate(8, 0.5)},
        "peak_day_share": lambda: {"timestamp_ms": T0 + 12 * HOUR},
        "repeat_sender_share": lambda: {"sender_id": "the same"},
    }
    payments = [
        {
            "receiver_id": merchant,
            "merchant_category": "shop",
            "sender_id": str(rng.randrange(500)),
            "amount": rng.lognormvariate(3, 0.5),
            "timestamp_ms": T0 + rng.randrange(30) * DAY + rng.randrange(8, 23) * HOUR,
            **anomalies.get(merchant, dict)(),
        }
        for merchant in [*anomalies, *map(str, range(30))]
        for _ in range(rng.randrange(35, 45))
    ]
    payments += [
        {"receiver_id": "bare", "merchant_category": "rare"},
        {"receiver_id": "person"},
        {"merchant_category": "shop"},
    ]
    ranked = (
        rank_outliers(make_input_df(spark, "payments", payments))
        .orderBy("rank_no")
        .collect()
    )
    assert [row.rank_no for row in ranked] == list(range(1, 36))
    assert {row.receiver_id: row.main_trait for row in ranked[:5]} == {
        "bare": "volume"
    } | {name: name for name in anomalies}
    assert [row.is_outlier for row in ranked] == [True] * 5 + [False] * 30
