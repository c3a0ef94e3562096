"""Build a training mix from raw documents: quality and language filters, near-dedup, decontamination, mixing.

Every stage takes ``(spark, docs, sf_dir)`` and returns rows of ``docs`` with all columns unchanged,
including any extra ones. ``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables.
Stages process texts of any length without truncation and return empty output for empty input. Where an
ID is required, a null doc_id falls back to the hash of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct, xxhash64

from watchglass.llm import mixing, quality
from watchglass.llm.decontamination import find_leaks
from watchglass.llm.language import (
    fit_languages,
    is_known_language,
    fit_bits_per_byte_limits,
)
from watchglass.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS
from watchglass.llm.simhash import simhash_groups
from watchglass.llm.tables import (
    is_held_out,
    configure_arrow_batch_size,
    read_corpus_table,
    read_documents,
)
from watchglass.operators.ordering import first_per_key
from watchglass.operators.skew import apply_bloom_filter, bloom_anti_join
from watchglass.scratch import materialize, materialize_with, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents.

    Null text is scored as an empty string. Identical texts and duplicate rows are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    texts, label_ids = (
        df.withColumn("doc_id", col("doc_id").cast("long"))
        for df in (docs["doc_id", "text"], labels)
    )
    model = quality.fit_quality(
        quality.extract_text_features(apply_bloom_filter(texts, label_ids, "doc_id")),
        labels,
    )
    return docs.where(model.score(quality.text_features("text")) >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages labelled in ``docs``.

    A text matches no language if its bits per byte under the best model far exceed what is typical for that language.
    The model is trained on every labelled document that is not held out; the rest calibrate those thresholds.
    ``lang`` may be null. If it is null in every row, only texts without letters are dropped. Identical texts
    and duplicate rows are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    is_training = is_held_out().eqNullSafe(False)
    training_docs = docs.where(is_training)
    calibration_docs = docs.where(~is_training)
    model = fit_languages(training_docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(
        is_known_language(
            "text",
            model,
            fit_bits_per_byte_limits(calibration_docs, model, training_docs),
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each SimHash group. Null and blank texts form one group.

    Among rows that share a doc_id, keep the one whose text sorts first.
    """
    configure_arrow_batch_size(spark)
    grouped = simhash_groups(_with_doc_ids(docs)).groupBy("doc_id")
    keep_flags, max_rows_per_id = materialize_with(
        grouped.agg(
            bool_or(col("doc_id") == col("component_id")).alias("stays"),
            count("*").alias("rows"),
        ),
        F.max("rows"),
    )
    deduplicated = bloom_anti_join(
        _with_doc_ids(docs), keep_flags.where("NOT stays"), "doc_id"
    )
    # Deduplicating by doc_id requires sorting by text, so skip it when the IDs are already unique.
    return (
        deduplicated
        if max_rows_per_id == 1
        else first_per_key(deduplicated, ["doc_id"], ["text"])
    ).select("doc.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of any doc_id that leaks a benchmark item. Null and empty texts never count as leaks."""
    configure_arrow_batch_size(spark)
    leaks = find_leaks(
        _with_doc_ids(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return bloom_anti_join(_with_doc_ids(docs), leaks, "doc_id").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document up to three times. Drop texts with no words.

    A null source is treated like any other source, and duplicate rows are each sampled equally often.
    """
    sizes = mixing.document_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    ).documents(docs)


def _with_doc_ids(docs: DataFrame) -> DataFrame:
    """Select a non-null doc_id, the text, and the original row as a ``doc`` struct."""
    return docs.select(
        coalesce("doc_id", xxhash64("text")).alias("doc_id"),
        "text",
        struct("*").alias("doc"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs
