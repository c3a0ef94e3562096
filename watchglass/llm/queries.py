"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    count_distinct,
    expr,
    lower,
    lpad,
    size,
    struct,
)

from watchglass.llm import licenses, mixing
from watchglass.llm.chat import format_chats
from watchglass.llm.cross_entropy import cross_entropy_difference
from watchglass.llm.decontamination import find_leaks
from watchglass.llm.embedding_dedup import embedding_groups
from watchglass.llm.language import fit_languages, identify_languages
from watchglass.llm.periodic_runs import find_runs
from watchglass.llm.quality import score_quality
from watchglass.llm.quality_rules import apply_quality_rules
from watchglass.llm.simhash import simhash_groups
from watchglass.llm.spelling import extract_words, group_spelling_variants
from watchglass.llm.tables import is_held_out, read_corpus_table, read_documents
from watchglass.llm.token_counts import count_tokens, load_piece_scores
from watchglass.operators.skew import lookup_join

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Minimum probability at which a document is classified as high quality.
MIN_QUALITY = 0.3


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, applying the minimum-cost role repair."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions and labels for the four base license phrases, plus labels from all rules."""
    base_detections = F.filter("detections", lambda detection: detection["is_base"])
    effective_detections = licenses.filter_effective_detections(col("detections"))
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        _format_labels(base_detections).alias("base_labels"),
        _format_labels(effective_detections).alias("labels"),
        licenses.confidence(effective_detections).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count (``taken``) in a corpus-sized mix with at most three copies per document."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    mix = mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    ).decisions(sizes)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents that are not ``held_out``."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def target_similarity(
    spark: SparkSession, data_dir: str, target: str = "lang = 'en'"
) -> DataFrame:
    """Score each document by cross-entropy difference between the ``target`` subset and the full corpus."""
    return cross_entropy_difference(read_documents(spark, data_dir), expr(target))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens using the vocabulary of a SentencePiece model."""
    return count_tokens(read_documents(spark, data_dir), load_piece_scores(model_path))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels that are not ``held_out``."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scores = score_quality(read_documents(spark, data_dir), labels)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its duplicate group, and whether it is retained."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched benchmark items, and strongest match."""
    docs = read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = F.max(
        struct("matched_share", "item_id", "kind", "first_word", "last_word")
    ).alias("clearest")
    leaks_per_doc = leaks.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"), best_match
    )
    joined = lookup_join(docs.select("doc_id"), leaks_per_doc, ["doc_id"], "left")
    report = joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "clearest.*",
    )
    return report.fillna(0, ["n_items", "matched_share"])


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its duplicate group (Hamming distance <= 3)."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash_groups(read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def document_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic word runs and its text with every run collapsed to one period."""
    return find_runs(read_documents(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the corpus's frequent long words to their much more frequent canonical spelling, if any."""
    return group_spelling_variants(extract_words(read_documents(spark, data_dir)))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, distances from its language's reference histograms, and ``kept`` flag."""
    return apply_quality_rules(read_documents(spark, data_dir))


def _format_labels(detections: Column) -> Column:
    return array_join(array_sort(array_distinct(detections["label"])), ",")
