"""Rows with a null ID are processed like any other row."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCUMENTS_SCHEMA, table
from watchglass.llm import mixing
from watchglass.llm.cross_entropy import cross_entropy_difference
from watchglass.llm.embedding_dedup import IvfSettings, embedding_groups
from watchglass.llm.language import fit_languages, identify_languages
from watchglass.llm.licenses import scan_licenses
from watchglass.llm.quality import KernelConfig, score_quality
from watchglass.llm.simhash import simhash_groups
from watchglass.llm.token_counts import count_tokens


def mixed(docs):
    sizes = mixing.document_sizes(docs)
    return mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, (1,))).documents(docs)


OPERATORS = {
    "licenses": scan_licenses,
    "mixing": mixed,
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "cross entropy": lambda docs: cross_entropy_difference(docs, lit(True)),
    "tokens": lambda docs: count_tokens(docs, {"e": -1.0}),
    "quality": lambda docs: score_quality(
        docs, docs.withColumn("quality", lit(1)), KernelConfig(features=8)
    ),
    "simhash": simhash_groups,
    "embeddings": lambda docs: embedding_groups(
        docs.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding"),
        cells=IvfSettings(iterations=0),
    ).drop("kept"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_duplicate_with_null_id_gets_same_result_as_original(spark, name):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "under the mit license", "en", "web") for doc_id in (None, 7)],
        partitions=1,
    )
    result = {row[0]: row[1:] for row in OPERATORS[name](docs).collect()}
    assert result.keys() == {None, 7} and result[None] == result[7]
