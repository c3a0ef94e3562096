import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from watchglass.llm.matrices import sum_over_batches
from watchglass.llm.tables import configure_arrow_batch_size
from watchglass.llm.texts import iter_chunks, tokenize_words

TEXTS = st.lists(st.text("abAB é_1.\n’\xa0。語😀", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_only_for_equal_words(texts):
    actual = tokenize_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall("[abé1語😀]+", text.lower()) for text in texts]
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    all_words = [word for tokens in expected for word in tokens]
    assert actual.lengths.tolist() == [len(word.encode()) for word in all_words]
    assert (
        len(set(all_words))
        == len(set(actual.hashes))
        == len(set(zip(all_words, actual.hashes)))
    )


@given(TEXTS, st.integers(1, 50))
@settings(deadline=None)
def test_chunks_cover_every_row_once(texts, chunk_size):
    assert [
        text
        for row_slice in iter_chunks(pa.array(texts), chunk_size)
        for text in texts[row_slice]
    ] == texts


def test_sums_across_batches_and_partitions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    shape = (5, 9)
    total = sum_over_batches(
        spark.range(100, numPartitions=3),
        lambda batch: np.eye(*shape) * sum(batch["id"].tolist()),
        shape,
    )
    assert (total == np.eye(*shape) * 4950).all()
    assert not sum_over_batches(
        spark.range(0), lambda batch: np.ones(shape), shape
    ).any()


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    configure_arrow_batch_size(spark)
    texts = spark.range(300, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    assert (
        max(
            row.bytes
            for row in texts.mapInArrow(get_batch_sizes, "bytes long").collect()
        )
        < 9 * 2**20
    )
