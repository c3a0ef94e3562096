"""Score documents for similarity to a target set by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models share their vocabulary, order and smoothing, and background
counts are scaled to the target's size, so their losses differ only by content. Every n-gram of every
document is counted. The vocabulary and counts grow with the corpus and stay distributed: each block of
documents looks up ids for its distinct words, then exchanges its local n-gram counts for global totals.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from watchglass.llm.matrices import list_lengths, to_list_array
from watchglass.llm.shards import (
    SHARD_MESSAGE_SCHEMA,
    Shard,
    answers,
    exchange,
    build_shard_messages,
    join_shard_responses,
)
from watchglass.llm.texts import (
    iter_chunks,
    iter_equal_runs,
    segment_ids,
    places,
    sanitize_text,
    tokenize_words,
)
from watchglass.scratch import materialize_with

# Token ids. BOUNDARY ends each document and is the context before its first word.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3
_TOKENS_PER_CHUNK = 2**16
# The ``packed`` documents use block-local token ids, assigned from FIRST_WORD in the order of ``words``.
_BLOCKS_SCHEMA = "block long, words array<long>, target_uses array<int>, sizes array<long>, packed binary"
_SCORES_SCHEMA = "doc_id long, n_words long, target_bits double, background_bits double"


@dataclass(frozen=True)
class NgramSettings:
    """Vocabulary, smoothing and partitioning settings for the n-gram models.

    The vocabulary has no size cap. It includes every word that occurs at least ``min_count`` times in the
    target and accounts for at least ``min_share`` of its words. Both models map all other words to one
    unknown token. ``prior`` is the number of pseudo-counts drawn from the next lower-order model.

    Text is processed in blocks of ``block_bytes``. Each aggregation sums roughly ``shard_entries`` counts
    from at most about ``shard_blocks`` blocks. These three settings do not affect the results.
    """

    order: int = 2
    min_share: float = 0.0
    min_count: int = 2
    prior: float = 500.0
    block_bytes: int = 4 * 2**20
    shard_entries: int = 2**19
    shard_blocks: int = 2**16


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return ``(doc_id, n_words, target_bits, background_bits, difference)`` per row, in bits per token.

    The target model is trained on rows where ``in_target`` is true, and the background model on all rows.
    A lower ``difference`` means a document is more similar to the target. Scoring is leave-one-out: a
    document's own n-grams are subtracted from both models, so target documents have no advantage.

    Text is never truncated, and the end of a document counts as a token. Text that is null or has no words
    gets null scores. Duplicate rows are each counted and get equal scores. If the target is empty, both
    models are uniform and every difference is 0. A null doc_id is preserved, other columns are ignored,
    and empty input returns no rows.
    """
    target_flag = coalesce(in_target, lit(False)).alias("in_target")
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text(), target_flag)
    encoded_df = texts_df.mapInArrow(
        partial(_encode_blocks, block_bytes=settings.block_bytes), _BLOCKS_SCHEMA
    )
    agg_exprs = [
        F.count("*"),
        F.sum(F.size("words")).cast("long"),
        *(F.sum(col("sizes")[i]) for i in range(4)),
    ]
    blocks_df, sizes = materialize_with(encoded_df, array(*agg_exprs))
    n_blocks, word_entries, *sizes = (size or 0 for size in sizes)
    token_counts, doc_counts = np.reshape(sizes, (2, 2, 1))

    min_count = max(
        settings.min_count,
        settings.min_share * (token_counts[0] - doc_counts[0]).item(),
    )
    query_shards = partial(
        exchange, n_blocks=n_blocks, group_rows=settings.shard_blocks
    )
    ids_df, n_words, base = _build_shared_vocabulary(
        blocks_df, min_count, word_entries // settings.shard_entries + 2, query_shards
    )
    if settings.order < 1 or base**settings.order >= 2**62:
        raise ValueError(
            f"n-grams of order {settings.order} over {n_words} words do not fit into 64 bits"
        )
    # A shard count coprime with the base avoids skew by spreading a frequent word's n-grams across all shards.
    min_shards = (
        word_entries + (settings.order - 1) * token_counts[1].item()
    ) // settings.shard_entries + 1
    n_shards = next(
        count for count in itertools.count(min_shards) if math.gcd(count, base) == 1
    )
    models = _NgramModels(settings, n_words, base, n_shards, token_counts, doc_counts)

    blocks_df = join_shard_responses(blocks_df.select("block", "packed"), ids_df, "ids")
    counts_df = query_shards(
        blocks_df.mapInArrow(models.count, SHARD_MESSAGE_SCHEMA),
        2,
        _sum_shard_counts,
        SHARD_MESSAGE_SCHEMA,
    )
    scores_df = join_shard_responses(blocks_df, counts_df, "counts").mapInArrow(
        models.score, _SCORES_SCHEMA
    )
    return scores_df.withColumn(
        "difference", col("target_bits") - col("background_bits")
    )


def _build_shared_vocabulary(
    blocks_df: DataFrame, min_count: float, n_shards: int, query_shards: Callable
) -> tuple[DataFrame, int, int]:
    """Assign a global token id to each word of each block.

    Returns the materialized shard responses holding the ids, the vocabulary size, and an upper bound on the ids.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, words, counts in zip(*batch.columns):
                yield build_shard_messages(
                    block_id.as_py(),
                    words.values.to_numpy(),
                    [counts.values.to_numpy()],
                    2**63 // n_shards + 1,
                )

    def assign_word_ids(received: pa.Table) -> pa.Table:
        shard = Shard(received, 1)
        in_vocab = shard.totals >= min_count
        ids = (
            FIRST_WORD
            + received["shard"][0].as_py()
            + n_shards * (np.cumsum(in_vocab, axis=0) - 1)
        )
        n_words = np.append(in_vocab.sum(), np.zeros(len(received) - 1, np.int64))
        return shard.reply(np.where(in_vocab, ids, UNKNOWN)).append_column(
            "n_words", pa.array(n_words)
        )

    requests_df = blocks_df.select("block", "words", "target_uses").mapInArrow(
        build_requests, SHARD_MESSAGE_SCHEMA
    )
    responses_df = query_shards(
        requests_df, 1, assign_word_ids, f"{SHARD_MESSAGE_SCHEMA}, n_words long"
    )
    ids_df, (n_words, max_shard_words) = materialize_with(
        responses_df, array(F.sum("n_words"), F.max("n_words"))
    )
    return ids_df, n_words or 0, FIRST_WORD + n_shards * (max_shard_words or 0)


def _sum_shard_counts(received: pa.Table) -> pa.Table:
    shard = Shard(received, 2)
    return shard.reply(shard.totals)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    chunks = [tokenize_words(texts[rows]) for rows in iter_chunks(texts)]
    hashes = np.concatenate([words.hashes for words in chunks])
    return (hashes >> 1).view(np.int64), np.concatenate(
        [words.counts for words in chunks]
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and dictionary-encode documents, yielding one row per block.

    ``sizes`` holds the counts of target tokens, all tokens, target documents and all documents, in that order.
    """
    blocks = (
        batch[rows]
        for batch in batches
        for rows in iter_chunks(batch["text"], block_bytes)
    )
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        hashes, counts = _hash_words(block["text"])
        encoded = pa.array(hashes).dictionary_encode()
        in_target = block["in_target"].to_numpy(zero_copy_only=False)
        words, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        word_idx = inverse.astype(np.int32)[encoded.indices.to_numpy()]
        target_counts = np.bincount(
            word_idx[np.repeat(in_target, counts)], minlength=len(words)
        ).astype(np.int32)
        tokens = to_list_array(
            np.insert(word_idx + FIRST_WORD, np.cumsum(counts), BOUNDARY), counts + 1
        )
        sizes = np.array(
            [
                (counts + 1)[in_target].sum(),
                (counts + 1).sum(),
                in_target.sum(),
                len(block),
            ]
        )
        packed = _serialize_documents(
            block.drop_columns("text").append_column("tokens", tokens)
        )
        arrays = [
            to_list_array(values, [len(values)])
            for values in (words, target_counts, sizes)
        ]
        yield pa.record_batch(
            [[block_id], *arrays, [packed]],
            ["block", "words", "target_uses", "sizes", "packed"],
        )


def _serialize_documents(docs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write_batch(docs)
    return sink.getvalue().to_pybytes()


def _decode_block(blocks: pa.RecordBatch, row: int) -> pa.RecordBatch:
    """Deserialize one block's documents and map their ``tokens`` to shared vocabulary ids."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    docs = pa.ipc.open_stream(
        blocks["packed"][row].as_py(), options=options
    ).read_next_batch()
    ids = np.append(np.arange(FIRST_WORD), answers(blocks["ids"][row], 1))
    tokens = to_list_array(
        ids[docs["tokens"].flatten().to_numpy()], list_lengths(docs["tokens"])
    )
    return docs.drop_columns("tokens").append_column("tokens", tokens)


@dataclass(frozen=True)
class _NgramModels:
    """State shared by both models. In two-row arrays, row 0 is the target and row 1 is the background."""

    settings: NgramSettings
    n_words: int
    base: int
    shards: int
    tokens: np.ndarray
    documents: np.ndarray

    @property
    def span(self) -> int:
        return self.base**self.settings.order // self.shards + 1

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                tokens, lengths, in_target = _as_arrays(_decode_block(batch, row))
                keys = np.array(list(self._grams(tokens, lengths)))
                ngrams, background_counts = np.unique(keys, return_counts=True)
                target_ngrams, occurrences = np.unique(
                    keys[:, np.repeat(in_target, lengths)], return_counts=True
                )
                target_counts = np.zeros_like(background_counts)
                target_counts[np.searchsorted(ngrams, target_ngrams)] = occurrences
                yield build_shard_messages(
                    block_id, ngrams, [target_counts, background_counts], self.span
                )

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, responses in enumerate(batch["counts"]):
                docs, counts = _decode_block(batch, row), answers(responses, 2).T
                tokens, lengths, _ = _as_arrays(docs)
                ngrams, _ = np.unique(
                    list(self._grams(tokens, lengths)), return_counts=True
                )
                chunks = (
                    _as_arrays(docs[rows])
                    for rows in iter_equal_runs(np.cumsum(lengths) // _TOKENS_PER_CHUNK)
                )
                bits = np.hstack(
                    [self._bits_per_token(*chunk, ngrams, counts) for chunk in chunks]
                )
                losses = (
                    pa.array(model_bits, mask=lengths == 1) for model_bits in bits
                )
                columns = [docs["doc_id"], lengths.astype(np.int64) - 1, *losses]
                yield pa.record_batch(
                    columns, ["doc_id", "n_words", "target_bits", "background_bits"]
                )

    def _bits_per_token(self, tokens, lengths, in_target, ngrams, counts) -> np.ndarray:
        doc_idx = segment_ids(lengths)
        is_first = places(lengths) == 0
        in_model = np.array([in_target[doc_idx], np.ones(len(tokens))])
        train_size = self.tokens - in_model * lengths[doc_idx]
        scale = train_size[0] / np.maximum(train_size, 1)
        probability = lower_order_freqs = None
        for keys in self._grams(tokens, lengths):
            distinct, key_idx = np.unique(keys, return_inverse=True)
            _, pair_idx, per_doc_counts = np.unique(
                doc_idx * len(distinct) + key_idx,
                return_inverse=True,
                return_counts=True,
            )
            freqs = scale * (
                counts[:, np.searchsorted(ngrams, distinct)][:, key_idx]
                - in_model * per_doc_counts[pair_idx]
            )
            if lower_order_freqs is None:
                probability = (freqs + 1) / (
                    train_size[0] + self.n_words + FIRST_WORD - 1
                )
            else:
                context_freqs = np.where(
                    is_first,
                    scale * (self.documents - in_model),
                    np.roll(lower_order_freqs, 1, axis=1),
                )
                probability = (freqs + self.settings.prior * probability) / (
                    context_freqs + self.settings.prior
                )
            lower_order_freqs = freqs
        return (
            np.array([np.bincount(doc_idx, losses) for losses in -np.log2(probability)])
            / lengths
        )

    def _grams(self, tokens: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each token, one array per order, starting with unigrams.

        Token ids are never 0, so keys of different orders cannot collide.
        """
        positions = places(lengths)
        keys = np.zeros(len(tokens), np.int64)
        for lag in range(self.settings.order):
            keys = keys + np.where(
                positions >= lag, np.roll(tokens, lag), BOUNDARY
            ) * np.int64(self.base**lag)
            offset, shard = np.divmod(keys, self.shards)
            yield shard * self.span + offset


def _as_arrays(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened tokens, document lengths and target mask as NumPy arrays."""
    in_target = docs["in_target"].to_numpy(zero_copy_only=False)
    return (
        pc.list_flatten(docs["tokens"]).to_numpy(),
        list_lengths(docs["tokens"]),
        in_target,
    )
