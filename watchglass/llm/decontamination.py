"""Benchmark decontamination by latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent space.
Retrieval ignores word order, so it also finds paraphrased items. Candidates are then verified at the
word level, using the longest common subsequence and the presence of the item's answer.
The corpus is scanned but never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchglass.llm.alignment import (
    find_best_chain,
    longest_common_subsequence,
    trim_outlier_matches,
    longest_common_substring,
)
from watchglass.llm.latent import (
    NUM_FEATURES,
    HALF_PASSAGE_WORDS,
    PADDING_FEATURE,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
)
from watchglass.llm.texts import HashedSpans, iter_chunks, sanitize_text, tokenize_words
from watchglass.operators.skew import INPUT_BYTES_PER_PARTITION
from watchglass.scratch import materialize, materialize_with

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, kind string, cosine double, matched_words long, matched_share double,"
    " has_answer boolean, first_word long, last_word long"
)
MAX_WORD_BITS = 12
_COSINES_PER_CHUNK = 2**19


@dataclass(frozen=True)
class RetrievalSettings:
    """Settings for candidate retrieval.

    The latent space is fitted on the benchmark and the full corpus, with equal total weight for each.
    Word frequencies are also computed over all documents. A candidate must score at least
    ``min_cosine`` times the cosine similarity of a verbatim copy of the benchmark passage. An excerpt
    of common words contributes too little similarity to reach that threshold, so the lower
    ``excerpt_cosine`` applies wherever an n-gram checksum indicates a possible excerpt.

    One latent space can only distinguish a limited number of passages, so a separate space is fitted per
    ``block_bytes`` of the benchmark, each in one corpus scan. One additional scan searches all blocks,
    unless their indexes exceed the per-task memory budget ``scan_bytes``.
    """

    rank: int = 128
    min_cosine: float = 0.3
    excerpt_cosine: float = 0.1
    block_bytes: int = 2**18
    scan_bytes: int = 256 * 2**20


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a candidate as a leak.

    A share is the fraction of the item's words matched in order within one document span. A ``copy``
    requires ``copy_share``. A ``paraphrase`` requires ``paraphrase_share`` of both the item and its
    answer. An ``excerpt`` requires ``excerpt_words`` consecutive words.

    Matches shorter than ``min_words`` may be coincidental. They count only if they match the entire item
    verbatim, and either cover the entire document or are rare enough in the corpus to carry ``min_bits``
    of information. Long items are aligned in chunks of ``piece_words`` to bound memory usage, and the
    chunk alignments are then chained.
    """

    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    excerpt_words: int = 13
    min_words: int = 8
    min_bits: float = 36.0
    piece_words: int = 512


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalSettings = RetrievalSettings(),
    evidence: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the leak ``kind`` and best matching span.

    ``benchmark`` has columns ``(item_id, text)`` and an optional ``answer``. A missing answer defaults to
    the last quarter of the item's words. ``first_word`` and ``last_word`` are zero-based. Case and
    punctuation are ignored, and texts are never truncated. Null texts and texts without words, in either
    input, produce no matches. Duplicate documents produce duplicate rows, benchmark items are
    deduplicated, and ties resolve to the earliest span. Null IDs are preserved and other columns are
    ignored. The result is empty if either input is empty.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    answer = sanitize_text(
        "answer" if "answer" in benchmark.columns else lit("")
    ).alias("answer")
    total_bytes = F.sum(octet_length("text"))
    items, item_bytes = materialize_with(
        benchmark.select(
            col("item_id").cast("long"), sanitize_text(), answer
        ).distinct(),
        total_bytes + F.sum(octet_length("answer")),
    )
    corpus_bytes = texts.select(total_bytes).first()[0]
    schema = StructType.fromDDL(_LEAKS_SCHEMA)
    leak_dfs = [
        docs.sparkSession.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
    ]
    if not item_bytes or not corpus_bytes:
        return leak_dfs[0]

    idf = compute_idf(texts)
    n_blocks = math.ceil(item_bytes / retrieval.block_bytes)
    # Each fitting task emits a fixed-size matrix regardless of input size, so coalesce small partitions.
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        corpus_bytes // INPUT_BYTES_PER_PARTITION,
    )
    weight = min(1.0, math.sqrt(item_bytes / n_blocks / corpus_bytes))
    weighted_corpus = texts.select("text", lit(weight).alias("weight")).coalesce(
        n_partitions
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    indexes = (
        _build_block_index(
            items.where(block_id == i), weighted_corpus, idf, retrieval.rank
        )
        for i in range(n_blocks)
    )
    for index_group in _group_indexes_by_scan(
        filter(None, indexes), retrieval.scan_bytes
    ):
        search = partial(
            _search_batches, index_group, retrieval, evidence, to_arrow_schema(schema)
        )
        leak_dfs.append(materialize(texts.mapInArrow(search, schema)))
    return reduce(DataFrame.union, leak_dfs)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark block.

    Multiplying a passage's latent vector by ``probes`` gives its cosine similarities relative to a verbatim copy.
    """

    item_ids: list[int]
    words: HashedSpans
    answers: HashedSpans
    passages: Passages
    space: LatentSpace
    probes: np.ndarray

    @property
    def nbytes(self) -> int:
        parts = (self.words, self.answers, self.passages, self.space)
        return self.probes.nbytes + sum(
            array.nbytes for part in parts for array in vars(part).values()
        )

    def candidates(
        self, passages: Passages, min_cosines: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(corpus passage, benchmark passage, cosine)`` for pairs meeting ``min_cosines``, in corpus order."""
        embeddings = self.space.project(passages)
        chunk_size = max(1, _COSINES_PER_CHUNK // len(self.probes))
        for start in range(0, len(embeddings), chunk_size):
            cosines = embeddings[start : start + chunk_size] @ self.probes.T
            hits = np.flatnonzero(
                cosines >= min_cosines[start : start + chunk_size, None]
            )
            corpus_idx, benchmark_idx = np.divmod(hits, len(self.probes))
            yield from zip(
                (corpus_idx + start).tolist(),
                benchmark_idx.tolist(),
                cosines.take(hits).tolist(),
            )


class _Hit(NamedTuple):
    """A pair of similar passages, identified by their starting word offsets."""

    in_item: int
    in_doc: int
    cosine: float
    may_quote: bool


def _build_block_index(
    block: DataFrame, corpus: DataFrame, idf: np.ndarray, rank: int
) -> _BenchmarkIndex | None:
    table = block.toArrow()
    words, answers = (
        tokenize_words(table[name].combine_chunks()) for name in ("text", "answer")
    )
    passages = Passages.of(words)
    features = np.setdiff1d(passages.halves, [PADDING_FEATURE])
    if not len(features):
        return None
    items = block.select("text", lit(1.0).alias("weight"))
    space = fit_latent_space(corpus.union(items), idf, features, rank, guide=items)
    embeddings = space.project(passages)
    # A unit vector p has cosine dot(p, q) / |q| with a projected passage q, and a verbatim copy has cosine |q|.
    probes = embeddings / np.maximum((embeddings**2).sum(axis=1, keepdims=True), 1e-12)
    # Boost very short items: they cover a small fraction of a passage, and the cosine scales with its square root.
    probes *= np.sqrt(
        np.maximum(HALF_PASSAGE_WORDS / words.counts[passages.text], 1),
        dtype=np.float32,
    )[:, None]
    return _BenchmarkIndex(
        table["item_id"].to_pylist(), words, answers, passages, space, probes
    )


def _group_indexes_by_scan(
    indexes: Iterable[_BenchmarkIndex], limit: int
) -> Iterator[list[_BenchmarkIndex]]:
    group, group_bytes = [], 0
    for index in indexes:
        if group and group_bytes + index.nbytes > limit:
            yield group
            group, group_bytes = [], 0
        group.append(index)
        group_bytes += index.nbytes
    if group:
        yield group


def _search_batches(
    indexes: list[_BenchmarkIndex],
    retrieval: RetrievalSettings,
    evidence: LeakThresholds,
    schema: pa.Schema,
    batches: Iterable,
) -> Iterator[pa.RecordBatch]:
    checksums = [
        pa.array(_rolling_checksums(index.words, evidence.excerpt_words))
        for index in indexes
    ]
    for batch in batches:
        for row_slice in iter_chunks(batch["text"]):
            words = tokenize_words(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice]
            leaks = []
            passages = Passages.of(words)
            for index, block_checksums in zip(indexes, checksums):
                has_ngram_overlap = _overlaps_benchmark_ngram(
                    words, passages, block_checksums, evidence.excerpt_words
                )
                for (doc_idx, item_idx), hits in _find_candidates(
                    index, passages, has_ngram_overlap, retrieval
                ).items():
                    if leak := _verify_candidate(
                        words.of(doc_idx), index, item_idx, hits, evidence
                    ):
                        ids = {
                            "doc_id": doc_ids[doc_idx].as_py(),
                            "item_id": index.item_ids[item_idx],
                        }
                        leaks.append(
                            leak
                            | ids
                            | {"cosine": min(max(hit.cosine for hit in hits), 1.0)}
                        )
            yield pa.RecordBatch.from_pylist(leaks, schema)


def _find_candidates(
    index: _BenchmarkIndex,
    passages: Passages,
    has_ngram_overlap: np.ndarray,
    retrieval: RetrievalSettings,
) -> dict[tuple, list]:
    """Return retrieval hits grouped by ``(document index, item index)``, omitting pairs with no hits."""
    min_cosines = np.where(
        has_ngram_overlap, retrieval.excerpt_cosine, retrieval.min_cosine
    ).astype(np.float32)
    hits_by_pair = defaultdict(list)
    for corpus_idx, benchmark_idx, cosine in index.candidates(passages, min_cosines):
        hit = _Hit(
            index.passages.first_word.item(benchmark_idx),
            passages.first_word.item(corpus_idx),
            cosine,
            has_ngram_overlap[corpus_idx],
        )
        hits_by_pair[
            passages.text[corpus_idx], index.passages.text[benchmark_idx]
        ].append(hit)
    return hits_by_pair


def _rolling_checksums(words: HashedSpans, ngram_size: int) -> np.ndarray:
    """Return the sum of the word hashes in each sliding window of ``ngram_size`` words."""
    prefix_sums = np.cumsum(np.append(np.uint64(0), words.hashes))
    return prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]


def _overlaps_benchmark_ngram(
    words: HashedSpans, passages: Passages, block_checksums: pa.Array, ngram_size: int
) -> np.ndarray:
    """Return a mask of the passages that overlap an n-gram whose checksum occurs in the benchmark block."""
    match_offsets = np.flatnonzero(
        pc.is_in(_rolling_checksums(words, ngram_size), block_checksums).to_numpy(
            zero_copy_only=False
        )
    )
    starts = words.bounds[passages.text] + passages.first_word
    return np.searchsorted(match_offsets, starts + PASSAGE_WORDS) > np.searchsorted(
        match_offsets, starts - ngram_size, "right"
    )


def _verify_candidate(
    doc: np.ndarray,
    index: _BenchmarkIndex,
    number: int,
    hits: list[_Hit],
    evidence: LeakThresholds,
) -> dict | None:
    """Check a document against item ``number`` of the index and return the leak details, or None if there is no leak."""
    item = index.words.of(number)
    answer = index.answers.of(number)
    matches, longest_run = _align(doc, item, hits, evidence)
    if len(matches) < evidence.min_words:
        if (
            len(longest_run) < len(item)
            or len(item) < len(doc)
            and _bits(item, index.space.idf) < evidence.min_bits
        ):
            return None
    meets_min_share = len(matches) / len(item) >= min(
        evidence.paraphrase_share, evidence.copy_share
    )
    if not meets_min_share and len(longest_run) < evidence.excerpt_words:
        return None

    expected_answer = (
        answer if len(answer) else item[-math.ceil(len(item) / 4) :]
    ).tolist()
    lookahead = min(len(item) - matches[-1][0], evidence.piece_words) + len(answer)
    has_answer = _contains_answer(
        doc[
            matches[0][1] : matches[-1][1]
            + lookahead
            + _alignment_margin(item, evidence)
        ].tolist(),
        expected_answer,
        evidence,
    )
    matched_share = len(matches) / len(item)
    if matched_share >= evidence.copy_share:
        kind = "copy"
    elif meets_min_share and has_answer:
        kind = "paraphrase"
    elif len(longest_run) >= evidence.excerpt_words:
        kind = "excerpt"
    else:
        return None
    span = {"first_word": matches[0][1], "last_word": matches[-1][1]}
    return {
        "kind": kind,
        "matched_words": len(matches),
        "matched_share": matched_share,
        "has_answer": has_answer,
        **span,
    }


def _align(
    doc: np.ndarray, item: np.ndarray, hits: list[_Hit], evidence: LeakThresholds
) -> tuple[list, list]:
    """Return the best chain of matches near the hits and the longest contiguous run among those checked.

    Matches are ``(item offset, document offset)`` pairs. Each item chunk that overlaps a hit is aligned with
    the document window implied by that hit. Chunks overlap slightly so that excerpts spanning a chunk
    boundary are not missed.
    """
    chunk_size = evidence.piece_words
    margin = _alignment_margin(item, evidence)
    anchors = defaultdict(bool)
    segments = {}
    longest_run = []
    shift_step = margin // PASSAGE_WORDS * HALF_PASSAGE_WORDS
    for hit in hits:
        for offset in (hit.in_item, min(hit.in_item + PASSAGE_WORDS, len(item) - 1)):
            anchors[
                offset // chunk_size * chunk_size,
                round((hit.in_doc - hit.in_item) / shift_step) * shift_step,
            ] |= hit.may_quote
    for (chunk_start, shift), has_ngram_overlap in sorted(anchors.items()):
        chunk, window_start = item[
            chunk_start : chunk_start + chunk_size + evidence.excerpt_words
        ].tolist(), max(chunk_start + shift - margin, 0)
        window = doc[
            window_start : max(chunk_start + shift + len(chunk) + margin, 0)
        ].tolist()
        subsequence = longest_common_subsequence(chunk, window)
        min_matches = min(evidence.min_words, evidence.excerpt_words, len(chunk))
        if len(subsequence) < min_matches:
            continue
        substring = (
            longest_common_substring(chunk, window)
            if has_ngram_overlap or len(subsequence) == len(item)
            else []
        )
        longest_run = max(
            longest_run,
            [(chunk_start + i, window_start + j) for i, j in substring],
            key=len,
        )
        for matches in (trim_outlier_matches(subsequence), substring):
            segment = [
                (chunk_start + i, window_start + j)
                for i, j in matches
                if i < chunk_size
            ]
            if len(matches) >= min_matches:
                segments[len(segment), *segment[:1], *segment[-1:]] = segment
    return max(longest_run, find_best_chain(segments.values()), key=len), longest_run


def _alignment_margin(item: np.ndarray, evidence: LeakThresholds) -> int:
    return PASSAGE_WORDS + min(len(item), evidence.piece_words) // 4


def _contains_answer(
    window: list[int], answer: list[int], evidence: LeakThresholds
) -> bool:
    chunk_matches = (
        trim_outlier_matches(longest_common_subsequence(chunk, window))
        for chunk in batched(answer, evidence.piece_words)
    )
    return sum(map(len, chunk_matches)) >= evidence.paraphrase_share * len(answer)


def _bits(words: np.ndarray, idf: np.ndarray) -> float:
    """Return the total surprisal of the words in bits, capped per word because rare words co-occur in phrases."""
    surprisal = idf[words & (NUM_FEATURES - 1)] / math.log(2) + math.log2(PASSAGE_WORDS)
    return np.minimum(surprisal, MAX_WORD_BITS).sum()
