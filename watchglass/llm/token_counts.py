"""Count tokens under a unigram model, caching Viterbi scores in a trie.

Each pre-token is segmented into the pieces with the highest total score. The best score of a prefix does
not depend on what follows it, so each task stores its distinct pre-tokens in a trie and computes a
prefix's forward score once, when its node is created. No shuffle is required.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from watchglass.llm.texts import sanitize_text

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# ASCII other than letters, digits and the space.
_SYMBOL_CHARS = r"\x00-\x1f!-/:-@\[-`{-\x7f"
# Matches a run of symbols or of non-symbols with its leading spaces, or a text's trailing spaces.
PRE_TOKEN_PATTERN = re.compile(rf" *+(?:[^ {_SYMBOL_CHARS}]+|[{_SYMBOL_CHARS}]+)| +")
# An out-of-vocabulary character falls back to byte tokens and scores this much below the rarest piece.
BYTE_FALLBACK_PENALTY = 10.0
MAX_CACHED_LENGTH = 256


def load_piece_scores(path: str | None = None) -> dict[str, float]:
    """Load each piece's log probability from a SentencePiece model, by default the one in ``TOKENIZER_DIR``.

    Unigram scores are used unchanged. A BPE model has only merge ranks, so probabilities are derived from
    piece order using Zipf's law; the resulting counts differ slightly from true BPE tokenization.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a model file, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL_FILE}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_proto=Path(path).read_bytes())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    return {
        model.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zip(ids, scores)
    }


class PrefixTrie(dict):
    """Cache of token counts by pre-token, populated on first lookup.

    Each node stores its prefix's best score and the token count of that path. The trie resets if it would
    exceed ``max_nodes``, which costs time but does not affect the counts. Prefixes longer than
    :data:`MAX_CACHED_LENGTH` characters are rarely shared and are not cached; their scores are kept only
    in a sliding window the length of the longest piece.
    """

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int):
        super().__init__()
        self.max_nodes = max_nodes
        self.fallback = min(piece_scores.values(), default=0.0) - BYTE_FALLBACK_PENALTY
        # Include every suffix of each piece so the search for longer pieces can stop at the first miss.
        self.endings = {
            piece[start:]: -math.inf
            for piece in piece_scores
            for start in range(1, len(piece))
        }
        self.endings.update(piece_scores)
        self.longest = max(map(len, piece_scores), default=1)
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.scores: list[tuple[float, int]] = [(0.0, 0)]

    def __missing__(self, pre_token: str) -> int:
        cached_prefix = pre_token[: min(MAX_CACHED_LENGTH, self.max_nodes - 1)]
        if len(self.scores) + len(cached_prefix) > self.max_nodes:
            self._start_afresh()
        children = self.children
        scores = self.scores
        forward = self._forward
        node = 0
        prev_states = deque(scores[:1], self.longest)
        for end, char in enumerate(cached_prefix, 1):
            node = children.setdefault(node << 21 | ord(char), len(scores))
            if node == len(scores):
                scores.append(forward(pre_token, end, prev_states))
            prev_states.appendleft(scores[node])
        if len(cached_prefix) == len(pre_token):
            self[pre_token] = prev_states[0][1]
        for end in range(len(cached_prefix) + 1, len(pre_token) + 1):
            prev_states.appendleft(forward(pre_token, end, prev_states))
        return prev_states[0][1]

    def _forward(
        self, pre_token: str, end: int, prev_states: Sequence[tuple[float, int]]
    ) -> tuple[float, int]:
        """Return the best score and token count of ``pre_token[:end]`` from those of shorter prefixes, longest first."""
        best_score = prev_states[0][0] + self.fallback
        best_count = 0
        start = end
        get_score = self.endings.get
        for prefix_score, n_tokens in prev_states:
            start -= 1
            piece_score = get_score(pre_token[start:end])
            if piece_score is None:
                break
            if prefix_score + piece_score >= best_score:
                best_score = prefix_score + piece_score
                best_count = n_tokens + 1
        return best_score, best_count or prev_states[0][1] + len(
            pre_token[end - 1].encode()
        )


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], max_nodes: int = 600_000
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_pre_tokens, n_tokens)`` for every row, including duplicates.

    As in SentencePiece, a space is prepended to each text. Null and empty texts have counts of 0. Texts and
    pre-tokens are never truncated. Segmentation ties are broken in favour of the longer last piece.
    A null doc_id is preserved, other columns are ignored, and empty input produces no rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(piece_scores, max_nodes)
        for batch in batches:
            n_pre_tokens, n_tokens = [], []
            for value in batch["text"]:
                text = value.as_py()
                pre_tokens = PRE_TOKEN_PATTERN.findall(" " + text) if text else []
                n_pre_tokens.append(len(pre_tokens))
                n_tokens.append(sum(map(trie.__getitem__, pre_tokens)))
            counts = {
                "n_pre_tokens": pa.array(n_pre_tokens, pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64()),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], **counts}
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    with_sizes = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    return with_sizes.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_pre_tokens long, n_tokens long"
    )
