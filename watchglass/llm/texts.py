"""Convert texts to NumPy arrays of bytes and word hashes for processing inside Arrow tasks.

Tasks process each batch in chunks of about :data:`CHUNK_BYTES`. Texts are never split, so a task's
memory use scales with the chunk size or its longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

CHUNK_BYTES = 2**19

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for Arrow tasks by converting nulls to empty strings and replacing invalid UTF-8."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and its offsets: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``chunk_bytes`` bytes each."""
    return iter_equal_runs(byte_view(texts)[1][:-1] // chunk_bytes)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal ``values``, which must be non-negative."""
    return starmap(
        slice,
        pairwise([*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]),
    )


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's offset within its segment, given the lengths of consecutive segments."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data`` in 8-byte blocks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) >> 3
    last_block = np.cumsum(block_counts) - 1
    block_index = places(block_counts)
    blocks = uint64_view[np.repeat(starts, block_counts) + 8 * block_index]
    blocks[last_block] <<= (8 * (-lengths & 7)).astype(np.uint64)
    prefix_sums = np.cumsum(
        splitmix64(blocks + (block_index + 1).astype(np.uint64) * 0x9E3779B97F4A7C15)
    )
    return np.diff(prefix_sums[last_block], prepend=np.uint64(0))


@dataclass(frozen=True)
class HashedSpans:
    """Hashed words or lines for a batch of texts: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


def stretches(bounds: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of bytes selected by ``mask`` within each text."""
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & after)
    return starts, np.flatnonzero(is_boundary & before) - starts


def build_hashed_spans(
    data: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> HashedSpans:
    """Hash the spans found by :func:`stretches`."""
    starts, lengths = stretches(bounds, mask)
    return HashedSpans(
        hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, bounds)
    )


def tokenize_words(texts: pa.Array) -> HashedSpans:
    """Split texts into lowercased, hashed words, dropping whitespace, symbols and punctuation.

    Separators are non-alphanumeric ASCII characters, U+0080 to U+00BF, U+2000 to U+203F and U+3000
    to U+303F.
    """
    data, bounds = byte_view(pc.utf8_lower(texts))
    word_mask = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    lead_offsets = np.flatnonzero(data >= 0xC2)
    two_byte_separators = lead_offsets[data[lead_offsets] == 0xC2]
    three_byte_separators = lead_offsets[
        np.isin(data[lead_offsets], (0xE2, 0xE3)) & (data[lead_offsets + 1] == 0x80)
    ]
    word_mask[two_byte_separators[:, None] + np.arange(2)] = False
    word_mask[three_byte_separators[:, None] + np.arange(3)] = False
    return build_hashed_spans(data, bounds, word_mask)
