"""Vectorized word splitting for batches of texts, with no per-word Python loop."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import to_binary_array, get_binary_buffers, slice_by_bytes

WHITE_SPACE = list(b" \t\n\v\f\r")
CACHED_WORDS = 1 << 19
CACHED_BYTES = 16 << 20

_HASHED_AT_ONCE = 256 << 10
_ENCODED_AT_ONCE = 4 << 20
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_words(texts: pa.Array, byte_classes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the 64-bit word hashes of each text. A word is a run of bytes with the same nonzero class."""
    for batch in slice_by_bytes(texts, _HASHED_AT_ONCE):
        data, offsets = get_binary_buffers(batch)
        classes = byte_classes.take(data)
        boundaries = _word_boundaries(classes[1:] != classes[:-1], offsets)
        word_indices = classes[boundaries[:-1]].nonzero()[0]
        starts = boundaries[word_indices]
        hashes = _hash_spans(data, starts, boundaries[word_indices + 1] - starts)
        yield from (
            hashes[start:end]
            for start, end in pairwise(np.searchsorted(starts, offsets))
        )


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of ``length`` consecutive words."""
    num_ngrams = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for shift in range(1, length):
        hashes = hashes * _GOLDEN + word_hashes[shift : shift + num_ngrams]
    return hashes


class WordCache:
    """Encodes texts word by word, using a bounded cache to avoid re-encoding repeated words.

    ``find_splits`` returns a mask over all bytes except the first, true where the tokenizer always starts a new token
    regardless of context. ``encode`` maps an array of words to a list of token ids per word.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.ListArray],
    ):
        self._cuts = find_splits
        self._encode = encode
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, one batch of texts at a time."""
        for batch in slice_by_bytes(texts, _ENCODED_AT_ONCE):
            data, offsets = get_binary_buffers(batch)
            boundaries = _word_boundaries(self._cuts(data), offsets)
            ids = self._ids_of(to_binary_array(data, boundaries))
            yield pa.ListArray.from_arrays(
                ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
            )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Evict the newer half of the cache, since frequent words tend to appear early.
        while len(self._words) > CACHED_WORDS or self._words.nbytes > CACHED_BYTES:
            self._words = self._words[: len(self._words) // 2]
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._encode(self._words[num_cached:])]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])


def _word_boundaries(split_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the split positions merged with the text ``offsets``. ``split_mask`` starts at the second byte."""
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : len(split_mask) + 1] = split_mask
    is_boundary[offsets] = True
    return is_boundary.nonzero()[0]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each mixed with its distance from the span's end."""
    if not len(starts):
        return np.empty(0, np.uint64)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
    positions = np.repeat(starts - 8 * chunk_offsets, chunk_counts) + np.arange(
        0, 8 * chunk_counts.sum(), 8
    )
    remaining = np.repeat(starts + lengths, chunk_counts) - positions
    values = (
        uint64_windows[positions] & _LOW_BYTES.take(remaining, mode="clip")
    ) + remaining.view(np.uint64) * _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return np.add.reduceat(values ^ (values >> 31), chunk_offsets)
