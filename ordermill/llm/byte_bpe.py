"""Tokenization with a ``tokenizers`` file and a per-word cache. The ids match ``Tokenizer.encode`` exactly."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermill.llm.arrays import to_binary_array, get_binary_buffers
from ordermill.llm.words import WordCache

_SPACE = ord(" ")
_DELIMITERS = ".,;:!?\n"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_WHITESPACE = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), _MULTIBYTE_SPACE_LEAD_BYTES
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))
_WORDS_PER_CALL = 256


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(directory, name))


class TextEncoder:
    """Encodes text without adding special tokens. Per-word encoding is only safe for plain byte-level tokenizers."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._token_bytes = np.array([len(token or "") for token in tokens])
            self._cache = WordCache(_find_safe_boundaries, self._encode_joined)
        else:
            self._cache = WordCache(lambda data: np.empty(0, bool), self._encode_each)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must be a binary array of valid UTF-8."""
        for chunk in self._cache.encode(texts):
            yield from np.split(chunk.values.to_numpy(), chunk.offsets.to_numpy()[1:-1])
        # Workers are reused, and Arrow's memory pool would otherwise retain the freed hash tables after the task ends.
        pa.default_memory_pool().release_unused()

    def _ids(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.cast(pa.large_string()).to_pylist():
            yield self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._ids(texts), pa.list_(pa.int32()))

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to amortize per-call overhead, then split the ids at the words' byte offsets."""
        data, offsets = get_binary_buffers(words)
        joins_previous = np.concatenate(
            [[False], _find_safe_boundaries(data), [False, False]]
        )[offsets]
        joins_previous[::_WORDS_PER_CALL] = False
        joins_previous[:-1] &= np.diff(offsets) > 1
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(to_binary_array(data, offsets[~joins_previous]))
            ),
            np.int32,
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed byte-level token boundaries: a space before non-whitespace, or a delimiter after a letter."""
    previous = data[:-2]
    current = data[1:-1]
    following = data[2:]
    return ((current == _SPACE) & _IS_NON_WHITESPACE[following]) | (
        _IS_DELIMITER[current] & _IS_LETTER[previous]
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(map(_is_never_split, config["added_tokens"]))
    )


def _is_never_split(added_token: dict) -> bool:
    text = added_token["content"]
    strips_whitespace = added_token["lstrip"] or added_token["rstrip"]
    return (
        text.isascii()
        and set(text).isdisjoint(f" {_DELIMITERS}")
        and not strips_whitespace
    )
