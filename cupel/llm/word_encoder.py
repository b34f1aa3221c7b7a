"""Tokenize Arrow batches with the ``tokenizers`` library, caching token ids per distinct word."""

import os
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cupel.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_text_bytes,
)

# A task clears its cache once the words exceed this size. This costs time but does not change ids.
MAX_REMEMBERED_BYTES = 24 * 2**20
WORDS_PER_CALL = 256

# Bytes that can start whitespace in UTF-8: ASCII controls, the space, and four lead bytes.
MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


class WordEncoder:
    """A caching tokenizer wrapper that returns the same ids but encodes only about 10% of words.

    Texts are split before a space that starts a word, and between a letter and a comma or period.
    The tokenizer must also split there, as those with GPT-2 or CLIP style patterns do.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        data, text_offsets = flatten_text_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        cache_idx = self._numbers(to_binary_array(data, word_offsets))
        lengths = self._lengths[cache_idx]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_idx], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any new words."""
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        dict_idx = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_hits = np.flatnonzero(dict_idx >= 0)
        cache_idx[dict_idx[cache_hits]] = cache_hits
        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words.slice(i, WORDS_PER_CALL)
            for i in range(0, len(new_words), WORDS_PER_CALL)
        )
        parts = [(self._ids, self._lengths), *map(self._tokenize, batches)]
        self._ids, self._lengths = map(np.concatenate, zip(*parts))
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_idx[encoded.indices.to_numpy()]

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word.

        The library's per-string overhead is about the cost of encoding a word, so words with a
        leading space are appended to the previous one. Offsets map the tokens back to their words.
        """
        data, offsets = flatten_text_bytes(words)
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        word_starts = lengths_to_offsets(np.fromiter(map(len, decoded), int))
        text = "".join(decoded)
        is_split = ~_is_word_start(data)[offsets]
        is_split[:-1] |= (offsets[:-1] == 0) | (np.diff(offsets) == 1)
        splits = word_starts[is_split]
        segments = [text[start:stop] for start, stop in pairwise(splits.tolist())]
        tokens = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        token_starts = splits[tokens.word_ids] + np.fromiter(
            map(itemgetter(0), tokens.offsets), int
        )
        return np.array(tokens.ids, np.int32), np.diff(
            np.searchsorted(token_starts, word_starts)
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64)


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets that hold a space not followed by whitespace."""
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = ~MAY_START_WHITESPACE[data[spaces + 1]]
    return is_start


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_split = _is_word_start(data)
    before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_split[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
