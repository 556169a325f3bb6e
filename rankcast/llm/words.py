"""Dictionary-encode the words in a batch of texts so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rankcast.llm.arrays import sizes_to_offsets, mix64
from rankcast.llm.batches import value_sizes

# The base must be odd to be invertible modulo 2**64; this is the golden ratio constant.
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Words:
        """Dictionary-encode lists of words, dropping empty strings."""
        strings = word_lists.flatten()
        non_empty = value_sizes(strings) > 0
        encoded = strings.filter(non_empty).dictionary_encode()
        offsets = sizes_to_offsets(non_empty)[sizes_to_offsets(value_sizes(word_lists))]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Lowercase texts and extract runs of Unicode letters and combining marks."""
        letters = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM \n]+", " "
        )
        return cls.between_spaces(letters)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


class WordHashes:
    """64-bit rolling hashes of word n-grams, computed from prefix sums. Ignores ASCII case."""

    def __init__(self, texts: pa.Array):
        words = Words.between_spaces(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self.offsets = words.offsets
        self.sizes = words.sizes
        self.each = np.fromiter(map(xxh3_64_intdigest, vocab_bytes), np.uint64)[
            words.codes
        ]
        self._sums = np.insert(np.cumsum(self.each * self._powers(_BASE)), 0, 0)
        self._shifts = self._powers(pow(_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Hash ``n_words`` words from each start offset. Offsets are relative to the batch."""
        return mix64(
            (self._sums[starts + n_words] - self._sums[starts]) * self._shifts[starts]
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.each), base, np.uint64))


class WordCache:
    """Cache of token IDs by word, for tokenizers that encode each word independently."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        max_bytes: int = 32 << 20,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, words: Words) -> pa.ListArray:
        """Return each text's token IDs by concatenating the IDs of its words."""
        ids_by_word = self._lookup(words.vocabulary.cast(pa.string())).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _lookup(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = pa.array(self._encode(misses.to_pylist()), self._ids.type)
        words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, encoded])
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        n_retained = len(words) // (
            2 if words.nbytes + ids.nbytes > self._max_bytes else 1
        )
        self._words, self._ids = words[:n_retained], ids[:n_retained]
        return ids.take(cache_indices)
