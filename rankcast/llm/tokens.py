"""Encode text as token ids using a ``tokenizers`` JSON definition."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from rankcast.errors import MissingInputError
from rankcast.llm.arrays import to_list_array, sizes_to_offsets
from rankcast.llm.batches import value_sizes
from rankcast.llm.words import WordCache, Words

_PROBE_TEXT = " One two,\tthree's  4 5\n\nsix ? !\x0b\x0c\r"
_ENCODE_BATCH_SIZE = 100


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not (directory and os.path.isfile(path := os.path.join(directory, name))):
        raise MissingInputError(
            f"Missing input: set TOKENIZER_DIR to a folder that holds {name}"
        )
    return path


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached, which is
    several times faster and produces the same ids.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if self._ignores_spaces():
            self._cache = WordCache(self._ids_of_words, max_bytes=64 << 20)
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if self._cache:
            return self._cache.ids_of(Words.between_spaces(texts))
        return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, strings: list[str]) -> Iterator[list[int]]:
        for batch in _batches(strings):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _ids_of_words(self, words: list[str]) -> pa.ListArray:
        """Encode many words per string, delimited by a newline token that no word can contain."""
        joined_batches = ["\n".join([*batch, ""]) for batch in _batches(words)]
        ids = np.fromiter(chain.from_iterable(self._ids(joined_batches)), np.int32)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        return to_list_array(
            ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )

    def _ignores_spaces(self) -> bool:
        text_ids, *ids_by_word = self._ids([_PROBE_TEXT, *_PROBE_TEXT.split()])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_whitespace = any(
            token.content.split() != [token.content] for token in added_tokens
        )
        return not has_whitespace and text_ids == [
            token_id for ids in ids_by_word for token_id in ids
        ]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return an encoder that is shared, with its word cache, by all tasks of a Python worker."""
    return TextEncoder(definition)


def get_vocab_size(definition: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


def id_dtype(n_terms: int) -> np.dtype:
    """Return the smallest dtype that fits the vocabulary, to minimize storage and shuffle size."""
    return np.min_scalar_type(n_terms - 1)


def ids_to_bytes(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack flattened lists of token ids into one binary value per list."""
    offsets = (sizes_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def ids_from_bytes(packed: pa.Array, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token ids and the number of ids per value."""
    dtype = id_dtype(n_terms)
    return (
        np.frombuffer(b"".join(packed.to_pylist()), dtype),
        value_sizes(packed) // dtype.itemsize,
    )


def _batches(strings: list[str]) -> Iterator[list[str]]:
    return (
        strings[i : i + _ENCODE_BATCH_SIZE]
        for i in range(0, len(strings), _ENCODE_BATCH_SIZE)
    )
