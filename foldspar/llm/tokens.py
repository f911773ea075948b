"""Shared helpers for byte-level tokenizers: vocabulary file lookup and cached word encoding."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa

from foldspar.llm import arrays
from foldspar.llm.words import WordCache

# Larger batches contain more duplicate words, which only need to be encoded once.
TOKENIZE_BATCH_SIZE = 2**20

_CONCAT_GROUP_SIZE = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in _WIDE_SPACE_LEADS for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder.rstrip('/')}/{name}"


class ChunkedEncoder:
    """Caching encoder for tokenizers that use the standard byte-level split pattern.

    Under that pattern, a space or line feed before a visible character always starts a new
    pre-token, as does a comma or full stop after a letter. Splitting there does not affect other
    pre-tokens, so ``encode`` only needs to run on distinct chunks. ``token_bytes`` holds the byte
    length of each token.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        token_bytes: np.ndarray,
    ):
        self._encode = encode
        self._token_bytes = token_bytes
        self._memo = WordCache(self._packed_ids)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = arrays.flat(texts)
        space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx], is_boundary[punct_idx] = (
            _IS_VISIBLE[data[space_idx + 1]],
            _IS_LETTER[data[punct_idx - 1]],
        )
        # Do not split at a text's final whitespace byte: the next byte belongs to another text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        token_ids, id_offsets = arrays.flat(
            self._memo(arrays.to_binary_array(data, chunk_offsets)), np.int32
        )
        return arrays.to_list_array(
            token_ids, id_offsets[chunk_offsets.searchsorted(offsets)]
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as packed token ids.

        Chunks that start with whitespace can be concatenated, which avoids most tokenizer calls.
        """
        data, offsets = arrays.flat(chunks)
        first_byte = data[offsets[:-1]]
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_concat = (
            (first_byte == ord(" ")) | (first_byte == ord("\n"))
        ) & _IS_VISIBLE[second_byte]
        can_concat[::_CONCAT_GROUP_SIZE] = False
        strings = arrays.to_binary_array(
            data, offsets[np.append(~can_concat, True)]
        ).cast(pa.string())
        token_ids = np.fromiter(
            chain.from_iterable(self._encode(strings.to_pylist())), np.int32
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[token_ids])
        if token_offsets[-1] != len(data):
            raise ValueError("the tokenizer does not cover all bytes")
        return arrays.to_binary_array(token_ids, token_offsets.searchsorted(offsets))
