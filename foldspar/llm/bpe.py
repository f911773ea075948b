"""Byte-level BPE tokenisation using a SentencePiece model built from a rank file.

A rank file lists byte strings in merge order, whereas SentencePiece merges characters by highest
score. Each byte is therefore mapped to one character and each token to a piece scored by its
negative rank, and the model is serialised with an identity normaliser. No training is needed,
and a piece's id equals its rank. Decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from foldspar import storage
from foldspar.llm import arrays
from foldspar.llm.corpus import apply_text_udf, prepare_tasks
from foldspar.llm.tokens import TOKENIZE_BATCH_SIZE, ChunkedEncoder
from foldspar.session import checked_broadcast

# Standard pre-tokenisation pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Map bytes to the 256 characters starting at U+0100, none of which SentencePiece treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece protobuf schema.
_MODEL_FIELDS = {"piece": 1, "trainer": 2, "normalizer": 3}
_PIECE_FIELDS = {"text": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "dummy_prefix": 3,
    "remove_extra_spaces": 4,
    "escape_spaces": 5,
}
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


def load_model(spark: SparkSession, rank_file: str) -> bytes:
    """Build a SentencePiece model from a file with one base64 token and its rank per line."""
    fields = storage.read_bytes(spark, rank_file).split()
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if set(tokens) != set(range(len(fields) // 2)):
        raise ValueError(f"the ranks in {rank_file} must count up from 0 without gaps")
    return serialise_model([tokens[rank] for rank in range(len(tokens))])


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise rank-ordered tokens as a SentencePiece BPE model. Requires all 256 single bytes."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    pieces = [
        _encode_protobuf(
            _PIECE_FIELDS,
            text=_letters(token).encode(),
            score=-float(rank),
            type=_NORMAL_PIECE,
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf(_PIECE_FIELDS, text=b"<unk>", type=_UNKNOWN_PIECE))
    trainer_spec = _encode_protobuf(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL,
        vocab_size=len(pieces),
        unk_id=len(tokens),
    )
    normalizer_spec = _encode_protobuf(
        _NORMALIZER_FIELDS,
        name=b"identity",
        dummy_prefix=0,
        remove_extra_spaces=0,
        escape_spaces=0,
    )
    encoded_pieces = b"".join(
        _encode_protobuf(_MODEL_FIELDS, piece=piece) for piece in pieces
    )
    return encoded_pieces + _encode_protobuf(
        _MODEL_FIELDS, trainer=trainer_spec, normalizer=normalizer_spec
    )


def encode(docs: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` in order, without special tokens.

    Rows are encoded independently, regardless of id. Empty or null text yields an empty array.
    """
    broadcast_model = checked_broadcast(docs.sparkSession, model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _get_codec(broadcast_model.value, pattern).encode(texts)

    ids = apply_text_udf(
        docs.sparkSession, encode_batch, "array<int>", batch_bytes=TOKENIZE_BATCH_SIZE
    )
    return docs.withColumn("token_ids", ids)


def decoded(spark: SparkSession, model: bytes, token_ids: Column | str) -> Column:
    """Decode token ids to bytes. A null array yields no bytes; an unknown id raises an error."""
    broadcast_model = checked_broadcast(spark, model)
    prepare_tasks(spark)
    decode_udf = arrow_udf(
        lambda ids: _get_codec(broadcast_model.value, SPLIT_PATTERN).decode(ids),
        "binary",
    )
    return decode_udf(token_ids)


def round_trip(spark: SparkSession, model: bytes) -> Column:
    """Return a struct of ``token_ids`` and ``decoded`` bytes, using one worker instead of two."""
    broadcast_model = checked_broadcast(spark, model)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(broadcast_model.value, SPLIT_PATTERN)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    return_type = "struct<token_ids: array<int>, decoded: binary>"
    return apply_text_udf(
        spark, round_trip_batch, return_type, batch_bytes=TOKENIZE_BATCH_SIZE
    )


class _Codec:
    def __init__(self, model: bytes, pattern: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._whole = {piece: (rank,) for rank, piece in enumerate(pieces)}
        self._bytes = pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
        )
        self._split = regex.compile(pattern).finditer
        lengths = np.array([len(piece) for piece in pieces])
        self._chunked = (
            ChunkedEncoder(self._ids, lengths) if pattern == SPLIT_PATTERN else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._chunked:
            return self._chunked(texts)
        return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = arrays.flatten_list_array(id_lists)
        decoded_batches = []
        for batch in arrays.iter_batch_slices(offsets, TOKENIZE_BATCH_SIZE // 4):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            data, byte_offsets = arrays.flat(
                self._bytes.take(ids[batch_offsets[0] : batch_offsets[-1]])
            )
            decoded_batches.append(
                arrays.to_binary_array(
                    data, byte_offsets[batch_offsets - batch_offsets[0]]
                )
            )
        return pa.concat_arrays(decoded_batches)

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        """Yield each text's token ids. Pre-tokens already in the vocabulary skip BPE merging."""
        split_texts = [
            [_letters(match[0].encode()) for match in self._split(text)]
            for text in texts
        ]
        to_merge = [
            word
            for word in set(chain.from_iterable(split_texts))
            if word not in self._whole
        ]
        merged = dict(
            zip(
                to_merge,
                self._processor.encode(to_merge, num_threads=1) if to_merge else [],
            )
        )
        for pre_tokens in split_texts:
            yield [
                rank
                for word in pre_tokens
                for rank in self._whole.get(word) or merged[word]
            ]


@lru_cache(maxsize=2)
def _get_codec(model: bytes, pattern: str) -> _Codec:
    """Return a codec cached per worker, so its word cache is reused across tasks."""
    return _Codec(model, pattern)


def _letters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf(
    field_numbers: dict[str, int], **fields: bytes | float | int
) -> bytes:
    """Encode bytes, float32 and integer fields as a protobuf message."""
    encoded = b""
    for name, value in fields.items():
        tag = field_numbers[name] << 3
        if isinstance(value, bytes):
            encoded += _encode_varint(tag | 2) + _encode_varint(len(value)) + value
        elif isinstance(value, float):
            encoded += _encode_varint(tag | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(tag) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
