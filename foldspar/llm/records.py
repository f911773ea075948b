"""Store token ids as checksummed, length-delimited records with an offset index for shuffled reads.

Each task attempt writes uniquely named files. A dataset consists only of the files listed in its
``manifest`` table, which Spark commits last, so orphaned files from failed or retried tasks are
never read. See ``record_files`` for the file format.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64
from tokenizers import Tokenizer

from foldspar import storage
from foldspar.llm import arrays, record_files
from foldspar.llm.corpus import (
    BATCH_BYTES,
    group_count,
    doc_id_col,
    prepare_tasks,
    text_col,
    working_tables,
)
from foldspar.llm.tokens import TOKENIZE_BATCH_SIZE, ChunkedEncoder
from foldspar.operators.ordering import add_running_aggregates
from foldspar.session import checked_broadcast

FILE_BYTES = 256 * 2**20

_READ_BYTES_PER_TASK = 64 * 2**20
_FRAME_BATCH_BYTES = 2 * BATCH_BYTES
_FILES_SCHEMA = "file string, n_records long, n_tokens long, n_bytes long"
_INDEX_SCHEMA = "record_no long, start long, file string, offset long, size long"
_RECORDS_SCHEMA = "record_no long, start long, doc_id long, token_ids array<int>"


def write_token_records(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row, ordered by id, to a new directory and return the manifest.

    Each record contains the text's tokens followed by ``end_id``; empty and null texts produce only
    ``end_id``. Special token strings in a text are encoded as ordinary text. Null ids sort first.
    Rows with duplicate ids are all written, ordered by text hash.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must lie between 0 and 2**31")
    if storage.list_child_names(spark, dataset_dir):
        raise FileExistsError(f"{dataset_dir} is not empty")
    broadcast_definition = checked_broadcast(
        spark, storage.read_bytes(spark, tokenizer_path)
    )
    storage.make_folder(spark, dataset_dir)
    target_uri = storage.uri(spark, dataset_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _encode_documents(
            batches, _build_encoder(broadcast_definition.value), end_id
        )
        return _write_files(frames, target_uri, file_bytes)

    texts = docs.select(
        doc_id_col().alias("doc_id"), make_valid_utf8(text_col()).alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    with working_tables(spark) as materialize_temp:
        file_stats = materialize_temp(
            sorted_texts.mapInArrow(write_partition, _FILES_SCHEMA)
        )
        running_totals = add_running_aggregates(
            file_stats, ["file"], sums=["n_records", "n_tokens"]
        )
        manifest = running_totals.select(
            *file_stats.columns, "n_records_before", "n_tokens_before"
        )
        manifest.write.parquet(f"{dataset_dir}/manifest")
    return read_manifest(spark, dataset_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each file's name, record, token and byte counts, and global record/token offsets."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each record's number, global token offset (``start``), file and byte range."""
    manifest, source = _partition_manifest(spark, dataset_dir)
    return manifest.mapInArrow(partial(_read_index_entries, source), _INDEX_SCHEMA)


def read_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read all records sequentially and validate their checksums.

    Returns ``record_no``, ``start``, ``doc_id`` and ``token_ids``.
    """
    manifest, source = _partition_manifest(spark, dataset_dir)
    return manifest.mapInArrow(
        lambda batches: _fetch(source, _read_index_entries(source, batches)),
        _RECORDS_SCHEMA,
    )


def fetch_records(index: DataFrame, dataset_dir: str) -> DataFrame:
    """Fetch the records for the given index rows, in order, reading only their byte ranges."""
    prepare_tasks(index.sparkSession)
    return index.mapInArrow(
        partial(_fetch, storage.uri(index.sparkSession, dataset_dir)), _RECORDS_SCHEMA
    )


def read_shuffled(spark: SparkSession, dataset_dir: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index goes through a Spark shuffle."""
    index = storage.materialize(read_index(spark, dataset_dir))
    return fetch_records(
        index.orderBy(xxhash64("record_no", lit(seed)), "record_no"), dataset_dir
    )


def _partition_manifest(spark: SparkSession, dataset_dir: str) -> tuple[DataFrame, str]:
    prepare_tasks(spark)
    manifest = read_manifest(spark, dataset_dir)
    n_partitions = group_count(
        spark, manifest.agg(F.sum("n_bytes")).first()[0], _READ_BYTES_PER_TASK
    )
    return manifest.repartitionByRange(n_partitions, "file"), storage.uri(
        spark, dataset_dir
    )


@lru_cache(maxsize=2)
def _build_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batch encoder from a JSON tokenizer definition.

    Chunked encoding is limited to plain byte-level tokenizers, the only kind known to encode
    chunks of a text independently.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            yield tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
    if is_plain_byte_level:
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        return ChunkedEncoder(encode, np.array([len(token or "") for token in tokens]))
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[tuple[bytes, int]]:
    """Tokenize each document and yield its encoded frame and token count."""
    for batch in batches:
        for row_slice in arrays.iter_batch_slices(
            arrays.flat(batch["text"])[1], TOKENIZE_BATCH_SIZE
        ):
            ids, offsets = arrays.flatten_list_array(encode(batch["text"][row_slice]))
            end_offsets = offsets[1:] + np.arange(1, len(offsets))
            sequences = np.split(np.insert(ids, offsets[1:], end_id), end_offsets[:-1])
            payloads = map(
                record_files.serialise,
                batch["doc_id"][row_slice].to_pylist(),
                sequences,
            )
            yield from zip(
                record_files.encode_frames(list(payloads)), map(len, sequences)
            )


def _write_files(
    frames: Iterator[tuple[bytes, int]], target_uri: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write record and index files, rolling over at ``file_bytes``. Names sort in record order."""
    fs, dataset_dir = storage.file_system(target_uri)
    for file_no, first_frame in enumerate(frames):
        file_name = (
            f"part-{TaskContext.get().partitionId():08}-{file_no:06}-{uuid.uuid4().hex}"
        )
        entries, bytes_written = [], 0
        with fs.open_output_stream(
            f"{dataset_dir}/{file_name}.records", buffer_size=2**20
        ) as stream:
            for frame, n_tokens in chain([first_frame], frames):
                entries.append((bytes_written, len(frame), n_tokens))
                bytes_written += stream.write(frame)
                if bytes_written >= file_bytes:
                    break
        index = np.array(entries, record_files.INDEX_ENTRY)
        with fs.open_output_stream(f"{dataset_dir}/{file_name}.index") as stream:
            stream.write(index.tobytes())
        totals = {
            "n_records": len(index),
            "n_tokens": index["n_tokens"].sum(),
            "n_bytes": bytes_written,
        }
        yield pa.RecordBatch.from_pylist([{"file": file_name} | totals])


def _read_index_entries(
    source: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, dataset_dir = storage.file_system(source)
    for file_info in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_stream(f"{dataset_dir}/{file_info['file']}.index") as stream:
            content = stream.read()
        if len(content) != file_info["n_records"] * record_files.INDEX_ENTRY.itemsize:
            raise record_files.CorruptRecordError(
                f"the index of {file_info['file']} is incomplete"
            )
        index = np.frombuffer(content, record_files.INDEX_ENTRY)
        yield pa.record_batch(
            {
                "record_no": file_info["n_records_before"] + np.arange(len(index)),
                "start": file_info["n_tokens_before"]
                + arrays.lengths_to_offsets(index["n_tokens"])[:-1],
                "file": pa.repeat(file_info["file"], len(index)),
                "offset": index["offset"],
                "size": index["size"],
            }
        )


def _fetch(source: str, index: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, dataset_dir = storage.file_system(source)
    for batch in index:
        for row_slice in arrays.iter_batch_slices(
            arrays.lengths_to_offsets(batch["size"].to_numpy()), _FRAME_BATCH_BYTES
        ):
            entries = batch[row_slice]
            file_names = entries["file"].dictionary_encode()
            offsets = entries["offset"].to_numpy()
            sizes = entries["size"].to_numpy()
            payloads = np.empty(len(entries), object)
            for file_no, file_name in enumerate(file_names.dictionary.to_pylist()):
                row_indices = np.flatnonzero(file_names.indices.to_numpy() == file_no)
                with fs.open_input_file(f"{dataset_dir}/{file_name}.records") as file:
                    frames = list(
                        _read_frames(file, offsets[row_indices], sizes[row_indices])
                    )
                payloads[row_indices] = np.array(
                    record_files.decode_frames(frames, file_name), object
                )
            doc_ids, sequences = zip(*map(record_files.deserialise, payloads))
            ids = np.concatenate(sequences, dtype=np.int32, casting="unsafe")
            yield pa.record_batch(
                {
                    "record_no": entries["record_no"],
                    "start": entries["start"],
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "token_ids": arrays.to_list_array(
                        ids, arrays.lengths_to_offsets([*map(len, sequences)])
                    ),
                }
            )


def _read_frames(
    file: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the requested frames, coalescing contiguous byte ranges into a single read."""
    spans = np.column_stack([offsets, offsets + sizes])
    for contiguous_spans in np.split(
        spans, np.flatnonzero(spans[1:, 0] != spans[:-1, 1]) + 1
    ):
        base_offset = contiguous_spans[0, 0]
        content = file.read_at(contiguous_spans[-1, 1] - base_offset, base_offset)
        yield from (
            content[start:stop]
            for start, stop in (contiguous_spans - base_offset).tolist()
        )
