"""Read and write Arrow stream files of token ids, packed into fixed-length training sequences.

A folder contains the token files and a Parquet `manifest` table, written last, with one row per file.
Documents are concatenated and may span sequences, but never files. Each token file row contains:

    ids       fixed-size list of uint16, or uint32 for a large vocabulary
    mask      fixed-size list of booleans, false for the padding in a file's last sequence
    doc_ids   ids of the documents that end in this sequence
    doc_ends  their exclusive end offsets, needed because the end id may also occur inside a text

Files are uncompressed, so memory-mapping gives zero-copy access to any sequence.
"""

from __future__ import annotations

import re
import uuid
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from exportlake import sizing
from exportlake.llm import columns
from exportlake.llm.arrays import RaggedArray
from exportlake.llm.pretokens import broadcast_tokenizer, encoder_of
from exportlake.llm.workers import Batches, map_batches, rebatch_by_bytes
from exportlake.sources.files import HadoopFileSystem

_BATCH_BYTES = 2 * sizing.MIB
_MAX_OPEN_FILES = 64


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    ids_per_file: int = 1 << 27,
) -> DataFrame:
    """Write each row's token ids followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    `folder` must be new or empty, on a file system that Arrow can open on every executor. Texts are
    shuffled once to range-partition them by `doc_id`. A file is closed once it reaches `ids_per_file` ids
    and only then renamed to its final path, so task retries are idempotent. The manifest lists each
    `file` with `n_ids` and `n_sequences`, plus their cumulative sums over preceding files, `start` and
    `first_sequence`.

    A null or empty text is written as just `end_id`, and long texts span as many sequences as needed.
    Every row is written, including duplicates. Null `doc_id`s sort last, and ties are broken by a hash
    of the text. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    filesystem = HadoopFileSystem(spark, folder)
    if filesystem.names_in(folder):
        raise FileExistsError(f"{folder} is not empty.")
    filesystem.make_folder(folder)

    # Including the input partition id lets heavily duplicated rows be split across range partitions.
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text"), col("origin")]
    texts = documents.select(
        columns.doc_id(), columns.readable_text(), spark_partition_id().alias("origin")
    )
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    file_stats = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        partial(
            _write_range,
            filesystem.uri(folder),
            tokenizer,
            end_id,
            sequence_length,
            ids_per_file,
        ),
        "file string, n_ids long, n_sequences long",
    )
    cumulative_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    file_stats.select(
        "*",
        (F.sum("n_ids").over(cumulative_window) - col("n_ids")).alias("start"),
        (F.sum("n_sequences").over(cumulative_window) - col("n_sequences")).alias(
            "first_sequence"
        ),
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return map_batches(
        manifest.repartition(sizing.get_shuffle_partitions(spark)),
        partial(_read_files, HadoopFileSystem(spark, folder).uri(folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenSequenceDataset:
    """Random-access training dataset over the sequences in a folder. Does not require a Spark session.

    `folder` is an absolute path or a URI. Local files are memory-mapped; remote files are read in full.
    """

    def __init__(self, folder: str, max_open_files: int = _MAX_OPEN_FILES):
        self._system, self._path = _resolve_filesystem(folder)
        manifest = pq.read_table(
            f"{self._path}/manifest", filesystem=self._system
        ).sort_by("file")
        self._files = manifest["file"].to_pylist()
        self._firsts = manifest["first_sequence"].to_numpy()
        self._count = int(manifest["n_sequences"].to_numpy().sum())
        self._table = lru_cache(max_open_files)(self._open_table)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and mask as zero-copy views of its file."""
        if not 0 <= number < self._count:
            raise IndexError(number)
        file_index = int(np.searchsorted(self._firsts, number, "right")) - 1
        table = self._table(file_index)
        row_index = int(number - self._firsts[file_index])
        return table["ids"][row_index].values, table["mask"][row_index].values

    def _open_table(self, file_index: int) -> pa.Table:
        with _open(self._system, f"{self._path}/{self._files[file_index]}") as source:
            return pa.ipc.open_stream(source).read_all()


class _FileWriter:
    """Packs documents into a single token file, buffering less than one sequence between calls."""

    def __init__(self, folder: str, name: str, length: int, id_dtype: type):
        self._system, path = _resolve_filesystem(folder)
        self._name, self._length = name, length
        self._draft = f"{path}/.{name}.{uuid.uuid4().hex}"
        self._target = f"{path}/{name}"
        self._schema = pa.schema(
            {
                "ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._sink = self._system.open_output_stream(self._draft, compression=None)
        self._stream = pa.ipc.new_stream(self._sink, self._schema)
        self._ids = np.zeros(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.zeros(0, np.int64)
        self.n_ids = 0

    def append(self, doc_ids: pa.Array, token_ids: RaggedArray) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_ends = np.concatenate(
            [self._doc_ends, len(self._ids) + token_ids.offsets[1:]]
        )
        self._ids = np.concatenate(
            [self._ids, token_ids.values.astype(self._ids.dtype)]
        )
        self.n_ids += len(token_ids.values)
        self._write(len(self._ids) // self._length)

    def close(self) -> pa.RecordBatch:
        """Flush and close the file, move it to its final path, and return its manifest row."""
        self._write(1 if len(self._ids) else 0)
        self._stream.close()
        self._sink.close()
        self._system.move(self._draft, self._target)
        n_sequences = -(-self.n_ids // self._length)
        return pa.record_batch(
            {"file": [self._name], "n_ids": [self.n_ids], "n_sequences": [n_sequences]}
        )

    def _write(self, n_sequences: int) -> None:
        if not n_sequences:
            return
        size = n_sequences * self._length
        token_ids = self._ids[:size]
        padding = (0, size - len(token_ids))
        doc_offsets = np.searchsorted(
            self._doc_ends, np.arange(n_sequences + 1) * self._length, "right"
        )
        n_complete_docs = int(doc_offsets[-1])
        doc_ends = ((self._doc_ends[:n_complete_docs] - 1) % self._length + 1).astype(
            np.int32
        )
        arrays = [
            pa.FixedSizeListArray.from_arrays(np.pad(token_ids, padding), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(token_ids), bool), padding), self._length
            ),
            pa.ListArray.from_arrays(doc_offsets, self._doc_ids[:n_complete_docs]),
            pa.ListArray.from_arrays(doc_offsets, doc_ends),
        ]
        self._stream.write_batch(pa.record_batch(arrays, schema=self._schema))
        self._ids = self._ids[size:]
        self._doc_ids, self._doc_ends = (
            self._doc_ids[n_complete_docs:],
            self._doc_ends[n_complete_docs:] - size,
        )


def _write_range(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    length: int,
    ids_per_file: int,
    batches: Batches,
) -> Batches:
    encoder = encoder_of(tokenizer.value)
    id_dtype = np.uint16 if max(encoder.largest_id, end_id) < 1 << 16 else np.uint32
    writer, file_index = None, 0
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.arrows"
        writer = writer or _FileWriter(folder, name, length, id_dtype)
        ids = encoder.encode(batch["text"])
        ids_with_eos = RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )
        writer.append(batch["doc_id"], ids_with_eos)
        if writer.n_ids >= ids_per_file:
            yield writer.close()
            writer, file_index = None, file_index + 1
    if writer:
        yield writer.close()


def _read_files(folder: str, manifest: Batches) -> Batches:
    filesystem, path = _resolve_filesystem(folder)
    for batch in manifest:
        for entry in batch.to_pylist():
            with _open(filesystem, f"{path}/{entry['file']}") as source:
                yield from _unpack_documents(pa.ipc.open_stream(source), entry["start"])


def _unpack_documents(sequences: Batches, start_offset: int) -> Batches:
    pending_ids = np.zeros(0, "<u4")
    for batch in sequences:
        unpadded_ids = batch["ids"].flatten().filter(batch["mask"].flatten())
        sequence_starts = (
            batch["doc_ends"].value_parent_indices().to_numpy()
            * batch["ids"].type.list_size
        )
        doc_ends = (
            len(pending_ids) + sequence_starts + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.concatenate([[0], doc_ends])
        ids = np.concatenate([pending_ids, unpadded_ids.to_numpy()], dtype="<u4")
        buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(doc_ends), buffers
                ).cast(pa.binary()),
            }
        )
        pending_ids = ids[offsets[-1] :]
        start_offset = start_offset + offsets[-1]


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _open(filesystem: fs.FileSystem, path: str) -> pa.NativeFile:
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
