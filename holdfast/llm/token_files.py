"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ascending document id.

A folder contains ``part-<range>-<number>-<attempt>.s8b`` files and a Parquet ``manifest`` with one row per file. Each
task writes one range of document ids. File names are unique per task attempt and Spark commits the manifest last, so
files left by failed tasks are never read.

A file is a sequence of little-endian 64-bit words::

    encoded ids     blocks of at most ``block_ids`` token ids; every document starts a new block
    block offsets   the word offset of each block, followed by the end offset of the last block
    documents       per document: its id, a null flag (1 if the id is null) and its token count
    footer          document count, block count, block_ids, MAGIC

Tasks access the files through ``pyarrow.fs``, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import simple8b
from holdfast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    iter_sorted_groups,
    to_binary_array,
    to_list_array,
    utf8_bytes,
)
from holdfast.llm.id_ranges import compute_range_bounds, range_partition_id
from holdfast.llm.tasks import map_batches
from holdfast.llm.tokens import TextEncoder, read_tokenizer_json
from holdfast.operators.ordering import running_totals
from holdfast.sources.files import FileSystemClient

MAGIC = int.from_bytes(b"S8BTOK01", "little")
BLOCK_IDS = 512
FILE_BYTES = 256 << 20

_ENCODED_SCHEMA = "doc_id long, n_tokens long, words binary, block_words array<long>"
_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_documents long, n_tokens long, n_bytes long"
)
_IDS_PER_READ = 1 << 20


def _encode_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, block_ids: int
) -> pa.RecordBatch:
    lengths = np.diff(offsets)
    block_counts = -(-lengths // block_ids)
    starts = np.repeat(offsets[:-1], block_counts) + block_ids * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    words, word_offsets = simple8b.encode(ids, np.append(starts, len(ids)))
    doc_block_offsets = lengths_to_offsets(block_counts)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "words": to_binary_array(
                words.astype("<u8", copy=False), word_offsets[doc_block_offsets]
            ),
            "block_words": to_list_array(np.diff(word_offsets), doc_block_offsets),
        }
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))


def _write_file(
    folder: str,
    partition_id: int,
    file_number: int,
    batches: Iterable[pa.RecordBatch],
    block_ids: int,
) -> pa.RecordBatch:
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    name = f"part-{partition_id:07d}-{file_number:04d}-{uuid.uuid4().hex[:12]}.s8b"
    block_words, doc_entries = [], []
    with fs.open_output_stream(f"{path}/{name}") as stream:
        for batch in batches:
            stream.write(utf8_bytes(batch["words"])[0])
            block_words.append(from_list_array(batch["block_words"])[0].copy())
            ids = batch["doc_id"]
            doc_entries.append(
                np.column_stack(
                    [
                        ids.fill_null(0),
                        ids.is_null().cast(pa.int64()),
                        batch["n_tokens"],
                    ]
                )
            )
        block_offsets = lengths_to_offsets(np.concatenate(block_words))
        doc_table = np.concatenate(doc_entries)
        footer = [len(doc_table), len(block_offsets) - 1, block_ids, MAGIC]
        stream.write(
            np.concatenate([block_offsets, doc_table.ravel(), footer])
            .astype("<i8")
            .tobytes()
        )
        size = stream.tell()
    counts = {
        "n_documents": [len(doc_table)],
        "n_tokens": [int(doc_table[:, 2].sum())],
        "n_bytes": [size],
    }
    return pa.record_batch(
        {
            "part": np.int32([partition_id]),
            "number": np.int32([file_number]),
            "file": [name],
            **counts,
        }
    )


def _group_batches_by_file(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive batches into files of about ``file_bytes``, keyed by ascending file number."""
    bytes_seen = 0

    def assign_file_number(batch: pa.RecordBatch) -> int:
        nonlocal bytes_seen
        file_number, bytes_seen = bytes_seen // file_bytes, bytes_seen + batch.nbytes
        return file_number

    return groupby(batches, assign_file_number)


def _write(
    encoded_df: DataFrame,
    doc_ids_df: DataFrame,
    folder: str,
    file_bytes: int,
    block_ids: int,
) -> DataFrame:
    spark = encoded_df.sparkSession
    fs = FileSystemClient(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    output_uri = fs.qualified(folder)

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (partition_id,), partition_batches in iter_sorted_groups(batches, "part"):
            for file_number, file_batches in _group_batches_by_file(
                partition_batches, file_bytes
            ):
                yield _write_file(
                    output_uri, partition_id, file_number, file_batches, block_ids
                )

    bounds = compute_range_bounds(
        doc_ids_df, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = encoded_df.withColumn(
        "part", range_partition_id(F.col("doc_id"), bounds)
    )
    sorted_df = partitioned_df.repartitionById(
        len(bounds) + 1, "part"
    ).sortWithinPartitions("doc_id", "words")
    map_batches(sorted_df, write_partitions, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def write_token_ids(
    sequences: DataFrame,
    folder: str,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    file_bytes: int = FILE_BYTES,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Write arrays of token ids to a new folder and return its manifest.

    Null arrays are treated as empty and null elements are dropped. Null document ids sort first. Rows with duplicate
    ids are all kept, ordered by their encoded bytes. Other columns are ignored, and empty input writes no token files.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_chunk_bounds(
                np.diff(from_list_array(batch["ids"])[1]), _IDS_PER_READ
            ):
                yield _encode_batch(
                    batch["doc_id"][start:stop],
                    *from_list_array(batch["ids"][start:stop]),
                    block_ids,
                )

    df = sequences.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.array_compact(ids_col).alias("ids"),
    )
    return _write(
        map_batches(df, encode_batches, _ENCODED_SCHEMA),
        df.select("doc_id"),
        folder,
        file_bytes,
        block_ids,
    )


def write_texts(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int | None = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = FILE_BYTES,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Tokenize each text (null is treated as empty), append ``end_id`` and write as in :func:`write_token_ids`.

    Texts are tokenized and encoded map-side, so the only shuffle moves encoded data.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            row_offset = 0
            for ids, offsets in encoder.encode(batch["text"], end_id):
                yield _encode_batch(
                    batch["doc_id"].slice(row_offset, len(offsets) - 1),
                    ids,
                    offsets,
                    block_ids,
                )
                row_offset += len(offsets) - 1

    df = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    return _write(
        map_batches(df, encode_batches, _ENCODED_SCHEMA),
        df.select("doc_id"),
        folder,
        file_bytes,
        block_ids,
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its sizes and ``start``, the total token count of all preceding files."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    totals_df = running_totals(manifest_df, [], ["part", "number"], ["n_tokens"])
    return totals_df.select(
        *manifest_df.columns,
        (F.col("n_tokens_so_far") - F.col("n_tokens")).alias("start"),
    )


class TokenFile:
    """Random-access reader for the documents in an open token file, for Spark tasks and training data loaders."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_start = stream.size() // 8 - 4
        if (
            footer_start < 1
            or self._words(footer_start + 3, footer_start + 4)[0] != MAGIC
        ):
            raise ValueError("Not a complete Simple-8b token file")
        n_documents, n_blocks, block_ids = self._words(
            footer_start, footer_start + 3
        ).tolist()
        table_start = footer_start - 3 * n_documents
        doc_table = self._words(table_start, footer_start).reshape(n_documents, 3)
        self.doc_ids = pa.array(doc_table[:, 0], mask=doc_table[:, 1] == 1)
        self.lengths = doc_table[:, 2]
        self._first_words = self._words(table_start - n_blocks - 1, table_start)[
            lengths_to_offsets(-(-self.lengths // block_ids))
        ]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids of the documents at positions ``[start, stop)``, reading only their blocks."""
        return simple8b.decode(
            self._words(self._first_words[start], self._first_words[stop]).view("<u8")
        )

    def _words(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self._stream.read_at(8 * (stop - start), 8 * start), "<i8")


def read_token_ids(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``part`` and, optionally, ``ids``.

    ``start`` is the total token count of all preceding documents. The checksum is computed over a document's token ids
    as little-endian unsigned 32-bit integers.
    """
    input_uri = FileSystemClient(spark, folder).qualified(folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(input_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                doc_starts = entry["start"] + lengths_to_offsets(token_file.lengths)
                for start, stop in iter_chunk_bounds(token_file.lengths, _IDS_PER_READ):
                    ids, offsets = (
                        token_file.ids(start, stop),
                        doc_starts[start : stop + 1] - doc_starts[start],
                    )
                    ids_uint32 = ids.astype("<u4")
                    columns = {
                        "doc_id": token_file.doc_ids[start:stop],
                        "start": doc_starts[start:stop],
                        "n_tokens": np.diff(offsets),
                        "ids_crc32": [
                            zlib.crc32(ids_uint32[low:high])
                            for low, high in pairwise(offsets)
                        ],
                        "part": np.full(stop - start, entry["part"], np.int32),
                    }
                    yield pa.record_batch(
                        columns
                        | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
                    )

    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long, part int"
        + ", ids array<long>" * with_ids
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        read_manifest(spark, folder).repartition(n_partitions), read_files, schema
    )
