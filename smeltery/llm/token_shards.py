"""Write and read a corpus as binary shards of token ids.

Each shard holds consecutive documents and can be memory-mapped for training. The format is
little-endian::

    header      "SMTK", bytes per id (u32), shard number (i64), first doc_id (i64), id count (u64)
    ids         concatenated token ids of all documents, as 16-bit or 32-bit integers
    boundaries  Elias-Fano: start offset of each document in ids, then the final end offset
    doc_ids     Elias-Fano: each doc_id minus the first; documents past its end have a null id
    a line feed

The two sequences total about two bytes per document, compared with sixteen for plain arrays.
Shards are stored under ``<folder>/shards`` and ordered by shard number. ``<folder>/manifest`` has
one Parquet row per shard. It is written last, so its presence marks the corpus as complete.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.arrays import boundaries, iter_chunks
from smeltery.llm.elias_fano import EliasFano
from smeltery.llm.encoders import worker_encoder
from smeltery.llm.frames import left_join_lookup, text_or_empty
from smeltery.llm.vocabularies import broadcast_vocabulary
from smeltery.operators.ordered import running_total
from smeltery.session import eager_shuffle_cleanup, get_shuffle_partitions
from smeltery.sources.scratch import staged
from smeltery.sources.storage import literal_path
from smeltery.workers import ship_library

MAGIC = b"SMTK"
SHARD_BYTES = 16 * 1024**2

_HEADER = struct.Struct("<4sIqqQ")
# A shard number is the partition id followed by a per-partition sequence number of this many bits.
_SEQUENCE_BITS = 32
_TASKS_PER_SLICE_BITS = 10
# Length of the text prefix used to range partition rows with duplicate or null ids.
_RANGE_CHARACTERS = 64


@dataclass(frozen=True)
class Shard:
    """A view over a shard's bytes. ``shard[i]`` returns the token ids of its i-th document."""

    number: int
    first_doc_id: int
    ids: np.ndarray
    boundaries: EliasFano
    doc_id_offsets: EliasFano

    @staticmethod
    def pack(
        shard_number: int,
        doc_ids: Sequence[int | None],
        documents: Sequence[bytes],
        bytes_per_id: int,
    ) -> bytes:
        """Serialize encoded documents to the shard format, excluding the trailing line feed."""
        bounds = boundaries([len(ids) // bytes_per_id for ids in documents])
        first_doc_id = doc_ids[0] or 0
        header = _HEADER.pack(
            MAGIC, bytes_per_id, shard_number, first_doc_id, bounds[-1]
        )
        offsets = np.array(
            [doc_id - first_doc_id for doc_id in doc_ids if doc_id is not None],
            np.uint64,
        )
        indexes = (EliasFano.encode(values).to_bytes() for values in (bounds, offsets))
        return b"".join([header, *documents, *indexes])

    @classmethod
    def from_buffer(cls, buffer: bytes | memoryview) -> Shard:
        magic, bytes_per_id, shard_number, first_doc_id, num_tokens = (
            _HEADER.unpack_from(buffer)
        )
        if magic != MAGIC:
            raise ValueError("This is not a token shard")
        ids = np.frombuffer(buffer, f"<u{bytes_per_id}", num_tokens, _HEADER.size)
        indexes = memoryview(buffer)[_HEADER.size + ids.nbytes :]
        bounds = EliasFano.from_buffer(indexes)
        offsets = EliasFano.from_buffer(indexes[bounds.nbytes :])
        return cls(shard_number, first_doc_id, ids, bounds, offsets)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        start, end = self.boundaries.select(index, index + 2)
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        """Return each document's id, or null if it has none."""
        offsets = self.doc_id_offsets.select(0, len(self.doc_id_offsets))
        non_null_ids = pa.array(offsets.view(np.int64) + self.first_doc_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(len(self) - len(non_null_ids), non_null_ids.type)]
        )


def write_token_shards(
    docs: DataFrame,
    output_folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    by_word: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    ``output_folder`` should be a new location. ``tokenizer_path`` points to a ``tokenizers`` file.
    No other special tokens are added. For tokenizers that discard whitespace, ``by_word`` produces
    the same ids many times faster by encoding each distinct word once.

    Null and empty texts encode to ``eos_id`` alone. Documents are never split, so a shard may
    exceed ``shard_bytes``. Rows with duplicate or null ids are all written, ordered by text, with
    null ids last. Empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    ship_library(spark)
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value, eos_id, by_word)
        encoded = chain.from_iterable(
            zip(chunk["id"].to_pylist(), encoder.encode(chunk["text"]))
            for chunk in iter_chunks(batches)
        )
        first_shard_number = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for shard_number, documents in enumerate(
            _group_into_shards(encoded, shard_bytes), first_shard_number
        ):
            content = Shard.pack(shard_number, *zip(*documents), encoder.width)
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), text_or_empty().alias("text")
    )
    id_order = F.asc_nulls_last("id")
    text_prefix = F.left("text", F.lit(_RANGE_CHARACTERS))
    partitioned_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), id_order, text_prefix
    )
    shards_df = partitioned_df.sortWithinPartitions(id_order, "text").mapInArrow(
        pack_shards, "content binary"
    )
    # Spark has no binary writer, but its text writer copies bytes unchanged. It also supports any
    # storage that Spark does and guarantees that only one attempt per task is committed.
    writer = shards_df.select(F.col("content").cast("string")).write
    with eager_shuffle_cleanup(spark):
        writer.options(maxRecordsPerFile=1, compression="none").text(
            f"{output_folder}/shards"
        )
    vocabulary.destroy()
    _write_manifest(spark, output_folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``shard``, in-shard ``offset``, ``n_tokens`` and ``ids``.

    The token ids are packed as little-endian unsigned 32-bit integers.
    """

    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in _open_shards(batches):
            bounds = shard.boundaries.select(0, len(shard) + 1).astype(np.int64)
            buffers = [
                None,
                pa.py_buffer(4 * bounds),
                pa.py_buffer(shard.ids.astype("<u4")),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(shard), buffers)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(),
                    "shard": np.full(len(shard), shard.number),
                    "offset": bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ids.cast(pa.binary()),
                }
            )

    schema = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint, ids binary"
    return _read_shard_files(spark, folder).mapInArrow(unpack_shards, schema)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file``, ``first_doc_id``, ``documents``, ``tokens`` and ``start`` per ``shard``."""
    return spark.read.parquet(literal_path(f"{folder}/manifest"))


def with_corpus_start(docs: DataFrame, folder: str) -> DataFrame:
    """Add ``start``, the corpus-wide token offset, to rows with ``shard`` and ``offset``."""
    starts_df = read_manifest(docs.sparkSession, folder).select("shard", "start")
    return left_join_lookup(docs, "shard", starts_df).withColumn(
        "start", F.col("start") + F.col("offset")
    )


def _group_into_shards(
    documents: Iterator[tuple[int, bytes]], shard_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    buffer, buffered_bytes = [], 0
    for doc_id, ids in documents:
        buffer.append((doc_id, ids))
        if (buffered_bytes := buffered_bytes + len(ids)) >= shard_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(literal_path(f"{folder}/shards"), "binaryFile").select(
        "path", "content"
    )


def _open_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield path, Shard.from_buffer(memoryview(content.as_buffer()))


def _write_manifest(spark: SparkSession, folder: str) -> None:
    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, shard in _open_shards(batches):
            yield pa.record_batch(
                {
                    "shard": [shard.number],
                    "file": [path.rpartition("/")[2]],
                    "first_doc_id": shard.doc_ids()[:1],
                    "documents": [len(shard)],
                    "tokens": [len(shard.ids)],
                }
            )

    schema = "shard bigint, file string, first_doc_id bigint, documents bigint, tokens bigint"
    with staged(
        _read_shard_files(spark, folder).mapInArrow(extract_metadata, schema)
    ) as shards_df:
        slice_id = F.shiftright("shard", _SEQUENCE_BITS + _TASKS_PER_SLICE_BITS)
        cumulative_df = running_total(shards_df, [], ["shard"], "tokens", slice_id)
        manifest_df = cumulative_df.selectExpr(
            *shards_df.columns, "running - tokens AS start"
        )
        manifest_df.write.parquet(f"{folder}/manifest")
