"""Store a tokenized corpus as range-coded, checksummed blocks in ascending `doc_id` order.

A store is a directory with two Parquet tables, so Spark's commit protocol handles task failures on
any file system. `blocks` has one row per block, with its offset, `doc_id` range and payload.
`shards` is written last and holds each shard's global token offset. Blocks can be decoded
independently and use this little-endian layout:

    "TOK1" | document count u32 | CRC-32 of the ids as u32 | each doc_id i64 | each length u32
           | ids encoded by `range_coder` | CRC-32 of all preceding bytes
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from staymart.llm import range_coder
from staymart.llm.tasks import (
    map_chunks,
    lengths_to_offsets,
    prepare_executors,
    sanitize_text,
)
from staymart.llm.tokenizing import encoder_for

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sII")
_CHECKSUM = struct.Struct("<I")

_BLOCK_SCHEMA = (
    "shard int, start_in_shard bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint,"
    " content binary"
)
_SHARD_SCHEMA = "shard int, shard_start bigint"
# Blocks are large and already compressed. Small row groups keep writers' and readers' memory low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#content": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_ENCODE_BYTES = 4 << 20


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` encoded as little-endian, unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


@dataclass(frozen=True)
class Block:
    """A group of whole documents: their ids, token counts and concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        columns = zip(*((block.doc_ids, block.lengths, block.ids) for block in blocks))
        return cls(*map(np.concatenate, columns))

    def split(self, min_tokens: int) -> tuple["Block", "Block"]:
        """Split at the first document boundary at or after `min_tokens` tokens."""
        ends = np.cumsum(self.lengths)
        n_docs = int(np.searchsorted(ends, min_tokens)) + 1
        return (
            Block(
                self.doc_ids[:n_docs],
                self.lengths[:n_docs],
                self.ids[: ends[n_docs - 1]],
            ),
            Block(
                self.doc_ids[n_docs:],
                self.lengths[n_docs:],
                self.ids[ends[n_docs - 1] :],
            ),
        )

    def pack(self) -> bytes:
        body = (
            _HEADER.pack(_MAGIC, len(self.doc_ids), ids_checksum(self.ids))
            + self.doc_ids.astype("<i8").tobytes()
            + self.lengths.astype("<u4").tobytes()
            + range_coder.encode(self.ids)
        )
        return body + _CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def unpack(cls, content: bytes) -> "Block":
        body = memoryview(content)[: -_CHECKSUM.size]
        if not (
            content.startswith(_MAGIC)
            and content.endswith(_CHECKSUM.pack(zlib.crc32(body)))
        ):
            raise CorruptBlockError("the stored bytes have changed")
        _, n_docs, checksum = _HEADER.unpack_from(body)
        block = cls(
            np.frombuffer(body, "<i8", n_docs, _HEADER.size).copy(),
            np.frombuffer(body, "<u4", n_docs, _HEADER.size + 8 * n_docs),
            range_coder.decode(body[_HEADER.size + 12 * n_docs :]),
        )
        if ids_checksum(block.ids) != checksum:
            raise CorruptBlockError("the decoded ids are not those that were written")
        return block


def _resize_blocks(chunks: Iterable[Block], min_tokens: int) -> Iterator[Block]:
    buffer: list[Block] = []
    for chunk in chunks:
        buffer.append(chunk)
        while sum(len(block.ids) for block in buffer) >= min_tokens:
            full_block, remainder = Block.joined(buffer).split(min_tokens)
            buffer = [remainder]
            yield full_block
    if any(len(block.ids) for block in buffer):
        yield Block.joined(buffer)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    block_ids: int = 1 << 21,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each document, append `eos_id` and write a new token store to `path`.

    `tokenizer_file` is a `tokenizer.json` on the machine that submits the job. A block is flushed
    once it reaches `block_ids` tokens. Documents are never split, so a very long one produces an
    oversized block. Null or empty text is stored as just `eos_id`. Rows with a null `doc_id` cannot
    be ordered and are dropped; rows with a duplicate `doc_id` are all written, ordered by text.
    Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batch: pa.RecordBatch) -> Block:
        ids, offsets = encoder_for(tokenizer_json.value, specials_as_text).encode(
            batch["text"]
        )
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        return Block(np.array(batch["doc_id"]), np.diff(offsets) + 1, ids_with_eos)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        start = 0
        for block in _resize_blocks(map(tokenize, batches), block_ids):
            yield pa.record_batch(
                {
                    "shard": shard,
                    "start_in_shard": [start],
                    "n_ids": [len(block.ids)],
                    "first_doc_id": block.doc_ids[:1],
                    "last_doc_id": block.doc_ids[-1:],
                    "content": [block.pack()],
                }
            )
            start += len(block.ids)

    sorted_documents = (
        documents.select(col("doc_id").cast("bigint"), sanitize_text())
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks = map_chunks(sorted_documents, encode_shard, _BLOCK_SCHEMA, _ENCODE_BYTES)
    blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/blocks")

    # Safe to collect: there is only one row per writer task.
    shard_sizes = sorted(
        _read_blocks(spark, path).groupBy("shard").sum("n_ids").collect()
    )
    shard_starts = list(accumulate((size for _, size in shard_sizes), initial=0))[:-1]
    shard_index = {
        "shard": pa.array([shard for shard, _ in shard_sizes], pa.int32()),
        "shard_start": pa.array(shard_starts, pa.int64()),
    }
    spark.createDataFrame(pa.table(shard_index)).write.parquet(f"{path}/shards")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `ids` and `ids_crc32`.

    A corrupt block raises `CorruptBlockError`, and a partially written store cannot be opened.
    """
    prepare_executors(spark)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch["start"].to_pylist(), batch["content"]):
                block = Block.unpack(content.as_py())
                offsets = lengths_to_offsets(block.lengths)
                yield pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "start": start + offsets[:-1],
                        "ids": pa.ListArray.from_arrays(offsets, block.ids),
                        "ids_crc32": list(
                            map(ids_checksum, np.split(block.ids, offsets[1:-1]))
                        ),
                    }
                )

    # The shard index holds 12 bytes per writer task, so it is always small enough to broadcast.
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    blocks = (
        _read_blocks(spark, path)
        .join(broadcast(shards), "shard")
        .select(start, "content")
    )
    schema = "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"
    return blocks.mapInArrow(decode_blocks, schema)
