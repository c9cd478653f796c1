"""A compact store for the token ids of a corpus.

The ids of all documents are concatenated into one stream and split into fixed-size blocks. Each
block is transposed into planes that hold the same byte or bit of every id. High-order planes are
nearly constant and low-order ones nearly random, so zstandard compresses them better separately.

A store is a directory with two Parquet tables, so it works on any file system and writes are safe
under task retries:

- `chunks`: each block's compressed `planes` and the `documents` that overlap it. Offsets are
  relative to the start of its `shard`, the range of documents written by one task. Only the last
  block of a shard can be partial.
- `index`: each block's `start` in the global stream, its size, its document id range and its file.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType
from tokenizers import AddedToken, Tokenizer

from gleanery.errors import DefinitionError
from gleanery.functions.arrow import batch_udf, limit_arrow_batch_size
from gleanery.functions.text import quoted
from gleanery.llm.tables import sanitize_text_column
from gleanery.llm.workers import WorkerCachedResource

_CHUNK_SCHEMA = """shard int, offset bigint, n_ids int, n_bytes int, plane_bits int,
    planes array<binary>, documents array<struct<doc_id bigint, offset bigint, n_tokens bigint>>"""
_INDEX_SCHEMA = """shard int, offset bigint, start bigint, n_ids int, n_bytes int,
    first_doc_id bigint, last_doc_id bigint, file string"""
_PART_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, part_start bigint, token_ids binary"
)

# The planes are already compressed. Small row groups let readers skip blocks they do not need.
_CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
}
_WORD_CACHE_SIZE = 2_000_000
_WORDS_PER_CALL = 200


def encode_planes(ids: np.ndarray, plane_bits: int, level: int = 3) -> list[bytes]:
    """Return a block's compressed planes, least significant first, omitting high zero planes."""
    compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        for plane in planes
    ]


def from_planes(planes: Iterable[bytes], plane_bits: int, n_ids: int) -> bytes:
    """Decode a block's planes into ids packed as little-endian unsigned 32-bit integers."""
    ids = np.zeros(n_ids, "<u4")
    for plane_idx, compressed in enumerate(planes):
        plane = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        digits = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= digits.astype(np.uint32) << int(plane_idx * plane_bits)
    return ids.tobytes()


class TokenStore:
    """A token store in the directory `path`. Ids are read back as little-endian 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        limit_arrow_batch_size(spark)
        self._spark, self.path = spark, path.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_ids: int = 65_536,
        plane_bits: int = 8,
        word_by_word: bool = False,
    ) -> "TokenStore":
        """Tokenize full texts with a `tokenizers` file and write them in ascending id order.

        No special token is added, except `end_id` after each document. `plane_bits` is 8 for byte
        planes or 1 for bit planes. `word_by_word` encodes each distinct word once, which is several
        times faster; set it only for a tokenizer that discards whitespace.

        Null text is treated as empty and produces only the end id. Every row is stored, including
        duplicates. Null ids sort first, and ties on id are broken by a hash of the text. Other
        columns are ignored. Empty input produces an empty store; an existing store raises an error.
        """
        if plane_bits not in (1, 8) or block_ids < 1:
            raise DefinitionError(
                "a plane has 1 or 8 bits of each id, and a block some ids"
            )
        encoder_type = _CachingWordEncoder if word_by_word else _TextEncoder
        encoder = WorkerCachedResource(self._spark, tokenizer_path, encoder_type)
        eos_bytes = np.array([end_id], "<u4").tobytes()
        schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_fields = {
                "shard": TaskContext.get().partitionId(),
                "plane_bits": plane_bits,
            }
            documents = (
                (doc_id, np.frombuffer(packed + eos_bytes, "<u4"))
                for batch in batches
                for doc_id, packed in zip(
                    batch[0].to_pylist(), encoder.get().encode(batch[1])
                )
            )
            for block_idx, (ids, spans) in enumerate(
                _split_into_blocks(documents, block_ids)
            ):
                planes = encode_planes(ids, plane_bits)
                sizes = {"n_ids": len(ids), "n_bytes": sum(map(len, planes))}
                content = {
                    "offset": block_idx * block_ids,
                    "planes": planes,
                    "documents": spans,
                }
                yield pa.RecordBatch.from_pylist(
                    [shard_fields | sizes | content], schema
                )

        texts = docs.select(
            F.col(quoted(id_column)).cast("bigint").alias("doc_id"),
            sanitize_text_column(text_column).alias("text"),
        )
        chunks = texts.orderBy("doc_id", F.xxhash64("text")).mapInArrow(
            write_shard, _CHUNK_SCHEMA
        )
        chunks.write.options(**_CHUNK_FILE_OPTIONS).parquet(f"{self.path}/chunks")
        self._build_index().write.parquet(f"{self.path}/index")
        return self

    def index(self) -> DataFrame:
        """Read the index table, which has one row of metadata per block."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def blocks(self, start: int, stop: int) -> DataFrame:
        """Return `start` and `token_ids` of blocks overlapping the stream range [`start`, `stop`).

        The blocks are located through the index, and no other block is decompressed.
        """
        overlapping = self.index().where(
            f"start < {stop:d} AND start + n_ids > {start:d}"
        )
        block_key = F.struct("shard", "offset")
        first, last = overlapping.agg(F.min(block_key), F.max(block_key)).first()
        shard, offset = F.col("shard"), F.col("offset")
        in_range = F.lit(False)
        if first:
            in_range = (
                shard.between(first.shard, last.shard)
                & ((shard > first.shard) | (offset >= first.offset))
                & ((shard < last.shard) | (offset <= last.offset))
            )
        ids = batch_udf(from_planes, BinaryType())("planes", "plane_bits", "n_ids")
        block_start = F.col("shard_start") + offset
        chunks = self._placed_chunks().where(in_range)
        return chunks.select(block_start.alias("start"), ids.alias("token_ids"))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` in the stream, `n_tokens` and `token_ids`.

        Only documents that cross a block boundary are shuffled for reassembly.
        """
        chunks = self._placed_chunks()
        complete_docs = chunks.mapInArrow(
            partial(_extract_document_parts, crossing=False), _PART_SCHEMA
        ).drop("part_start")
        parts = chunks.mapInArrow(
            partial(_extract_document_parts, crossing=True), _PART_SCHEMA
        )
        merged_ids = F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY part_start)")
        return complete_docs.union(
            parts.groupBy("doc_id", "start", "n_tokens").agg(merged_ids)
        )

    def _chunks(self) -> DataFrame:
        return self._spark.read.schema(_CHUNK_SCHEMA).parquet(f"{self.path}/chunks")

    def _placed_chunks(self) -> DataFrame:
        # Safe to broadcast: one row per writer task, regardless of data volume.
        shard_starts = (
            self.index().where("offset = 0").selectExpr("shard", "start AS shard_start")
        )
        return self._chunks().join(F.broadcast(shard_starts), "shard")

    def _build_index(self) -> DataFrame:
        chunks = self._chunks().withColumn("file", F.col("_metadata.file_name"))
        shard_sizes = self._chunks().groupBy("shard").agg(F.sum("n_ids").alias("size"))
        # The unpartitioned window and the broadcast handle only one row per writer task.
        start_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_starts = shard_sizes.select("shard", start_offset.alias("shard_start"))
        return chunks.join(F.broadcast(shard_starts), "shard").selectExpr(
            "shard",
            "offset",
            "shard_start + offset AS start",
            "n_ids",
            "n_bytes",
            "array_min(documents.doc_id) AS first_doc_id",
            "array_max(documents.doc_id) AS last_doc_id",
            "file",
        )


class _TextEncoder:
    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


class _CachingWordEncoder(_TextEncoder):
    """Caches token ids per word and tokenizes only cache misses, in newline-delimited batches."""

    def __init__(self, content: bytes):
        super().__init__(content)
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._line_end = self._tokenizer.token_to_id("\n")
        self._known = self._encode_words(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        distinct = words.dictionary
        hits = self._known.filter(pc.is_in(self._known["word"], distinct))
        misses = self._encode_words(
            distinct.filter(pc.invert(pc.is_in(distinct, hits["word"])))
        )
        # Evict the newest entries, since words first seen late tend to be the rarest.
        if self._known.num_rows > _WORD_CACHE_SIZE:
            self._known = self._known.slice(0, 3 * _WORD_CACHE_SIZE // 4)
        self._known = pa.concat_tables([self._known, misses])

        lookup = pa.concat_tables([hits, misses])
        indices = pc.index_in(distinct, lookup["word"]).take(words.indices)
        ids = lookup["ids"].combine_chunks().take(indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Table:
        word_array = words.to_numpy(zero_copy_only=False)
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids = self._ids("\n".join(word_array[start : start + _WORDS_PER_CALL]))
            packed, ends = (
                ids.tobytes(),
                (4 * np.flatnonzero(ids == self._line_end)).tolist(),
            )
            encoded += (
                packed[prev + 4 : end]
                for prev, end in pairwise([-4, *ends, len(packed)])
            )
        return pa.table({"word": words, "ids": pa.array(encoded, pa.binary())})


def _split_into_blocks(
    documents: Iterable[tuple], block_size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Split a shard into blocks, each with the id, offset and length of the documents in it."""
    buffer = []
    spans = []
    remaining = block_size
    offset = 0
    for doc_id, ids in documents:
        span = (doc_id, offset, len(ids))
        offset += len(ids)
        while len(ids):
            part, ids = ids[:remaining], ids[remaining:]
            buffer.append(part)
            spans.append(span)
            remaining -= len(part)
            if not remaining:
                yield np.concatenate(buffer), spans
                buffer, spans, remaining = [], [], block_size
    if buffer:
        yield np.concatenate(buffer), spans


def _extract_document_parts(
    batches: Iterator[pa.RecordBatch], crossing: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each block's complete documents or, if `crossing`, its partial documents."""
    types = [pa.int64()] * 4 + [pa.binary()]
    names = ["doc_id", "start", "n_tokens", "part_start", "token_ids"]
    for batch in batches:
        rows = []
        for chunk in batch.to_pylist():
            packed = from_planes(chunk["planes"], chunk["plane_bits"], chunk["n_ids"])
            for doc_id, offset, n_tokens in map(dict.values, chunk["documents"]):
                offset_in_block = offset - chunk["offset"]
                part = packed[
                    4 * max(offset_in_block, 0) : 4 * (offset_in_block + n_tokens)
                ]
                if (len(part) < 4 * n_tokens) == crossing:
                    start = chunk["shard_start"] + offset
                    rows.append(
                        (doc_id, start, n_tokens, max(-offset_in_block, 0), part)
                    )
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names)
