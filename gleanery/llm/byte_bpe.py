"""Byte-level BPE: parallel encoding of arbitrarily long texts, and decoding of token ids.

BPE merges bytes only within a pre-token (a match of the split pattern). A long text is split into
overlapping chunks, which tasks pre-tokenise independently. A chunk may start in the middle of a
pre-token, but once it reaches a boundary shared with the previous chunk, their later boundaries
match. The text is re-split at these shared boundaries, and the segments are encoded in parallel.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
"""

import base64
from array import array
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from gleanery.errors import DefinitionError
from gleanery.functions.arrow import (
    batch_udf,
    nondeterministic_batch_udf,
    limit_arrow_batch_size,
)
from gleanery.llm.tables import (
    unique_column_name,
    sanitize_text_column,
    with_struct_fields,
)
from gleanery.llm.workers import WorkerCachedResource
from gleanery.operators.ordering import latest_per_group

# Contractions, words, numbers, punctuation and whitespace, each with at most one leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Truncation can change a chunk's last two pre-tokens, e.g. a partial "'ll" becomes "'" and "l".
_UNSTABLE_PRE_TOKENS = 2
# Maps each character class in the split pattern to an ASCII member with no special meaning in it.
_CHAR_CLASS_PLACEHOLDERS = {
    r"\p{L}": "a",
    r"\p{N}": "0",
    r"\s": "\t",
    r"[^\s\p{L}\p{N}]": "!",
}


class BytePairCodec:
    """BPE encoder and decoder backed by a ranks file with one base64 token and its id per line."""

    def __init__(self, spark: SparkSession, ranks_file: str):
        limit_arrow_batch_size(spark)
        self._vocabulary = WorkerCachedResource(spark, ranks_file, _Vocabulary)

    def encode(
        self,
        docs: DataFrame,
        text_column: str = "text",
        *,
        chunk_chars: int = 32_768,
        overlap_chars: int = 256,
        with_decoded: bool = False,
    ) -> DataFrame:
        """Add a `token_ids` column with the ids of the full text, without special tokens.

        The ids do not depend on `chunk_chars` or `overlap_chars`. A text that fits in one chunk is
        encoded without a shuffle. If two adjacent chunks share no boundary, e.g. inside a word
        longer than the overlap, the rest of that text is encoded as a single segment.

        `with_decoded` also adds `decoded`, the result of `decode`, without needing a second Python
        worker per task.

        Null text is treated as empty and produces no ids. All rows are preserved, including
        duplicates, and each distinct long text is encoded only once. Empty input returns no rows.
        Existing columns with the same names as the output columns are overwritten.
        """
        if not 0 < 2 * overlap_chars <= chunk_chars:
            raise DefinitionError(
                "the overlap must be positive and at most half of a chunk"
            )
        vocabulary = self._vocabulary

        def encode_segment(segment: str) -> bytes:
            return vocabulary.get().encode(segment)

        def encode_and_decode(full_text: str) -> tuple[bytes, bytes]:
            packed = encode_segment(full_text)
            return packed, vocabulary.get().decode(packed)

        encode_udf = batch_udf(encode_segment, BinaryType())
        text = sanitize_text_column(text_column)
        is_long = F.length(text) > chunk_chars + overlap_chars
        digest = F.unhex(F.sha2(text, 256))

        long_docs = docs.filter(is_long)
        chunks = _chunks(long_docs.select(digest, text), chunk_chars, overlap_chars)
        segments = _align_chunks(chunks, chunk_chars, overlap_chars, vocabulary)
        join_key = unique_column_name(docs, "text_key")
        ids_column = unique_column_name(docs, "ids")
        encoded = (
            segments.withColumn("ids", encode_udf("piece"))
            .groupBy("digest")
            .agg(_ordered_concat("ids", "piece_no").alias("ids"))
            .select(F.struct("digest").alias(join_key), F.col("ids").alias(ids_column))
        )
        # A struct join key forces a separate shuffle, so Spark can handle duplicate-text skew.
        keyed = long_docs.withColumn(join_key, F.struct(digest.alias("digest")))
        joined = (
            keyed.join(encoded, join_key, "left")
            .withColumn("token_ids", F.col(ids_column))
            .drop(join_key, ids_column)
        )
        if not with_decoded:
            return (
                docs.filter(~is_long)
                .withColumn("token_ids", encode_udf(text))
                .union(joined)
            )
        schema = StructType.fromDDL("token_ids binary, decoded binary")
        round_trip = nondeterministic_batch_udf(encode_and_decode, schema)(text)
        short_docs = with_struct_fields(docs.filter(~is_long), round_trip, schema.names)
        return short_docs.union(joined.withColumn("decoded", self.decode("token_ids")))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed ids to raw bytes. Null input returns null; unknown ids raise an error.

        A full text decodes to its UTF-8 bytes. A partial sequence may end mid-character.
        """
        vocabulary = self._vocabulary

        def decode_ids(packed: bytes | None) -> bytes | None:
            return None if packed is None else vocabulary.get().decode(packed)

        return batch_udf(decode_ids, BinaryType())(token_ids)


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return F.shiftright(F.octet_length(token_ids), 2).cast("bigint")


class _Vocabulary:
    # tiktoken's splitter overflows the stack on a pre-token of about a million characters.
    _SAFE_CHARS = 200_000

    def __init__(self, content: bytes):
        lines = filter(None, map(bytes.split, content.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = partial(
            tiktoken.Encoding, "bpe", mergeable_ranks=ranks, special_tokens={}
        )
        self._splitting = self._encoding(pat_str=SPLIT_PATTERN)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        make_byte_encoder = partial(
            self._encoding, mergeable_ranks={bytes([n]): n for n in range(256)}
        )
        self._classes = {
            placeholder: make_byte_encoder(pat_str=pattern)
            for pattern, placeholder in _CHAR_CLASS_PLACEHOLDERS.items()
        }

    def pre_token_ends(self, text: str) -> list[int]:
        """Return the end offset of each pre-token, matching the encoder's splits.

        `regex` and the encoder may use different Unicode versions, so non-ASCII characters are
        classified by the encoder.
        """
        non_ascii = "".join(
            character for character in set(text) if not character.isascii()
        )
        placeholders = {
            ord(character): placeholder
            for placeholder, matcher in self._classes.items()
            for character in bytes(matcher.encode_ordinary(non_ascii)).decode()
        }
        return list(
            accumulate(
                map(len, regex.findall(SPLIT_PATTERN, text.translate(placeholders)))
            )
        )

    def encode(self, text: str) -> bytes:
        if len(text) <= self._SAFE_CHARS:
            ids = array("I", self._splitting.encode_ordinary(text))
        else:
            ids = array("I")
            pre_token_encoder = self._encoding(pat_str="(?s).+")
            for start, end in pairwise([0, *self.pre_token_ends(text)]):
                ids.extend(pre_token_encoder.encode_ordinary(text[start:end]))
        return np.asarray(ids, "<u4").tobytes()

    def decode(self, packed: bytes) -> bytes:
        tokens = self._tokens.take(np.frombuffer(packed, "<u4"))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()


def _chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split (digest, text) rows into distinct chunks with start offsets, shuffled across tasks."""

    def split_into_chunks(batches):
        for batch in batches:
            for digest, text in zip(*(column.to_pylist() for column in batch.columns)):
                starts = range(0, len(text) - overlap, size)
                chunks = [text[start : start + size + overlap] for start in starts]
                columns = {
                    "digest": [digest] * len(starts),
                    "start": starts,
                    "chunk": chunks,
                }
                yield pa.record_batch(columns)

    chunks = texts.mapInArrow(
        split_into_chunks, "digest binary, start bigint, chunk string"
    )
    return latest_per_group(chunks, ["digest", "start"], ["start"])


def _align_chunks(
    chunks: DataFrame, size: int, overlap: int, vocabulary: WorkerCachedResource
) -> DataFrame:
    """Realign chunks into numbered segments that start and end at true pre-token boundaries."""

    def find_overlap_boundaries(chunk: str) -> list[int]:
        stable_ends = vocabulary.get().pre_token_ends(chunk)[:-_UNSTABLE_PRE_TOKENS]
        # Whitespace splitting depends on what follows, so a segment must not end in whitespace.
        return [
            end
            for end in stable_ends
            if not overlap < end < size and not chunk[end - 1].isspace()
        ]

    text_window = Window.partitionBy("digest").orderBy("start")
    running_window = text_window.rowsBetween(Window.unboundedPreceding, 0)
    relative_ends = nondeterministic_batch_udf(
        find_overlap_boundaries, ArrayType(LongType())
    )("chunk")
    absolute_ends = F.transform("ends", lambda end: end + F.col("start"))
    shared_boundary = F.array_min(
        F.array_intersect("ends", F.lag("ends").over(text_window))
    )
    boundaries = (
        chunks.withColumn("ends", relative_ends)
        .withColumn("ends", absolute_ends)
        .withColumn("seam", F.when(F.col("start") == 0, 0).otherwise(shared_boundary))
        # A shared boundary is valid only if the previous chunk also started at a valid boundary.
        .withColumn(
            "proven", F.bool_and(F.col("seam").isNotNull()).over(running_window)
        )
        .withColumn(
            "cut", F.when(F.col("proven"), F.col("seam")).otherwise(F.col("start"))
        )
    )
    length = F.coalesce(
        F.lead("cut").over(text_window) - F.col("cut"), F.lit(size + overlap)
    )
    parts = boundaries.select(
        "digest",
        "start",
        F.count_if("proven").over(running_window).alias("piece_no"),
        F.substring("chunk", F.col("cut") - F.col("start") + 1, length).alias("part"),
    )
    by_segment = parts.repartition("digest", "piece_no").groupBy("digest", "piece_no")
    return by_segment.agg(_ordered_concat("part", "start").alias("piece"))


def _ordered_concat(value_column: str, order_by: str) -> Column:
    return F.expr(f"listagg({value_column}) WITHIN GROUP (ORDER BY {order_by})")
