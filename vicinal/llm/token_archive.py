"""Compressed storage for token ids, with random access to individual documents.

Short documents compress poorly on their own and are slow to extract from a long stream, so each is
stored as one Zstandard frame using a dictionary trained on the corpus. An archive is a directory of
three tables, all written by Spark, so it works on any file system and tolerates task retries::

    blocks/     (block, dictionary_sha256, documents, data): concatenated frames, in id order
    index/      (doc_id, start, n_tokens, block, offset, size): the location of each frame
    manifest/   the dictionary, its SHA-256 and the serialization settings; written last

``start`` is the number of tokens in all preceding documents, and ``offset`` is the frame's byte
offset within its block's ``data``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    inline,
    left,
    lit,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vicinal.errors import AlreadyExists, FailedPrecondition, InvalidArgument, NotFound
from vicinal.llm.buffers import rebatch_by_text_size
from vicinal.llm.rows import select_id_and_text
from vicinal.llm.sampling import sample_by_hash
from vicinal.llm.token_frames import FrameCodec, TokenSerializer, train_dictionary
from vicinal.llm.word_tokenizer import BroadcastVocabulary
from vicinal.plans.joins import broadcast_if_small, filter_by_values
from vicinal.plans.scratch import local_frame, materialize
from vicinal.plans.sizing import MEBIBYTE, num_cores, estimated_bytes
from vicinal.sources.files import StorageDirectory

# Within a block, ``start`` is relative to the beginning of the shard.
_LOCATIONS_TYPE = (
    "array<struct<doc_id: long, start: long, n_tokens: long, offset: int, size: int>>"
)
_BLOCKS_SCHEMA = (
    f"block long, dictionary_sha256 string, documents {_LOCATIONS_TYPE}, data binary"
)
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, block long, offset int, size int"
)
_MANIFEST_SCHEMA = """dictionary binary, dictionary_sha256 string, vocabulary_sha256 string,
    id_bytes int, end_id long, shard_starts array<long>"""
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# A block id is the shard id followed by this many bits for the block's index within the shard.
_BLOCK_BITS = 32
# Frames are already compressed. One Parquet page per block lets a lookup read only that block.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.page.size": 64 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.check.estimate": "false",
    "parquet.block.size": 32 * MEBIBYTE,
    "parquet.enable.dictionary#data": "false",
    "parquet.column.statistics.enabled#data": "false",
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Partitioning and compression settings. They do not affect the data that is read back.

    :param sample_documents: maximum number of documents used to train the dictionary.
    :param sample_chars: maximum number of characters used from each sampled document.
    :param shard_bytes: approximate input size that each task sorts and writes.
    :param block_bytes: approximate number of bytes read by a single-document lookup.
    """

    dictionary_bytes: int = 110 * 1024
    sample_documents: int = 2048
    sample_chars: int = 4096
    level: int = 3
    shard_bytes: int = 32 * MEBIBYTE
    block_bytes: int = 128 * 1024


class TokenArchive:
    """Reader for a completed archive. Validates the dictionary against its digest on open."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        manifest = (
            self._table("manifest", _MANIFEST_SCHEMA).first()
            if self._is_whole()
            else None
        )
        if manifest is None:
            raise NotFound(f"{path} holds no finished token archive")
        self.dictionary = bytes(manifest.dictionary)
        self.dictionary_sha256 = manifest.dictionary_sha256
        self.vocabulary_sha256 = manifest.vocabulary_sha256
        self.serialization = TokenSerializer(manifest.id_bytes, manifest.end_id)
        self._shard_starts = manifest.shard_starts
        if FrameCodec(self.dictionary).sha256 != self.dictionary_sha256:
            raise FailedPrecondition(
                f"the dictionary of {path} does not match its digest"
            )

    @property
    def n_tokens(self) -> int:
        """Total number of tokens across all documents, including end-of-document tokens."""
        return self._shard_starts[-1]

    def index(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, block, offset, size)``, stored in id order."""
        return self._table("index", _INDEX_SCHEMA)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for all documents, without a shuffle.

        ``ids`` contains little-endian unsigned 32-bit integers, including the end-of-document id.
        """
        return self._restored(_with_shard_starts(self._blocks(), self._shard_starts))

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Return the :meth:`documents` rows for the ids in a single-column DataFrame.

        Unknown and null ids are ignored. Only the blocks containing the requested documents are
        read, and only the requested frames are decompressed.
        """
        locations = filter_by_values(self.index(), "doc_id", doc_ids)
        locations_agg = collect_list(
            struct("doc_id", "start", "n_tokens", "offset", "size")
        )
        requested = materialize(
            locations.groupBy("block").agg(locations_agg.alias("documents"))
        )
        blocks = filter_by_values(
            self._blocks().drop("documents"), "block", requested.select("block")
        )
        matched_blocks = blocks.join(broadcast_if_small(requested), "block")
        return self._restored(matched_blocks.withColumn("shard_start", lit(0)))

    def _restored(self, blocks: DataFrame) -> DataFrame:
        dictionary = self.dictionary
        serializer = self.serialization

        def decompress_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = FrameCodec(dictionary)
            for batch in batches:
                for row in range(len(batch)):
                    locations = batch["documents"][row].values
                    data = memoryview(batch["data"][row].as_buffer())
                    digest = batch["dictionary_sha256"][row].as_py()
                    spans = zip(
                        *(
                            locations.field(name).to_pylist()
                            for name in ("offset", "size")
                        )
                    )
                    decompressed = [
                        codec.restore(data[offset : offset + size], digest)
                        for offset, size in spans
                    ]
                    shard_start = batch["shard_start"][row].as_py()
                    token_counts = [
                        len(document) // serializer.id_bytes
                        for document in decompressed
                    ]
                    columns = {
                        "doc_id": locations.field("doc_id"),
                        "start": locations.field("start").to_numpy() + shard_start,
                        "n_tokens": pa.array(token_counts, pa.int64()),
                        "ids": serializer.deserialize(decompressed).cast(pa.binary()),
                    }
                    yield pa.record_batch(columns)

        return blocks.mapInArrow(decompress_blocks, _DOCUMENTS_SCHEMA)

    def _is_whole(self) -> bool:
        return StorageDirectory(self.spark, self.path).exists("manifest")

    def _blocks(self) -> DataFrame:
        return self._table("blocks", _BLOCKS_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def write_token_archive(
    docs: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> TokenArchive:
    """Tokenize ``docs (doc_id, text)`` and write the token ids to a new ``path`` in id order.

    Each text is tokenized once and in full, regardless of length. A null or empty text produces
    only ``end_id``. Every row is written: null ids sort last, and duplicate ids are ordered by a
    hash of the text. Other columns are ignored, and empty input produces an empty archive.

    :param vocabulary: path to a ``tokenizers`` library file; see :class:`BroadcastVocabulary`.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    if StorageDirectory(spark, path).exists():
        raise AlreadyExists(f"the path {path} already exists")
    if not 0 <= end_id < 2**32:
        raise InvalidArgument("the end id must be an unsigned 32-bit integer")
    broadcast_vocab = BroadcastVocabulary(spark, vocabulary)
    id_bytes = 2 if max(broadcast_vocab.largest_id, end_id) < 2**16 else 4
    serializer = TokenSerializer(id_bytes, end_id)
    load_tokenizer = broadcast_vocab.load
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def serialize_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in rebatch_by_text_size(batches):
            documents = serializer.serialize(load_tokenizer().encode(batch["text"]))
            yield from zip(batch["doc_id"].to_pylist(), documents)

    def train_on_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = sorted({document for _, document in serialize_documents(batches)})
        trained_dictionary = train_dictionary(
            samples, layout.dictionary_bytes, layout.level
        )
        yield pa.record_batch(
            {"dictionary": pa.array([trained_dictionary], pa.binary())}
        )

    prefixes = texts.withColumn("text", left("text", lit(layout.sample_chars)))
    sample = sample_by_hash(prefixes, layout.sample_documents, "doc_id").coalesce(1)
    dictionary_rows = sample.mapInArrow(train_on_sample, "dictionary binary").collect()
    dictionary = bytes(dictionary_rows[0].dictionary) if dictionary_rows else b""

    def compress_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FrameCodec(dictionary, layout.level)
        shard_id = TaskContext.get().partitionId()
        shard_blocks = _fill_blocks(
            serialize_documents(batches), codec, id_bytes, layout.block_bytes
        )
        for block_id, (locations, data) in enumerate(
            shard_blocks, start=shard_id << _BLOCK_BITS
        ):
            yield pa.record_batch(
                [[block_id], [codec.sha256], [locations], [data]], schema
            )

    blocks = _shard_by_id(docs, layout.shard_bytes).mapInArrow(
        compress_shard, _BLOCKS_SCHEMA
    )
    blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{path}/blocks")
    shard_starts = _write_index(
        spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks"), path
    )
    digests = FrameCodec(dictionary).sha256, broadcast_vocab.sha256
    manifest = (dictionary, *digests, id_bytes, end_id, shard_starts)
    local_frame(spark, [manifest], _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{path}/manifest"
    )
    return TokenArchive(spark, path)


def _shard_by_id(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort by id. Runs before tokenizing, as Spark reads sort input twice."""
    input_bytes = estimated_bytes(docs)
    num_rows = docs.count()
    parallelism = min(2 * num_cores(docs.sparkSession), input_bytes // MEBIBYTE)
    num_shards = max(1, min(max(parallelism, input_bytes // shard_bytes), num_rows))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    return (
        select_id_and_text(docs)
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _fill_blocks(
    documents: Iterable[tuple[int | None, bytes]],
    codec: FrameCodec,
    id_bytes: int,
    block_bytes: int,
) -> Iterator[tuple[list[tuple], bytes]]:
    """Yield the document locations and concatenated frames for each block in a shard."""
    locations, data, start = [], bytearray(), 0
    for doc_id, document in documents:
        frame = codec.compress(document)
        n_tokens = len(document) // id_bytes
        locations.append((doc_id, start, n_tokens, len(data), len(frame)))
        data += frame
        start += n_tokens
        if len(data) >= block_bytes:
            yield locations, bytes(data)
            locations, data = [], bytearray()
    if locations:
        yield locations, bytes(data)


def _write_index(blocks: DataFrame, path: str) -> list[int]:
    """Write the index without reading the frames; return shard token offsets, then the total."""
    locations = blocks.select(
        shiftright("block", _BLOCK_BITS).alias("shard"), inline("documents")
    )
    tokens_by_shard = dict(locations.groupBy("shard").sum("n_tokens").collect())
    totals = (
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    )
    shard_starts = list(accumulate(totals, initial=0))
    exploded = _with_shard_starts(blocks, shard_starts).select("*", inline("documents"))
    index = exploded.withColumn("start", col("start") + col("shard_start"))
    index.select(StructType.fromDDL(_INDEX_SCHEMA).names).write.parquet(f"{path}/index")
    return shard_starts


def _with_shard_starts(blocks: DataFrame, shard_starts: list[int]) -> DataFrame:
    starts_table = pa.table(
        {"shard": range(len(shard_starts)), "shard_start": shard_starts}
    )
    starts_df = broadcast_if_small(blocks.sparkSession.createDataFrame(starts_table))
    return blocks.withColumn("shard", shiftright("block", _BLOCK_BITS)).join(
        starts_df, "shard"
    )
