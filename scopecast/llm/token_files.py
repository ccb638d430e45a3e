"""Store token ids on disk as compressed bit or byte planes.

Token ids are split into fixed-size blocks. Each block is transposed so that a plane holds the same byte or bit of
every id, and each plane is compressed with zstandard. High and low planes have very different distributions, so
they compress better separately than interleaved.

Each saved version has three Parquet tables. Parquet is only a container: it lets executors write through Spark to
any file system, and output from failed tasks is discarded.

- ``segments``: runs of whole documents in ascending id order. Each row lists its documents and blocks, and
  ``planes`` holds the compressed planes, least significant first. Only a segment's last block may be partial.
- ``shards``: the global token offset of each shard. Segment offsets are relative to it.
- ``chunks``: the chunk index, with one row per block giving its token range and byte location.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, expr, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scopecast.llm.batches import to_binary_array, lengths_to_offsets, rechunk
from scopecast.llm.bpe import TOKEN, Encoder
from scopecast.llm.shards import MIN_SHARD_BYTES, iter_shards, sort_into_shards
from scopecast.llm.sharing import share
from scopecast.sources.storage import materialize_as_parquet
from scopecast.sources.versions import get_latest_version, new_version

BLOCK_IDS = 1 << 16
SEGMENTS_SCHEMA = (
    "shard bigint, segment bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "blocks array<struct<start: bigint, n_ids: int, byte_offset: int, plane_sizes: array<int>>>, planes binary"
)
# The planes are already compressed, and rows are large enough that the writer needs frequent page size checks.
_CONTAINER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "4",
}


@dataclass(frozen=True)
class PlaneCodec:
    """Codec between blocks of ``id_bytes``-byte token ids and compressed planes of ``plane_bits`` (8 or 1) bits."""

    id_bytes: int
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or not 1 <= self.id_bytes <= TOKEN.itemsize:
            raise ValueError("Planes have 1 or 8 bits, and ids 1 to 4 bytes.")

    def compress(self, ids: np.ndarray) -> list[bytes]:
        """Return one zstandard frame per plane. Frames include a checksum to detect corruption on read."""
        planes = ids.view(np.uint8).reshape(-1, TOKEN.itemsize)[:, : self.id_bytes].T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        compressor = zstandard.ZstdCompressor(level=self.level, write_checksum=True)
        return [
            compressor.compress(plane.tobytes())
            for plane in map(np.ascontiguousarray, planes)
        ]

    def restore(
        self, frames: bytes | memoryview, plane_sizes: Sequence[int], n_ids: int
    ) -> np.ndarray:
        """Decompress the block at the start of ``frames`` and return its token ids."""
        decompress = zstandard.ZstdDecompressor().decompress
        bounds = pairwise(lengths_to_offsets(plane_sizes))
        planes = np.stack(
            [
                np.frombuffer(decompress(frames[start:stop]), np.uint8)
                for start, stop in bounds
            ]
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        ids = np.zeros(n_ids, TOKEN)
        for byte_index, plane in enumerate(planes):
            ids.view(np.uint8)[byte_index :: TOKEN.itemsize] = plane
        return ids


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    plane_bits: int = 8,
    min_shard_bytes: int = MIN_SHARD_BYTES,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and publish them as a new version at ``path``.

    Null or empty text produces only the end id, long documents span multiple blocks, and duplicate rows are kept.
    Rows with a null id are also written; see ``sort_into_shards`` for null ordering and tie-breaking.
    """
    spark = docs.sparkSession
    codec = PlaneCodec(
        math.ceil(max(encoder.n_ids - 1, end_id).bit_length() / 8), plane_bits
    )
    shared_encoder = share(spark, encoder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEGMENTS_SCHEMA))

    def encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_shards(batches):
            segment_offset = 0
            for chunk in rechunk(shard_batches):
                ids, offsets = shared_encoder.value.encode(chunk["text"]).with_end_id(
                    end_id
                )
                blocks, planes = _compress_blocks(ids, codec, block_ids)
                row = [
                    shard,
                    segment_offset,
                    len(ids),
                    chunk["doc_id"].to_pylist(),
                    np.diff(offsets),
                    blocks,
                    planes,
                ]
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)
                segment_offset += len(ids)

    encoded = sort_into_shards(docs, min_bytes=min_shard_bytes).rows.mapInArrow(
        encode_shards, SEGMENTS_SCHEMA
    )
    with new_version(
        spark, path, codec=asdict(codec), block_ids=block_ids, end_id=end_id
    ) as version_dir:
        encoded.write.options(**_CONTAINER_OPTIONS).parquet(f"{version_dir}/segments")
        _write_index(_read_segments(spark, version_dir), version_dir)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

    The ids are packed as little-endian 32-bit integers.
    """
    version = get_latest_version(spark, path)
    codec = PlaneCodec(**version.notes["codec"])

    def decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            planes, offsets = memoryview(row["planes"]), lengths_to_offsets(
                row["doc_tokens"]
            )
            ids = [
                codec.restore(planes[b["byte_offset"] :], b["plane_sizes"], b["n_ids"])
                for b in row["blocks"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["shard_start"] + row["segment"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_binary_array(np.concatenate(ids), offsets),
                }
            )

    # Safe to broadcast: the table has at most ``MAX_SHARDS`` rows.
    shards = broadcast(spark.read.parquet(f"{version.folder}/shards"))
    segments = _read_segments(spark, version.folder).join(shards, "shard")
    return segments.mapInArrow(
        decode_segments,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)``, with one row of ``start`` and ``token_ids`` per overlapping block.

    Uses the chunk index so that only overlapping blocks are decompressed.
    """
    version = get_latest_version(spark, path)
    codec = PlaneCodec(**version.notes["codec"])
    index = spark.read.parquet(f"{version.folder}/chunks")
    candidates = index.where(
        col("start").between(start - version.notes["block_ids"], stop - 1)
    )
    overlapping = candidates.where(col("start") + col("n_ids") > start)
    first_shard, last_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
    segments = _read_segments(spark, version.folder).where(
        col("shard").between(first_shard, last_shard)
    )

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            ids = codec.restore(block["frames"], block["plane_sizes"], block["n_ids"])
            slice_start = max(start, block["start"])
            ids_in_range = ids[slice_start - block["start"] : stop - block["start"]]
            yield pa.record_batch(
                {"start": [slice_start], "token_ids": [ids_in_range.tobytes()]}
            )

    n_bytes = aggregate("plane_sizes", lit(0), lambda total, size: total + size)
    frames = col("planes").substr(col("byte_offset") + 1, n_bytes).alias("frames")
    joined = overlapping.join(
        segments.select("shard", "segment", "planes"), ["shard", "segment"]
    )
    blocks = joined.select("start", "n_ids", "plane_sizes", frames)
    return blocks.mapInArrow(decode_blocks, "start bigint, token_ids binary")


def _compress_blocks(
    ids: np.ndarray, codec: PlaneCodec, block_ids: int
) -> tuple[list[tuple], bytes]:
    blocks, planes = [], bytearray()
    for start in range(0, len(ids), block_ids):
        block = ids[start : start + block_ids]
        frames = codec.compress(block)
        blocks.append((start, len(block), len(planes), list(map(len, frames))))
        planes += b"".join(frames)
    return blocks, bytes(planes)


def _write_index(segments: DataFrame, version_dir: str) -> None:
    sizes = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_start = (F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")).alias(
        "shard_start"
    )
    shards = broadcast(
        materialize_as_parquet(
            sizes.select("shard", shard_start), f"{version_dir}/shards"
        )
    )
    blocks = segments.select("shard", "segment", inline("blocks")).join(shards, "shard")
    index = blocks.withColumn("start", expr("shard_start + segment + start")).drop(
        "shard_start"
    )
    index.write.parquet(f"{version_dir}/chunks")


def _read_segments(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{version_dir}/segments")
