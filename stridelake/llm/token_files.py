"""Read and write token ids as compact binary files, sorted by document id.

Token ids are replaced by their corpus frequency rank, so the most frequent fit in one byte. Each rank takes one to
four bytes, and the widths are stored separately in control bytes, two bits per rank. Decoding uses a branchless
table lookup on each control byte (Lemire, Kurz and Rupp, "Stream VByte", 2018).

A dataset is a directory with the following layout. All numbers are little-endian:

    vocabulary.bin    the token id of each rank, as uint32
    shards/N.tok      consecutive documents, starting at global token offset N
    manifest/         Parquet with each shard's file, start, n_documents and n_tokens; written last

A shard is a sequence of blocks. Each block contains a header (`_HEADER_FORMAT`), one `_DOCUMENT_DTYPE` record per
document, the control bytes and the data bytes.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stridelake.functions.sql import named
from stridelake.llm.batches import (
    Columns,
    map_partitions,
    lengths_to_offsets,
    pack_ragged,
    unpack_ragged,
)
from stridelake.llm.documents import DOC_ID, TEXT
from stridelake.llm.steps import store
from stridelake.llm.tokenization import (
    TOKEN_ID_DTYPE,
    EncodedBatch,
    Vocabulary,
    map_encoded,
)
from stridelake.sources import files
from stridelake.sources.scratch import ScratchSpace

_MAGIC = b"TOK1"
# Magic bytes, document count, body length in bytes, and CRC-32 of the body.
_HEADER_FORMAT = "<4sIQI"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = "file string, start bigint, n_documents bigint, n_tokens bigint"

# For each control byte, a mask of which of the 16 bytes of its four ranks are stored.
_CONTROL_BYTE_MASKS = np.array(
    [
        [byte <= control >> 2 * slot & 3 for slot in range(4) for byte in range(4)]
        for control in range(256)
    ]
)


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, folder: str) -> None:
    """Tokenize `docs` (doc_id, text) and write them to a new `folder`, which must be accessible to all executors.

    Every row becomes a document, including duplicates. Rows with the same id are ordered deterministically by text
    hash, and null ids sort last. A null or empty text is encoded as just the end-of-document id. Empty input
    produces no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    location = files.to_arrow_uri(spark, folder)
    sorted_docs = docs.select(
        *named(doc_id=DOC_ID, text=TEXT, text_hash=f"xxhash64({TEXT})")
    )
    sorted_docs = sorted_docs.orderBy(sorted_docs.doc_id.asc_nulls_last(), "text_hash")

    with ScratchSpace(spark) as scratch:
        schema = "part int, place bigint, doc_id bigint, n_tokens bigint, ids binary"
        tokens = store(
            map_encoded(sorted_docs, vocabulary, _add_partition_offsets, schema),
            scratch,
        )
        ranking = _rank_ids_by_frequency(tokens)
        # Collects only one row per sort partition.
        part_sizes = sorted(tokens.groupBy("part").sum("n_tokens").collect())
        part_starts = dict(
            zip(
                (part for part, _ in part_sizes),
                accumulate((size for _, size in part_sizes), initial=0),
            )
        )

        file_system, root = FileSystem.from_uri(location)
        file_system.create_dir(f"{root}/shards")
        with file_system.open_output_stream(f"{root}/vocabulary.bin") as out:
            out.write(ranking.tobytes())
        write = partial(
            _write_shards, location=location, ranking=ranking, part_starts=part_starts
        )
        map_partitions(tokens, write, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one row per document: doc_id, start (global token offset), n_tokens and packed uint32 `ids`."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    read = partial(_read_shards, location=files.to_arrow_uri(spark, folder))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(
        shards.repartitionByRange(max(shards.count(), 1), "start"), read, schema
    )


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes. The last group of four is zero-padded."""
    groups = (
        np.concatenate([ranks, np.zeros(-len(ranks) % 4, TOKEN_ID_DTYPE)])
        .astype(TOKEN_ID_DTYPE)
        .reshape(-1, 4)
    )
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, slot] << 2 * slot for slot in range(4))
    return control, np.compress(
        _CONTROL_BYTE_MASKS.take(control, axis=0).ravel(), groups.ravel().view(np.uint8)
    )


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values from the output of `encode_ranks`."""
    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[np.flatnonzero(_CONTROL_BYTE_MASKS.take(control, axis=0))] = data
    return decoded_bytes.view(TOKEN_ID_DTYPE)[:count]


def _add_partition_offsets(encoded: Iterator[EncodedBatch]) -> Iterator[Columns]:
    """Add each document's sort partition id (`part`) and its token offset within that partition (`place`)."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch, ids, offsets in encoded:
        yield {
            "part": np.full(len(batch), partition_id),
            "place": token_offset + offsets[:-1],
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": pack_ragged(ids, offsets),
        }
        token_offset += len(ids)


def _rank_ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """Return the distinct token ids by descending frequency, then by id. The result is bounded by the vocabulary size."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(
                unpack_ragged(batch["ids"], TOKEN_ID_DTYPE)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield {"id": np.flatnonzero(totals), "n": totals[totals > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_ids, "id bigint, n bigint"
    )
    ids, counts = map(
        np.asarray, partial_counts.groupBy("id").sum("n").toArrow().columns
    )
    return ids[np.lexsort([ids, -counts])].astype(TOKEN_ID_DTYPE)


def _split_contiguous_batches(
    batches: Iterator[pa.RecordBatch], part_starts: dict[int, int]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into slices of contiguous documents, and yield each with its shard's starting token offset."""
    shard_start = previous_end = -1
    for batch in batches:
        starts = batch["place"].to_numpy() + [
            part_starts[part] for part in batch["part"].to_numpy().tolist()
        ]
        ends = starts + batch["n_tokens"].to_numpy()
        for first, stop in pairwise(
            [0, *np.flatnonzero(starts[1:] != ends[:-1]) + 1, len(batch)]
        ):
            if starts[first] != previous_end:
                shard_start = int(starts[first])
            previous_end = ends[stop - 1]
            yield shard_start, batch.slice(first, stop - first)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    location: str,
    ranking: np.ndarray,
    part_starts: dict[int, int],
) -> Iterator[Columns]:
    """Write each shard to a temporary file, rename it once complete, and yield its manifest row. Retries are idempotent."""
    file_system, root = FileSystem.from_uri(location)
    rank_by_id = np.zeros(ranking.max(initial=0) + 1, TOKEN_ID_DTYPE)
    rank_by_id[ranking] = np.arange(len(ranking))
    for start, shard_batches in groupby(
        _split_contiguous_batches(batches, part_starts), lambda item: item[0]
    ):
        shard_name = f"shards/{start:020d}.tok"
        temp_path = f"{root}/shards/.{uuid.uuid4().hex}"
        n_documents = n_tokens = 0
        with file_system.open_output_stream(temp_path) as out:
            for _, batch in shard_batches:
                ids, offsets = unpack_ragged(batch["ids"], TOKEN_ID_DTYPE)
                out.write(
                    _block(batch["doc_id"], np.diff(offsets), rank_by_id.take(ids))
                )
                n_documents += len(batch)
                n_tokens += len(ids)
        file_system.move(temp_path, f"{root}/{shard_name}")
        yield {
            "file": [shard_name],
            "start": [start],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }


def _block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_null(), lengths], dtype=_DOCUMENT_DTYPE
    )
    body = b"".join(section.tobytes() for section in (documents, *encode_ranks(ranks)))
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(documents), len(body), zlib.crc32(body))
        + body
    )


def _read_block(shard: BinaryIO, shard_name: str) -> tuple[np.ndarray, np.ndarray]:
    header = shard.read(struct.calcsize(_HEADER_FORMAT))
    if len(header) < struct.calcsize(_HEADER_FORMAT) or not header.startswith(_MAGIC):
        raise CorruptShardError(f"{shard_name} lacks a block")
    _, n_documents, n_bytes, checksum = struct.unpack(_HEADER_FORMAT, header)
    body = shard.read(n_bytes)
    if zlib.crc32(body) != checksum:
        raise CorruptShardError(f"a block of {shard_name} does not match its checksum")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    n_tokens = int(documents["n_tokens"].sum())
    control, data = np.split(
        np.frombuffer(body, np.uint8, offset=documents.nbytes), [-(-n_tokens // 4)]
    )
    return documents, decode_ranks(control, data, n_tokens)


def _read_shards(batches: Iterator[pa.RecordBatch], location: str) -> Iterator[Columns]:
    file_system, root = FileSystem.from_uri(location)
    with file_system.open_input_stream(f"{root}/vocabulary.bin") as source:
        ranking = np.frombuffer(source.read(), TOKEN_ID_DTYPE)
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        start = shard["start"]
        with file_system.open_input_stream(f"{root}/{shard['file']}") as source:
            while start < shard["start"] + shard["n_tokens"]:
                documents, ranks = _read_block(source, shard["file"])
                offsets = lengths_to_offsets(documents["n_tokens"])
                yield {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_ragged(ranking.take(ranks), offsets),
                }
                start += len(ranks)
