"""On-disk token id storage with per-document compression and a shared Zstandard dictionary.

Short documents compress poorly on their own, while compressing them together prevents random
access. A trained dictionary supplies the shared context instead. A store is a directory containing:

* ``dictionary.zdict``: the dictionary, trained on a bounded sample of serialized token id arrays;
* ``shards/*.zst``: one frame of little-endian token ids per document, sorted by ``doc_id``;
* ``index/``: a Parquet table with each document's token offset and shard location;
* ``manifest.json``: the token id dtype and the dictionary's SHA-256. It is written last.

Each task attempt writes its shard under a unique name, and only the attempt whose index rows Spark
commits is ever read, so a lost executor leaves at most an orphaned file.
"""

import hashlib
import json
import uuid
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Batches,
    binary_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_starts,
    string_bytes,
)
from tillbook.llm.documents import text_or_empty
from tillbook.llm.tokens import ID_TYPE, Encoder
from tillbook.session import estimate_num_partitions, get_shuffle_partitions
from tillbook.storage.filesystem import Folder
from tillbook.storage.workspace import materialize

_MANIFEST = "manifest.json"
_DICTIONARY = "dictionary.zdict"
_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression level and dictionary training settings.

    The dictionary targets short documents, so it is trained on up to ``sample_documents`` texts of
    at most ``sample_text_bytes`` each. The sample affects only the size of the store.
    """

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_documents: int = 2048
    sample_text_bytes: int = 8192


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Encode ``docs`` with the ``tokenizer`` definition and write a new store at ``path``.

    Null or empty text encodes to just ``end_id``. Null ids sort first; rows with duplicate ids are
    all stored, ordered by their compressed bytes. Long texts are not truncated, other columns are
    ignored, and empty input produces an empty store. Raises ``FileExistsError`` if the directory is
    not empty.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(path)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    encoder = Encoder(tokenizer, end_id)
    id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    samples = _encode_and_serialize(encoder, _sample_texts(texts, compression), id_type)
    dictionary = _train_dictionary(
        [sample.tobytes() for sample in samples], compression
    )

    fs, root = _resolve_filesystem(folder.uri())
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/{_DICTIONARY}") as out:
        out.write(dictionary)
    frames = _compress_and_sort_frames(
        texts, encoder, id_type, dictionary, compression.level
    )
    entries = materialize(_write_shards(frames, folder.uri()), "token-index")
    _to_global_offsets(entries).write.parquet(f"{path}/index")
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    folder.create_text(_MANIFEST, json.dumps(manifest, indent=2))


def read_token_store(
    spark: SparkSession, path: str, where: Column | str = "true"
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) from a store.

    ``start`` is the document's global token offset. ``where`` filters on the first three columns,
    and only matching documents are read. Raises ``ValueError`` if the dictionary's checksum does
    not match the manifest.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(_MANIFEST))
    uri = folder.uri()
    fs, root = _resolve_filesystem(uri)
    with fs.open_input_stream(f"{root}/{_DICTIONARY}") as source:
        dictionary = source.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {path} is not the one the store was written with"
        )

    def read_partition(batches: Batches) -> Batches:
        fs, root = _resolve_filesystem(uri)
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for batch in chain.from_iterable(map(_batch_adjacent_frames, batches)):
            offsets = lengths_to_offsets(batch["n_bytes"].to_numpy()).tolist()
            with fs.open_input_file(f"{root}/shards/{batch['shard'][0]}") as shard:
                frames = shard.read_at(offsets[-1], batch["byte_offset"][0].as_py())
            decompressed = b"".join(
                decompress(frames[start:end]) for start, end in pairwise(offsets)
            )
            token_ids = np.frombuffer(decompressed, manifest["id_type"]).astype(ID_TYPE)
            token_ids = binary_array(
                token_ids, lengths_to_offsets(batch["n_tokens"].to_numpy())
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", token_ids
            )

    entries = spark.read.parquet(f"{path}/index").where(where)
    # Repartition by byte range: the index is far smaller than the shards and has too few splits.
    byte_range_id = F.floor(F.col("byte_offset") / _READ_BYTES)
    return (
        entries.repartition(get_shuffle_partitions(spark), "shard", byte_range_id)
        .sortWithinPartitions("shard", "byte_offset")
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _sample_texts(texts: DataFrame, compression: CompressionConfig) -> pa.Array:
    """Sample short texts in hash order, downsampling first to keep each task's output small."""
    id_hash = F.xxhash64("doc_id")
    downsample_factor = max(texts.count() // (2 * compression.sample_documents), 1)
    is_short = F.octet_length("text") <= compression.sample_text_bytes
    sampled = texts.where((F.pmod(id_hash, downsample_factor) == 0) & is_short).orderBy(
        id_hash, "text"
    )
    rows = sampled.take(compression.sample_documents)
    return pa.array([row.text for row in rows], pa.string())


def _encode_and_serialize(
    encoder: Encoder, texts: pa.Array, id_type: str
) -> list[np.ndarray]:
    token_ids, token_counts = encoder.encode(texts)
    token_ids = token_ids.astype(id_type)
    return [
        token_ids[start:end]
        for start, end in pairwise(lengths_to_offsets(token_counts).tolist())
    ]


def _train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, level=compression.level
        )
    except zstandard.ZstdError:
        # Not enough training data. Fall back to raw bytes, which Zstandard accepts as a dictionary.
        return b"".join(samples)[: compression.dictionary_bytes]
    return dictionary.as_bytes()


def _compress_and_sort_frames(
    texts: DataFrame, encoder: Encoder, id_type: str, dictionary: bytes, level: int
) -> DataFrame:
    """Encode and compress texts before the shuffle, then sort frames into one partition per shard.

    Shard boundaries are quantiles computed from ``doc_id`` alone. ``repartitionByRange`` would
    sample the frames instead, which would encode the whole corpus twice.
    """
    worker_encoder = encoder.on_workers(texts.sparkSession)
    n_shards = estimate_num_partitions(texts)
    probabilities = [(i + 1) / n_shards for i in range(n_shards)]
    bounds = np.array(
        texts.approxQuantile("doc_id", probabilities, 0.1 / n_shards)[:-1]
    )

    def compress_batches(batches: Batches) -> Batches:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
        for batch in batches:
            token_arrays = _encode_and_serialize(
                worker_encoder.value, batch["text"], id_type
            )
            doc_ids = (
                batch["doc_id"]
                .cast(pa.float64(), safe=False)
                .fill_null(-np.inf)
                .to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": pa.array(map(len, token_arrays), pa.int64()),
                    "frame": pa.array(
                        map(compressor.compress, token_arrays), pa.binary()
                    ),
                    "number": pa.array(np.searchsorted(bounds, doc_ids), pa.int32()),
                }
            )

    return (
        map_batches(
            texts,
            "text",
            compress_batches,
            "doc_id long, n_tokens long, frame binary, number int",
        )
        .repartitionById(n_shards, F.col("number"))
        .sortWithinPartitions("doc_id", "frame")
    )


def _write_shards(frames: DataFrame, uri: str) -> DataFrame:
    """Write each partition as a shard and return index entries with shard-relative ``start``."""

    def write_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        fs, root = _resolve_filesystem(uri)
        shard_name = f"{first_batch['number'][0].as_py():07}-{uuid.uuid4().hex}.zst"
        tokens_written = 0
        with fs.open_output_stream(
            f"{root}/shards/{shard_name}", compression=None
        ) as out:
            for batch in chain([first_batch], batches):
                frame_bytes, offsets = string_bytes(batch["frame"])
                token_counts = batch["n_tokens"].to_numpy()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": tokens_written + lengths_to_starts(token_counts),
                        "n_tokens": token_counts,
                        "shard": pa.repeat(shard_name, len(batch)),
                        "byte_offset": out.tell() + offsets[:-1],
                        "n_bytes": np.diff(offsets),
                    }
                )
                out.write(frame_bytes)
                tokens_written += token_counts.sum()

    schema = "doc_id long, start long, n_tokens long, shard string, byte_offset long, n_bytes long"
    return frames.mapInArrow(write_partition, schema)


def _to_global_offsets(entries: DataFrame) -> DataFrame:
    """Add the token count of all preceding shards (one per shuffle partition) to ``start``."""
    shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    joined = entries.join(
        F.broadcast(shard_totals.select("shard", shard_offset.alias("before"))), "shard"
    )
    return joined.withColumn("start", F.col("start") + F.col("before")).select(
        entries.columns
    )


def _batch_adjacent_frames(entries: pa.RecordBatch) -> Batches:
    """Split index entries into batches of contiguous frames, each fetched in one bounded read."""
    shard = entries["shard"].dictionary_encode().indices.to_numpy()
    offsets = entries["byte_offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    boundary_flags = (
        np.diff(shard)
        | (np.diff(offsets) - sizes[:-1])
        | np.diff(offsets // _READ_BYTES)
    )
    for start, end in pairwise([0, *np.flatnonzero(boundary_flags) + 1, len(entries)]):
        yield entries.slice(start, end - start)
