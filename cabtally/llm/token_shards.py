"""A tokenised corpus stored as wavelet-matrix shard files, written and queried by Spark tasks.

Each ``.wm`` file is self-contained and little-endian: an 8-byte magic number, the CRC-32 of the
remaining bytes as a 64-bit integer, each section's length as a 64-bit integer, and the sections in
``_SECTION_DTYPES``. ``manifest/`` is a Parquet table of the files and their token offsets in the
corpus; it is written last, so a folder without it is incomplete.

Tasks access the folder through ``pyarrow.fs``: a shared mount, HDFS, S3, GCS or Azure.
"""

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem as TaskFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from cabtally.llm.batches import to_list_array, lengths_to_offsets, iter_text_batches
from cabtally.llm.tokenizing import Encoder, split_buffer, supports_word_splitting
from cabtally.llm.wavelet import BitVector, WaveletMatrix
from cabtally.operators.ordered import running_sum, with_running_aggregates
from cabtally.sources.files import FileSystem, join, escape_glob
from cabtally.workspace import materialized

_MAGIC = b"TOKWAVE1"
_SECTION_DTYPES = {
    "planes": "<u8",
    "doc_ids": "<i8",
    "doc_lengths": "<u4",
    "ones_before": "<u4",
    "symbols": "<u4",
    "counts": "<u4",
    "code_lengths": "u1",
}
# The total number of set bits across all planes must fit in the 32-bit rank directory.
_MAX_SHARD_TOKENS = 1 << 26
_ENCODE_BATCH_BYTES = 1 << 22
_LISTING_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
_MANIFEST_SCHEMA = f"{_LISTING_SCHEMA}, first_token long"


class Shard(NamedTuple):
    """The tokens of consecutive documents. Documents past the end of ``doc_ids`` have null ids."""

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = {
            "planes": self.tokens.bits.words,
            "doc_ids": self.doc_ids,
            "doc_lengths": self.doc_lengths,
            "ones_before": self.tokens.bits.ones_before,
            "symbols": self.tokens.symbols,
            "counts": self.tokens.counts,
            "code_lengths": self.tokens.code_lengths,
        }
        arrays = [
            sections[name].astype(dtype) for name, dtype in _SECTION_DTYPES.items()
        ]
        body = b"".join(
            [np.array([len(section) for section in arrays], "<u8"), *arrays]
        )
        return _MAGIC + zlib.crc32(body).to_bytes(8, "little") + body

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Return a zero-copy view of a serialised shard without decoding its tokens."""
        body = memoryview(content)[16:]
        if content[:16] != _MAGIC + zlib.crc32(body).to_bytes(8, "little"):
            raise ValueError("Not a token shard, or a damaged one")
        lengths = np.frombuffer(body, "<u8", len(_SECTION_DTYPES))
        sections = {}
        offset = lengths.nbytes
        for (name, dtype), length in zip(_SECTION_DTYPES.items(), lengths):
            sections[name] = np.frombuffer(body, dtype, length, offset)
            offset += sections[name].nbytes
        bits = BitVector(sections["planes"], sections["ones_before"])
        tokens = WaveletMatrix(
            sections["symbols"], sections["code_lengths"], sections["counts"], bits
        )
        return cls(sections["doc_ids"], sections["doc_lengths"], tokens)

    def ids(self) -> pa.Array:
        """Return every document's id, with nulls for documents that have none."""
        null_ids = pa.nulls(len(self.doc_lengths) - len(self.doc_ids), pa.int64())
        return pa.concat_arrays([pa.array(self.doc_ids), null_ids])


class TokenShards:
    """A folder of token shards. Positions are token offsets from the start of the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.qualified(folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> "TokenShards":
        """Tokenise each document in full, append ``end_id``, and write shards in ``doc_id`` order.

        The folder must be new or empty. Each shard has at most ``shard_tokens`` tokens, unless a
        single document is larger; building one takes about 40 bytes of memory per token. Null text
        is treated as empty. Null ids sort last, rows with the same id are ordered by text hash, and
        duplicate rows are preserved. Other columns are ignored, and empty input produces an empty
        manifest. Task retries are idempotent, and each file is written atomically.
        """
        if not 0 < shard_tokens <= _MAX_SHARD_TOKENS:
            raise ValueError(f"shard_tokens must be between 1 and {_MAX_SHARD_TOKENS}")
        if any(self._files.children(self.folder)):
            raise FileExistsError(f"{self.folder} is not empty")
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        settings = {
            "definition": definition,
            "by_words": supports_word_splitting(definition),
        }
        encode = partial(
            _encode_documents, self._spark.sparkContext.broadcast(settings), end_id
        )
        self._files.make_folder(self.folder)

        sort_order = [asc_nulls_last("doc_id"), col("text_hash")]
        listing = (
            docs.select(
                col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
            )
            .repartitionByRange(*sort_order)
            .sortWithinPartitions(*sort_order)
            .mapInArrow(
                partial(_write_partition, encode, self.folder, shard_tokens),
                _LISTING_SCHEMA,
            )
        )
        with materialized(listing, "shards") as files:
            with_offsets = with_running_aggregates(
                files, [], ["file"], first_token=running_sum(col("n_tokens"))
            )
            manifest = with_offsets.fillna({"first_token": 0}).hint("rebalance")
            manifest.write.parquet(join(self.folder, "manifest"))
        return self

    def manifest(self) -> DataFrame:
        """Read ``n_documents``, ``n_tokens``, ``n_bytes`` and ``first_token`` for each ``file``."""
        return self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            escape_glob(join(self.folder, "manifest"))
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Decode all documents into ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``ids`` includes the end-of-document token. It is an array, or if ``packed`` a binary value
        of little-endian unsigned 32-bit integers.
        """
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return self._map(self.manifest(), partial(_decode_shard, packed), schema)

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` using rank queries, without decoding."""
        unique_ids = sorted(set(token_ids))

        def count_in_shard(shard: Shard, _: int) -> list:
            counts = [shard.tokens.count(token) for token in unique_ids]
            return [np.array(unique_ids, np.int32), np.array(counts, np.int64)]

        shard_counts = self._map(
            self.manifest(), count_in_shard, "token_id int, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def locate(self, token_id: int) -> DataFrame:
        """Find each ``position`` of a token, with ``doc_id`` and ``offset``, using select queries."""

        def locate_in_shard(shard: Shard, first_token: int) -> list:
            positions = shard.tokens.occurrences(token_id)
            starts = lengths_to_offsets(shard.doc_lengths)
            doc_indices = starts.searchsorted(positions, "right") - 1
            return [
                first_token + positions,
                shard.ids().take(doc_indices),
                positions - starts[doc_indices],
            ]

        return self._map(
            self.manifest(), locate_in_shard, "position long, doc_id long, offset long"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in a range, reading only overlapping shards."""

        def read_range(shard: Shard, first_token: int) -> list:
            local_positions = np.arange(
                max(start - first_token, 0), min(stop - first_token, len(shard.tokens))
            )
            return [
                first_token + local_positions,
                shard.tokens.access(local_positions).view(np.int32),
            ]

        shard_start = col("first_token")
        overlapping_files = self.manifest().filter(
            (shard_start < stop) & (shard_start + col("n_tokens") > start)
        )
        return self._map(overlapping_files, read_range, "position long, token_id int")

    def _map(
        self, files: DataFrame, shard_fn: Callable[[Shard, int], list], schema: str
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard in a task and build a DataFrame from the returned columns."""
        folder = self.folder
        column_names = [field.split()[0] for field in schema.split(",")]

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = _resolve_filesystem(folder)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_stream(f"{path}/{entry['file']}") as source:
                    shard = Shard.from_bytes(source.read())
                yield pa.record_batch(
                    shard_fn(shard, entry["first_token"]), column_names
                )

        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return files.repartition(n_partitions).mapInArrow(map_partition, schema)


def _resolve_filesystem(folder: str) -> tuple[TaskFileSystem, str]:
    return TaskFileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@"))


def _encode_documents(
    settings: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Workers reuse broadcast values across tasks, so storing the encoder there keeps its word cache.
    if "encoder" not in settings.value:
        settings.value["encoder"] = Encoder(**settings.value)
    encoder = settings.value["encoder"]
    for batch, texts in iter_text_batches(batches, _ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        ids_per_doc = np.split(
            terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
        )
        yield from zip(batch["doc_id"].to_pylist(), ids_per_doc)


def _build_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], max_tokens: int
) -> Iterator[Shard]:
    def build_shard(buffer: list) -> Shard:
        doc_ids = np.array(
            [doc_id for doc_id, _ in buffer if doc_id is not None], np.int64
        )
        tokens = WaveletMatrix.of(np.concatenate([ids for _, ids in buffer]))
        return Shard(doc_ids, np.array([len(ids) for _, ids in buffer]), tokens)

    buffer, n_tokens = [], 0
    for doc_id, ids in documents:
        if buffer and n_tokens + len(ids) > max_tokens:
            yield build_shard(buffer)
            buffer, n_tokens = [], 0
        buffer.append((doc_id, ids))
        n_tokens += len(ids)
    if buffer:
        yield build_shard(buffer)


def _write_partition(
    encode: Callable, folder: str, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for shard_index, shard in enumerate(_build_shards(encode(batches), shard_tokens)):
        name = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.wm"
        content = shard.to_bytes()
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink:
            sink.write(content)
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {
                "file": [name],
                "n_documents": [len(shard.doc_lengths)],
                "n_tokens": [len(shard.tokens)],
                "n_bytes": [len(content)],
            }
        )


def _decode_shard(packed: bool, shard: Shard, first_token: int) -> list:
    tokens = shard.tokens.decode()
    offsets = lengths_to_offsets(shard.doc_lengths)
    if packed:
        ids = split_buffer(tokens, offsets * tokens.itemsize).cast(pa.binary())
    else:
        ids = to_list_array(tokens.view(np.int32), shard.doc_lengths)
    return [shard.ids(), first_token + offsets[:-1], np.diff(offsets), ids]
