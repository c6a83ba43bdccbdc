"""Token ids of a corpus in compressed files that give quick access to single documents.

The documents are encoded, an end id is appended to each, and tasks write them
in ascending ``doc_id`` order, one file for each range of ids:

    magic | sha256 of the dictionary | one zstandard frame per document | index | length of the index | magic

The frames share one zstandard dictionary, trained on serialized id arrays, as
short documents compress badly on their own.  The index (an Arrow stream) has
each document's id, the offset of its frame and its number of ids, so one
document is read with two seeks.  A manifest table lists the files that make
up the corpus; files left by tasks that were lost are not in it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesops.llm.samples import hashed_sample
from salesops.llm.staging import parallelism, stage_folder, staged
from salesops.llm.token_ids import encoded_chunks, encoder

MAGIC = b"TOKIDS01"
_TAIL = "<Q8s"
_BATCH_BYTES = 8_000_000
_MANIFEST = "shard int, file string, n_docs long, n_tokens long, dictionary string"


@dataclass(frozen=True)
class TokenFiles:
    """A written corpus: its dictionary and the table of its files."""

    manifest: DataFrame
    dictionary: bytes


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A zstandard dictionary for ``samples``; empty if they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark resolves it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return f"file://{full[5:]}" if full.startswith("file:/") and not full.startswith("file://") else full


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int = 0, samples: int = 1_000, sample_chars: int = 4_000
) -> TokenFiles:
    """Encode ``docs`` (doc_id, text) with the tokenizer at path ``tokenizer`` and write the token files.

    Null texts count as empty; a null ``doc_id`` comes first; repeated ids keep
    all their rows.  Only the compression dictionary is trained on a sample:
    ``samples`` documents of at most ``sample_chars`` characters, in hash order.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    short = hashed_sample(docs.where(F.length("text") <= sample_chars), "doc_id", samples)
    dictionary = train_dictionary(encoder(tokenizer).encode([r["text"] for r in short.collect()]))
    folder = _full_path(spark, stage_folder(spark, "token-files"))
    end = struct.pack("<I", end_id)
    digest = hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        ids, offsets, counts, out = [], [], [], None
        compressor = zstandard.ZstdCompressor(level=3, **_shared(dictionary))
        for batch, encoded in encoded_chunks(batches, "text", tokenizer, end):
            if out is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"{shard:06d}-{uuid.uuid4().hex}.tokens"
                out = store.open_output_stream(f"{root}/{name}")
                out.write(MAGIC + digest)
            ids.append(batch.column("doc_id"))
            for document in encoded.to_pylist():
                offsets.append(out.tell())
                counts.append(len(document) // 4)
                out.write(compressor.compress(document))
        if out is None:
            return
        index = pa.table({"doc_id": pa.chunked_array(ids), "offset": offsets, "n_tokens": counts})
        begin = out.tell()
        with pa.ipc.new_stream(out, index.schema) as stream:
            stream.write_table(index)
        out.write(struct.pack(_TAIL, out.tell() - begin, MAGIC))
        out.close()
        row = {"shard": shard, "file": f"{folder}/{name}", "n_docs": len(counts), "n_tokens": sum(counts)}
        yield pa.RecordBatch.from_pylist([row | {"dictionary": digest.hex()}], _arrow(_MANIFEST))

    ordered = docs.repartitionByRange(parallelism(spark), "doc_id").sortWithinPartitions("doc_id")
    return TokenFiles(staged(ordered.mapInArrow(write, _MANIFEST), "token-manifest"), dictionary)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def read_index(source: pa.NativeFile, size: int, dictionary: bytes) -> tuple[pa.Table, int]:
    """A token file's index and the offset where its frames end; fails if it needs another dictionary."""
    source.seek(0)
    head = source.read(len(MAGIC) + 32)
    source.seek(size - struct.calcsize(_TAIL))
    length, magic = struct.unpack(_TAIL, source.read(struct.calcsize(_TAIL)))
    if head[: len(MAGIC)] != MAGIC or magic != MAGIC:
        raise ValueError("not a complete token file")
    if head[len(MAGIC) :] != hashlib.sha256(dictionary).digest():
        raise ValueError("the file was written with another dictionary")
    begin = size - struct.calcsize(_TAIL) - length
    source.seek(begin)
    return pa.ipc.open_stream(source.read(length)).read_all(), begin


def read_document(file: str, row: int, dictionary: bytes) -> np.ndarray:
    """The ids of the document at position ``row`` of one token file."""
    store, path = fs.FileSystem.from_uri(file)
    with store.open_input_file(path) as source:
        index, end = read_index(source, source.size(), dictionary)
        bounds = [*index["offset"].slice(row, 2).to_pylist(), end]
        source.seek(bounds[0])
        frame = source.read(bounds[1] - bounds[0])
    return np.frombuffer(zstandard.ZstdDecompressor(**_shared(dictionary)).decompress(frame), "<u4")


def read_token_files(files: TokenFiles, id_type: T.DataType = T.LongType()) -> DataFrame:
    """Every document of the token files: doc_id, start (ids of all before it), n_tokens, ids (binary, ``<u4``)."""
    dictionary = files.dictionary
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")  # one row for each file
    shards = files.manifest.select("file", before.alias("base"))
    kind = pa.string() if isinstance(id_type, T.StringType) else pa.int64()
    schema = pa.schema([("doc_id", kind), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(**_shared(dictionary)).decompress
        for file, base in ((r["file"], r["base"]) for b in batches for r in b.to_pylist()):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as source:
                index, end = read_index(source, source.size(), dictionary)
                counts = index["n_tokens"].to_numpy()
                starts = base + np.cumsum(counts) - counts
                bounds = np.append(index["offset"].to_numpy(), end)
                cuts = np.flatnonzero(np.diff((np.cumsum(counts) * 4) // _BATCH_BYTES)) + 1
                for low, high in zip([0, *cuts], [*cuts, len(counts)]):
                    source.seek(int(bounds[low]))
                    data = memoryview(source.read(int(bounds[high] - bounds[low])))
                    at = (bounds[low : high + 1] - bounds[low]).tolist()
                    ids = pa.array([unpack(data[a:b]) for a, b in zip(at, at[1:])], pa.binary())
                    rows = index.slice(low, high - low)
                    doc_ids = rows["doc_id"].combine_chunks().cast(kind)
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts[low:high]), pa.array(counts[low:high]), ids], schema=schema)

    spread = shards.repartition(parallelism(files.manifest.sparkSession))
    return spread.mapInArrow(read, T.StructType([T.StructField("doc_id", id_type)]).add("start", "long").add("n_tokens", "long").add("ids", "binary"))
