"""Token ids on disk: documents compressed one by one with a shared dictionary.

A short document compresses badly by itself, so a zstandard dictionary is
trained on the serialized ids of a sample and used for every document. A file
holds the compressed documents in key order and ends with an index (key,
offset, length, number of tokens), so one document can be read alone. Each
file names the dictionary by its hash.

File layout: documents | index records | 16 bytes of the dictionary's SHA-256 |
offset of the index, 8 bytes | bytes of an id, 4 bytes | ``TOK1``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlog.llm.encoding import encoder
from courtlog.llm.storage import file_system, new_folder, spread, stored
from courtlog.llm.word_hashes import text_slices

MARK = b"TOK1"
NO_KEY = -1 << 63  # stands for NULL in the files
ENTRY = np.dtype([("key", "<i8"), ("offset", "<i8"), ("length", "<i8"), ("tokens", "<i8")])
FILES = "path string, first_key long, documents long, tokens long"


def _kind(largest: int) -> str:
    return "<u2" if largest < 1 << 16 else "<u4"


def train_dictionary(docs: DataFrame, tokenizer: str, key: str, text: str, documents: int = 1000, characters: int = 8000, size: int = 1 << 16) -> bytes:
    """A zstandard dictionary from the ids of a sample: ``documents`` texts, ``characters`` of each at most.

    The sample is the same in every run. A corpus too small to train on gives an empty dictionary.
    """
    # The sample's keys first: texts of all tasks' candidates would be many.
    at = F.xxhash64(F.col(f"`{key}`"))
    last = docs.select(at.alias("at")).orderBy("at").limit(documents).agg(F.max("at")).first()[0]
    rows = docs.where(at <= last).select(F.substring(F.coalesce(F.col(f"`{text}`"), F.lit("")), 1, characters).alias("text")) \
        .limit(documents).collect() if last is not None else []
    encode = encoder(tokenizer)
    kind = _kind(encode.tokenizer.get_vocab_size())
    samples = []
    for _, content, offsets in text_slices(pa.array([r["text"] for r in rows], pa.string())):
        ids, firsts = encode.encode(content, offsets)
        samples += [ids[a:b].astype(kind).tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True) if b > a]
    if sum(map(len, samples)) < 16 * 1024 or len(samples) < 16:
        return b""
    return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples, level=3).as_bytes()


def _write(folder: str, tokenizer: str, dictionary: bytes, end_id: int, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = _kind(max(encode.tokenizer.get_vocab_size(), end_id))
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=True, write_dict_id=False)
        files, base = file_system(folder)
        # A new name for each attempt: a file counts only if its row below is committed.
        name = f"part-{uuid.uuid4().hex}.tok"
        out, index, at = None, [], 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, content, offsets in text_slices(batch.column(1), 1 << 22):
                out = out or files.open_output_stream(f"{base}/{name}")
                ids, firsts = encode.encode(content, offsets)
                for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)):
                    packed = compressor.compress(np.append(ids[a:b], end_id).astype(kind).tobytes())
                    out.write(packed)
                    index.append((keys[first + i], at, len(packed), b - a + 1))
                    at += len(packed)
        if out is None:
            return
        entries = np.array(index, ENTRY)
        out.write(entries.tobytes() + hashlib.sha256(dictionary).digest()[:16] + at.to_bytes(8, "little") + np.dtype(kind).itemsize.to_bytes(4, "little") + MARK)
        out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{name}"]), pa.array([index[0][0]]), pa.array([len(index)]), pa.array([int(entries["tokens"].sum())])],
            names=["path", "first_key", "documents", "tokens"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
                      end_id: int = 0, level: int = 3) -> tuple[DataFrame, bytes]:
    """Encode all texts and write them to ``folder`` in ascending key order; returns the files' table and the dictionary.

    Every document ends with ``end_id``, so an empty or NULL text is that id
    alone. Keys are whole numbers above -2^63, which stands for a NULL key and
    reads back as NULL; repeated rows are written repeatedly. Special strings in a text become their tokens. The dictionary is also saved, as
    ``dictionary.zstd``. Only files in the returned table are valid: a task
    that was lost may leave others behind. An empty input writes no files.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    dictionary = train_dictionary(docs, tokenizer, key, text)
    files, base = file_system(folder)
    files.create_dir(base, recursive=True)
    with files.open_output_stream(f"{base}/dictionary.zstd") as out:
        out.write(dictionary)
    ordered = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NO_KEY)).alias("key"), F.col(f"`{text}`").alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(_write(folder, tokenizer, dictionary, end_id, level), FILES), "token-files"), dictionary


def read_document(path: str, dictionary: bytes, key: int | None) -> np.ndarray | None:
    """The ids of one document, read alone through the file's index; None if the file has no such key."""
    key = NO_KEY if key is None else key
    files, place = file_system(path)
    with files.open_input_file(place) as source:
        entries, kind, decompressor = _opened(source, dictionary)
        at = int(np.searchsorted(entries["key"], key))
        if at == len(entries) or entries["key"][at] != key:
            return None
        return np.frombuffer(decompressor.decompress(source.read_at(int(entries["length"][at]), int(entries["offset"][at]))), kind)


def _opened(source, dictionary: bytes) -> tuple[np.ndarray, str, zstandard.ZstdDecompressor]:
    size = source.size()
    tail = source.read_at(32, size - 32)
    if tail[28:] != MARK or tail[:16] != hashlib.sha256(dictionary).digest()[:16]:
        raise ValueError("no token file, or one written with another dictionary")
    start, width = int.from_bytes(tail[16:24], "little"), int.from_bytes(tail[24:28], "little")
    entries = np.frombuffer(source.read_at(size - 32 - start, start), ENTRY)
    words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return entries, f"<u{width}", zstandard.ZstdDecompressor(dict_data=words)


def _read(dictionary: bytes, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                files, place = file_system(path)
                with files.open_input_file(place) as source:
                    entries, kind, decompressor = _opened(source, dictionary)
                    starts = before + np.cumsum(entries["tokens"]) - entries["tokens"]
                    for low in range(0, len(entries), 500):
                        some = entries[low:low + 500]
                        block = source.read_at(int(some["offset"][-1] + some["length"][-1] - some["offset"][0]), int(some["offset"][0]))
                        ids = [np.frombuffer(decompressor.decompress(block[o:o + n]), kind).astype("<u4")
                               for o, n in zip((some["offset"] - some["offset"][0]).tolist(), some["length"].tolist(), strict=True)]
                        columns = [pa.array(some["key"], mask=some["key"] == NO_KEY), pa.array(starts[low:low + 500]), pa.array([len(i) for i in ids], pa.int64()),
                                   pa.array([zlib.crc32(i) for i in ids], pa.int64())]
                        if with_ids:
                            columns.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
                        yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
    return run


def read_token_files(files: DataFrame, dictionary: bytes, with_ids: bool = True) -> DataFrame:
    """All documents of token files: ``key``, ``start`` (ids of all documents before), ``n_tokens``, ``ids_crc32`` and ``ids``."""
    # One row per file: its place among all ids follows from the files before it.
    before = F.sum("tokens").over(Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1))
    placed = spread(files.select("path", F.coalesce(before, F.lit(0)).alias("before")))
    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.mapInArrow(_read(dictionary, with_ids), schema)


def new_token_folder(spark) -> str:
    """A folder for token files in the cluster's shared storage."""
    return new_folder(spark, "token-files")
