"""Token sequences in files of length-delimited binary records, with an offset index for shuffled reads.

A record is framed as in the TFRecord format: the length of its data (unsigned
64 bits), the masked CRC-32C of the length, the data, and the masked CRC-32C of
the data, all little-endian. The data is one document: its id (signed 64 bits),
the number of its tokens (unsigned 32 bits) and their ids, unsigned and of 16
bits each if the vocabulary fits, else of 32. Beside each file NAME.records lies
NAME.index with the offset and length of every record (unsigned 64 bits each),
so that a reader can fetch records in any order.

Files are those of a store that pyarrow's file systems reach. A task writes
under fresh names, and only names that finished tasks return are ever read, so
lost or repeated tasks do no harm.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm import words as w
from credence.llm.tokens import word_encoder
from credence.session import run_folder, table_path

# The token that ends every document.
END = 1
# A file is closed once it has this many bytes, and read in runs of about RUN_BYTES.
FILE_BYTES = 64_000_000
RUN_BYTES = 2_000_000
# Stands for a NULL document id.
NO_ID = -(1 << 63)

_BLOCK = 64
_MASK = np.uint32(0xA282EAD8)


def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """What each byte value adds to a CRC-32C from each place of a block, and tables
    that carry a CRC over 1, 2, 4, ... blocks of zeros, by the CRC's four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0x82F63B78), byte >> 1)
    places = [byte]
    while len(places) < _BLOCK:
        places.append(byte[places[-1] & 255] ^ (places[-1] >> 8))
    over = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(_BLOCK):
        over = byte[over & 255] ^ (over >> 8)
    carry = [over]
    while len(carry) < 32:
        carry.append(_carry(carry[-1], carry[-1]))
    return np.array(places[::-1]), carry


def _carry(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_PLACES, _CARRY = _crc_tables()


def masked_crc32c(parts: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each part; parts have at least four bytes.

    Zeros in front change no CRC that starts from zero, so parts are filled up
    to whole blocks, which are then summed up by table and joined.
    """
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    if not len(sizes):
        return np.zeros(0, np.uint32)
    blocks = -(-sizes // _BLOCK)
    zeros = bytes(_BLOCK)
    data = np.frombuffer(bytearray().join(x for p in parts for x in (zeros[:-len(p) % _BLOCK], p)), np.uint8)
    stops = np.cumsum(blocks)
    data[(stops * _BLOCK - sizes)[:, None] + np.arange(4)] ^= 255  # a CRC-32C starts from ones
    crc = np.bitwise_xor.reduce(_PLACES[np.arange(_BLOCK), data.reshape(-1, _BLOCK)], axis=1)
    left = np.repeat(stops, blocks) - np.arange(len(crc)) - 1
    for bit in range(int(left.max()).bit_length()):
        some = np.flatnonzero(left >> bit & 1)
        crc[some] = _carry(crc[some], _CARRY[bit])
    crc = ~np.bitwise_xor.reduceat(crc, stops - blocks)
    return (crc >> 15 | crc << 17) + _MASK


def frames(parts: list[bytes]) -> Iterator[bytes]:
    """Each part as a framed record."""
    lengths = [struct.pack("<Q", len(p)) for p in parts]
    for length, a, part, b in zip(lengths, masked_crc32c(lengths), parts, masked_crc32c(parts), strict=True):
        yield b"".join((length, a.tobytes(), part, b.tobytes()))


def unframed(data: bytes, ends: list[int]) -> list[bytes]:
    """The parts of records that end at ``ends`` in ``data``; raises ValueError on a wrong length or checksum."""
    starts = [0, *ends[:-1]]
    lengths = [data[s:s + 8] for s in starts]
    parts = [data[s + 12:e - 4] for s, e in zip(starts, ends, strict=True)]
    sums = np.frombuffer(b"".join(data[s + 8:s + 12] + data[e - 4:e] for s, e in zip(starts, ends, strict=True)), "<u4")
    if (lengths != [struct.pack("<Q", len(p)) for p in parts]
            or (sums[0::2] != masked_crc32c(lengths)).any() or (sums[1::2] != masked_crc32c(parts)).any()):
        raise ValueError("damaged record")
    return parts


def write_records(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them under ``folder`` in ascending order of doc_id.

    A NULL text is empty and gives the end token alone; a NULL id comes first;
    rows that repeat an id stand together, ordered by their text's hash.
    Returns one row per file: name, part and number (their order is that of
    the files), records and tokens. The result is lazy: write it to a table
    once, as each evaluation writes new files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        encoder = word_encoder(tokenizer)
        kind = "<u2" if max(encoder.size, end + 1) <= 1 << 16 else "<u4"
        out, number = None, 0

        def close() -> pa.RecordBatch:
            out.close()
            with store.open_output_stream(f"{root}/{name}.index", compression=None) as file:
                file.write(np.array(index, "<u8").tobytes())
            return pa.record_batch({"name": [name], "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                                    "records": [len(index)], "tokens": [tokens]})

        for batch, texts in w.slices(batches):
            part = batch.column("part")[0].as_py()
            keys = [NO_ID if i is None else i for i in batch.column("doc_id").to_pylist()]
            ids = [np.append(np.frombuffer(i, "<u4"), end).astype(kind) for i in encoder.encode(texts)]
            parts = [struct.pack("<qI", key, len(i)) + i.tobytes() for key, i in zip(keys, ids, strict=True)]
            for i, frame in zip(ids, frames(parts), strict=True):
                if out is None:
                    name, index, offset, tokens = uuid.uuid4().hex, [], 0, 0
                    out = store.open_output_stream(f"{root}/{name}.records", compression=None)
                out.write(frame)
                index.append((offset, len(frame)))
                offset += len(frame)
                tokens += len(i)
                if offset >= FILE_BYTES:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
            .mapInArrow(write, "name string, part int, number int, records long, tokens long"))


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """The documents of a written table of ``write_records``: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before; ``ids`` are bytes, four for each token.
    """
    listed = files.orderBy("part", "number").collect()  # one row per file
    before = np.cumsum([0, *(f["tokens"] for f in listed)]).tolist()
    places = files.sparkSession.createDataFrame(
        [(f["name"], b) for f, b in zip(listed, before, strict=False)], "name string, before long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_stream(f"{root}/{name}.index", compression=None) as file:
                    offset, length = np.frombuffer(file.read(), "<u8").astype(np.int64).reshape(-1, 2).T
                run = offset // RUN_BYTES
                first = np.flatnonzero(np.diff(run, prepend=-1))
                with store.open_input_file(f"{root}/{name}.records") as file:
                    for a, b in zip(first, [*first[1:], len(run)], strict=True):
                        ends = offset[a:b] + length[a:b] - offset[a]
                        parts = unframed(file.read_at(int(ends[-1]), int(offset[a])), ends.tolist())
                        keys, counts = zip(*(struct.unpack_from("<qI", p) for p in parts), strict=True)
                        ids = [np.frombuffer(p, f"<u{(len(p) - 12) // n}", offset=12).astype("<u4").tobytes()
                               for p, n in zip(parts, counts, strict=True)]
                        counts = np.array(counts)
                        starts = start + np.cumsum(counts) - counts
                        start += int(counts.sum())
                        yield pa.record_batch([pa.array([None if k == NO_ID else k for k in keys], pa.int64()), starts, counts,
                                               pa.array(ids, pa.binary())],
                                              names=["doc_id", "start", "n_tokens", "ids"])

    return places.repartition(max(1, len(listed)), "name").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def with_checksum(documents: DataFrame) -> DataFrame:
    """Adds ids_crc32, the CRC-32 of each document's ids."""
    return documents.withColumn("ids_crc32", F.crc32("ids"))


def recorded_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as its record says, after writing and reading the files.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_folder(spark, "token_records")
    store, path = FileSystem.from_uri(f"{folder}/records")
    store.create_dir(path, recursive=True)
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    write_records(docs, f"{folder}/records", tokenizer).write.parquet(f"{folder}/files")
    read = read_records(spark.read.parquet(f"{folder}/files"), f"{folder}/records")
    return with_checksum(read).drop("ids")
