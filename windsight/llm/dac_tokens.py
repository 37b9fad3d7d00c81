"""Token ids in directly addressable codes.

Ids are cut into 8-bit chunks.  Level 0 holds the low chunk of every id; a
bitmap marks the ids that continue, and only those have a chunk on the next
level.  A rank directory counts the marks before every 512th place, so any id
is read by one look-up per level, without decoding a block.

One row of the written dataset is one segment: whole documents in ascending
``doc_id``, with their places and the coded ids.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from windsight.llm.text_blocks import count_rows, map_batches
from windsight.session import ship_package

RANK_EVERY = 512
#: Ids after which a segment is closed; a longer document has a segment of its own.
SEGMENT_IDS = 1 << 18
#: Documents per written file, on average.
FILE_DOCS = 5_000
#: Bytes that an open file buffers before it writes them.
BUFFERED_BYTES = 16 << 20
#: Words, and their parts, that a worker remembers before it starts over.
REMEMBERED_WORDS, REMEMBERED_PARTS = 200_000, 300_000
SEGMENT_SCHEMA = "file int, segment int, first_doc long, n_ids long, doc_ids binary, ends binary, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids; the result starts with the id count and level count."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_EVERY), dtype=np.uint32))
                                if len(more) else []]).astype(np.uint32)
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes()))
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = struct.pack("<I", len(levels)) + b"".join(struct.pack("<I", level[0]) for level in levels)
    return head + b"".join(part for level in levels for part in level[1:])


class CodedIds:
    """Read access to the result of :func:`encode_ids`."""

    def __init__(self, data: bytes):
        n_levels, = struct.unpack_from("<I", data)
        sizes = struct.unpack_from(f"<{n_levels}I", data, 4)
        at, self.levels = 4 + 4 * n_levels, []
        for n in sizes:
            parts = []
            for kind, count in ((np.uint8, n), (np.uint8, -(-n // 8)), (np.uint32, -(-n // RANK_EVERY) + 1)):
                parts.append(np.frombuffer(data, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * level
            if not marks[place >> 3] >> (place & 7) & 1:
                break
            start = place // RANK_EVERY * RANK_EVERY
            before = np.unpackbits(marks[start // 8:place // 8 + 1], bitorder="little")[:place - start]
            place = int(ranks[place // RANK_EVERY]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, as unsigned 32-bit integers."""
        rest = np.empty(0, np.uint32)
        for chunks, marks, _ in reversed(self.levels):
            value = chunks.astype(np.uint32)
            if len(rest):
                value[np.unpackbits(marks, count=len(chunks), bitorder="little").view(bool)] |= rest << 8
            rest = value
        return rest


class WordEncoder:
    """Ids of whole texts by a tokenizer that drops white space, word by word."""

    #: A word of plain letters, perhaps with marks that can't be part of a contraction.
    PLAIN = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
    #: How byte-level vocabularies write each byte: printable ones as they are, the others from code point 256 on.
    BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in {*range(33, 127), *range(161, 173), *range(174, 256)})}

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _ids(self, part: str, plain: bool = False) -> bytes:
        found = self.parts.get(part)
        if found is None:
            if len(self.parts) >= REMEMBERED_PARTS:
                self.parts.clear()
                self.parts[""] = b""
            if plain:  # nothing to normalise or split, so it goes straight to the merges
                written = part if part.isascii() else part.encode().decode("latin-1").translate(self.BYTES)
                ids = [t.id for t in self.model.tokenize(written)]
            else:
                ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            found = self.parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _word(self, word: str) -> bytes:
        # The tokenizer parts letters from marks and lower-cases them, so they are looked up apart.
        if (m := self.PLAIN.fullmatch(word)) and "<|" not in word:
            return self._ids(m[1], True) + self._ids(m[2].lower(), True) + self._ids(m[3], True)
        return self._ids(word)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            for word in words:
                if word not in self.known:
                    self.known[word] = self._word(word)
            return b"".join(map(self.known.__getitem__, words))


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer: str) -> WordEncoder:
    """The worker's own encoder for this tokenizer."""
    key = hash(tokenizer)
    return _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(tokenizer))


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text, without an end id; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def rows(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(shared.value)
        sizes = [len(encoder.encode(t or "")) // 4 for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64())}

    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), rows, "doc_id long, n_tokens long")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every whole text, append ``end_id`` and write segments to the new folder ``path``.

    ``tokenizer`` is the JSON text of a tokenizer whose pre-tokenizer drops
    white space.  A null or empty text is its end id alone.  Repeated ids stay
    separate documents, in no set order among themselves.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end, doc_ids, codes, size, number = struct.pack("<I", end_id), [], [], 0, 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(c) // 4 for c in codes], dtype=np.int64)
            ids = np.frombuffer(b"".join(codes), "<u4")
            row = {"file": file, "segment": number, "first_doc": doc_ids[0], "n_ids": len(ids),
                   "doc_ids": np.array(doc_ids, np.int64).tobytes(), "ends": ends.tobytes(), "codes": encode_ids(ids)}
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

        for batch in batches:
            for file, doc, text in zip(batch.column("file").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc)
                codes.append(encoder.encode(text.as_py() or "") + end)
                size += len(codes[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, codes, size, number = [], [], 0, number + 1
        if doc_ids:
            yield segment()

    files = max(1, round(count_rows(docs) / FILE_DOCS))
    ordered = (docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange(files, "doc_id")
               .sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("file"), "doc_id", "text"))
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("parquet.block.size", BUFFERED_BYTES).parquet(path)


def segment_starts(segments: DataFrame) -> DataFrame:
    """``file``, ``segment`` and ``start``, the ids in all segments before it.

    Files are summed first, so the running total over files sees one row a file.
    """
    sizes = segments.groupBy("file").agg(F.sum("n_ids").alias("file_ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.select("file", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return (segments.select("file", "segment", "n_ids").join(files, "file")
            .select("file", "segment", (F.col("file_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the dataset written to ``path``: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and the CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""

    def rows(batch: pa.RecordBatch) -> dict:
        out = {"file": [], "segment": [], "doc_id": [], "begins": [], "n_tokens": [], "ids_crc32": []}
        for file, segment, doc_ids, ends, codes in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column("codes")):
            ids, stops = CodedIds(codes.as_py()).all(), np.frombuffer(ends, np.int64)
            begins = np.concatenate([[0], stops[:-1]])
            out["file"].append(np.full(len(stops), file, np.int32))
            out["segment"].append(np.full(len(stops), segment, np.int32))
            out["doc_id"].append(np.frombuffer(doc_ids, np.int64))
            out["begins"].append(begins)
            out["n_tokens"].append(stops - begins)
            out["ids_crc32"].append(np.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, stops)], np.int64))
        return {k: np.concatenate(v) for k, v in out.items()}

    segments = spark.read.parquet(path)
    documents = map_batches(segments.select("file", "segment", "doc_ids", "ends", "codes"), rows,
                            "file int, segment int, doc_id long, begins long, n_tokens long, ids_crc32 long")
    return (documents.join(segment_starts(segments), ["file", "segment"])
            .select("doc_id", (F.col("start") + F.col("begins")).alias("start"), "n_tokens", "ids_crc32"))
