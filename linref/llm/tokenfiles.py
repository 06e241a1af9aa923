"""Token-id files: every document compressed by itself with a zstandard dictionary that all of them share.

A data set is a folder with two Parquet tables. ``dictionary`` holds the dictionary and its hash. In ``blocks``, each
row holds consecutive documents: ``payload`` is their compressed id arrays end to end (little-endian unsigned 32-bit ids),
``offsets`` says where each begins, ``counts`` how many ids it has, ``doc_ids`` whose it is. ``dictionary_hash`` names the
dictionary a block needs. Blocks are in ascending order of document, so that a reader finds a short document by the
``first_id`` and ``last_id`` of a block and decompresses nothing else.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linref.llm.arrow import bound_batches, text_slices, utf8
from linref.session import stage_table

#: Documents that the dictionary is trained on, and their greatest length in characters: it serves short documents.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 4000
DICTIONARY_BYTES = 64 << 10
#: Payload of a block, unless one document alone is longer.
BLOCK_BYTES = 1 << 20
#: Different words whose ids a task remembers between batches.
MEMORY_WORDS = 600_000
BLOCK_SCHEMA = ("part int, start bigint, first_id bigint, last_id bigint, dictionary_hash bigint, doc_ids array<bigint>, "
                "counts array<int>, offsets array<int>, payload binary")

_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library whose words never depend on their neighbours.

    Texts are cut at ASCII white space and every different word is encoded once. Words of Latin letters, with or without a
    full stop or comma at the end, go straight to the library's model; it is given them lower-cased, in the byte
    alphabet of the vocabulary. All other words take the library's whole way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.letters: dict[str, bytes] = {}
        two = (self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100) if chr(c).isalpha())
        pairs = zip((chr(c).encode() for c in range(0xC0, 0x100) if chr(c).isalpha()), two)
        self.alphabet = {b: c for raw, shown in pairs for b, c in zip(raw, shown)}

    def _letters(self, word: str) -> bytes:
        ids = self.letters.get(word)
        if ids is None:
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet)
            ids = self.letters[word] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        end = text[-1] if text[-1] in ".," else ""
        bare = text[:-1] if end else text
        if _LETTERS.fullmatch(bare):
            return self._letters(bare.lower()) + (self._whole(end) if end else b"")
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        ids = self.letters.get(text)
        if ids is None:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            if len(text) == 1:
                self.letters[text] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit integers."""
        if len(self.known) + len(self.letters) > MEMORY_WORDS:
            self.known.clear()
            self.letters.clear()
        known, words = self.known, text.split()
        for w in set(words).difference(known):
            known[w] = self._encode(w)
        return b"".join(map(known.__getitem__, words))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def least_hashes(rows: DataFrame, wanted: int) -> DataFrame:
    """The rows with the least 64-bit hashes in ``order``, about four times as many as wanted.

    So tasks send the driver about the same number of rows in all, however large the table is.
    """
    total = rows.count()
    if total <= 4 * wanted:
        return rows
    return rows.where(F.col("order") < (4 * wanted << 64) // total - (1 << 63))


def train_dictionary(docs: DataFrame, tokenizer_path: str, end_id: int, text: str = "text", id_column: str = "doc_id") -> bytes:
    """A zstandard dictionary from the id arrays of a fixed sample of short documents; empty if they are too few."""
    short = docs.where(F.length(text).between(1, SAMPLE_CHARACTERS)).select(text, F.xxhash64(id_column, text).alias("order"))
    sample = [r[0] for r in least_hashes(short, SAMPLE_DOCUMENTS).orderBy("order", text).limit(SAMPLE_DOCUMENTS).collect()]
    tail = array("I", [end_id]).tobytes()
    arrays = [_tokenizer(tokenizer_path).encode(t.encode()) + tail for t in sample]
    size = min(DICTIONARY_BYTES, sum(map(len, arrays)) // 10)
    if len(arrays) < 16 or size < 1024:
        return b""
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # texts that have nothing in common
        return b""


def _codec_dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", id_column: str = "doc_id") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them to ``path`` in ascending order of id.

    Null text counts as empty: such a document has the end id alone. A null id comes first. Repeated rows are written
    repeatedly. An empty table writes empty tables. Other columns are not read.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    raw = train_dictionary(docs, tokenizer_path, end_id, text, id_column)
    spark.createDataFrame([(zlib.crc32(raw), raw)], "dictionary_hash bigint, dictionary binary").write.parquet(f"{path}/dictionary")
    tail = array("I", [end_id]).tobytes()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, codec = _tokenizer(tokenizer_path), zstandard.ZstdCompressor(level=3, dict_data=_codec_dictionary(raw), write_checksum=False)
        for batch in text_slices(batches, "text"):
            arrays = [coder.encode(t) + tail for t in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(a) // 4 for a in arrays], pa.int32()),
                                              pa.array([codec.compress(a) for a in arrays], pa.binary())], ["id", "n", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, schema = TaskContext.get().partitionId(), 0, pa.schema(_BLOCK_FIELDS)
        for batch in text_slices(batches, "frame", BLOCK_BYTES):
            counts, frames = batch["n"].to_numpy(), batch["frame"].to_pylist()
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            ids = batch["id"].to_pylist()
            yield pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "first_id": ids[0], "last_id": ids[-1], "dictionary_hash": zlib.crc32(raw), "doc_ids": ids,
                "counts": counts.tolist(), "offsets": offsets, "payload": b"".join(frames)}], schema)
            start += int(counts.sum())

    frames = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(compress, "id bigint, n int, frame binary")
    stage_table(frames, "token-frames").repartitionByRange("id").sortWithinPartitions("id", "frame").mapInArrow(
        pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


_BLOCK_FIELDS = [("part", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary_hash", pa.int64()),
                 ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("payload", pa.binary())]


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of the documents in a data set; ``ids`` is binary, ``start`` counts the ids of all documents before.

    With ``doc_ids``, only blocks that can hold one of them are read, and only these documents are decompressed.
    """
    bound_batches(spark)
    blocks = spark.read.parquet(f"{path}/blocks")
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    wanted = None if doc_ids is None else set(doc_ids)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("n"))
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    if wanted is not None:
        near = F.lit(False)
        for i in sorted(wanted):
            near |= F.lit(i).between(F.col("first_id"), F.col("last_id"))
        blocks = blocks.where(near)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = dictionary["dictionary"]
        codec = zstandard.ZstdDecompressor(dict_data=_codec_dictionary(bytes(raw)))
        for batch in batches:
            for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                if block["dictionary_hash"] != dictionary["dictionary_hash"]:
                    raise ValueError("the block was written with another dictionary")
                counts, payload = np.array(block["counts"]), memoryview(block["payload"])
                starts = block["part_start"] + block["start"] + np.cumsum(counts) - counts
                ends = [*block["offsets"][1:], len(payload)]
                taken = [i for i, d in enumerate(block["doc_ids"]) if wanted is None or d in wanted]
                for some in (taken[i:i + 1000] for i in range(0, len(taken), 1000)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([block["doc_ids"][i] for i in some], pa.int64()), pa.array([int(starts[i]) for i in some], pa.int64()),
                        pa.array([codec.decompress(payload[block["offsets"][i]:ends[i]]) for i in some], pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(starts), "part").mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")
