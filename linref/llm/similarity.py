"""Exact Jaccard join of documents on their word n-grams (shingles).

Sets of similar size fall into common size bands. For a band, the shingles are dealt by hash into more parts than two
similar sets can have differences, so two such sets agree in a whole part. Documents that share a part meet in one
tile, where a few bits for each set bound their overlap from above. What is left is intersected exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linref.llm.arrow import bound_batches, text_slices, utf8
from linref.llm.dedup import keep_one_row, number_rows
from linref.llm.graph import connected_components, named_nodes, stars
from linref.llm.skew import spread_join
from linref.session import stage_table

#: Shingles of the documents in a tile, on average.
TILE_SHINGLES = 1_000_000
#: Ranges of keys for each shuffle partition, so that partitions get about equally many keys.
BUCKETS_PER_TASK = 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE, _SPAN = 0x9E3779B97F4A7C15 | 1, 1 << 18


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, those of its inverse, and a random number for each byte."""
    up, down = np.full(_SPAN + 1, _BASE, dtype=np.uint64), np.full(_SPAN + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down), np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each input bit reaches all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of the text, with A-Z in lower case."""
    up, down, byte_values = _powers()
    text, found, start = text.translate(_LOWER), [], 0
    while start < len(text):
        end = start + _SPAN
        if end < len(text):  # cut at white space; a word longer than the span is hashed by itself
            cut = max(text.rfind(c, start, end) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
            if cut <= start:
                word = text[start:].split(None, 1)[0]
                found.append(np.array([hash_long_word(word)], dtype=np.uint64))
                start = text.index(word, start) + len(word)
                continue
            end = cut
        part = np.frombuffer(text, dtype=np.uint8, count=min(end, len(text)) - start, offset=start)
        white = np.concatenate([[True], _WHITE[part], [True]])
        edges = np.flatnonzero(white[1:] != white[:-1])
        begins, ends = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values[part] * up[:len(part)], dtype=np.uint64)])
        found.append(mix((total[ends] - total[begins]) * down[begins]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def hash_long_word(word: bytes) -> int:
    """A 64-bit hash of one word of any length."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The sorted hashes of the different ``width``-word shingles; shorter texts are one shingle, empty ones none."""
    words = word_hashes(text)
    n = max(1, len(words) - width + 1) if len(words) else 0
    total = np.zeros(n, dtype=np.uint64)
    for i in range(min(width, len(words))):
        total = mix(total + words[i:i + n])
    return np.unique(total)


def size_band(size: int, similarity: float) -> int:
    """Bands whose ends differ by the factor ``similarity``: similar sets lie in the same or neighbouring bands."""
    return math.floor(math.log(size) / -math.log(similarity) + 1e-9)


@lru_cache(maxsize=4096)
def _part_edges(band: int, similarity: float) -> np.ndarray:
    """Where the parts of a band begin in the range of hashes.

    Two similar sets of at most n shingles differ in at most 2 n (1 - s) / (1 + s). There are a fifth more parts, so
    that some equal parts remain even without the smallest ones.
    """
    largest = math.floor(similarity ** -(band + 1) + 1e-6)
    parts = math.floor(math.floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-6) * 1.2) + 2
    return (np.arange(1, parts, dtype=np.float64) / parts * 2.0 ** 64).astype(np.uint64)


def tile_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """A key for each part of the set, in its own band and the next; similar sets have a key in common.

    Parts with few shingles are left out, as many as there can be while two similar sets still agree in one of the others: whether an
    equal part is left out depends on its size, and the set that leaves out more has one left that is equal.
    """
    keys, sums = [], np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    own = size_band(len(shingles), similarity)
    for band in (own, own + 1):
        edges = _part_edges(band, similarity)
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        parts = len(at) - 1
        other = min(math.floor(similarity ** -(band + 1) + 1e-6), math.floor(len(shingles) / similarity + 1e-6))
        equal = parts - math.floor((len(shingles) + other) * (1 - similarity) / (1 + similarity) + 1e-6)
        held = at[1:] - at[:-1]
        place = np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)
        key = mix(sums[at[1:]] - sums[at[:-1]] + mix(place))
        keys.append(key[held >= np.partition(held, equal - 1)[equal - 1]])
    return np.concatenate(keys)


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit for each remainder of the hashes: whether an odd number of shingles has it.

    A shingle that only one of two sets has changes one bit, so the sets differ in at least as many shingles as bits. There are about as
    many bits as shingles, 256 at least and 65,536 at most.
    """
    width = 1 << min(16, max(8, (max(1, len(shingles)) - 1).bit_length()))
    return np.packbits(np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width) % 2 == 1).tobytes()


def similar_links(sizes: np.ndarray, bits: list[bytes], similarity: float, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect what is connected by pairs of at least this Jaccard similarity.

    Starting from a set, all unvisited sets of fitting size are bounded by their ``parity_bits``. What may reach the similarity is
    intersected exactly, and linked sets continue the search. Without ``sets``, all pairs that may reach it count as linked.
    """
    widths, maps, place = np.array([len(b) for b in bits]), {}, {}
    for width in np.unique(widths).tolist():  # longer rows of bits are folded to the length of the shorter ones
        rows = np.flatnonzero(widths >= width)
        place[width] = np.cumsum(widths >= width) - 1
        maps[width] = np.stack([np.bitwise_xor.reduce(np.frombuffer(bits[i], dtype=np.uint64).reshape(-1, width // 8), axis=0) for i in rows])
    left, links = np.ones(len(bits), dtype=bool), []
    percent = round(similarity * 100)
    for first in range(len(bits)):
        waiting = [first] if left[first] else []
        left[first] = False
        while waiting:
            i = waiting.pop()
            others = np.flatnonzero(left)
            others = others[(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
            for width in [w for w in maps if w <= widths[i]] if len(others) else []:
                same = others[widths[others] >= width if width == widths[i] else widths[others] == width]
                for some in (same[at:at + 4096] for at in range(0, len(same), 4096)):
                    total = sizes[some] + sizes[i]
                    differing = np.bitwise_count(maps[width][place[width][some]] ^ maps[width][place[width][i]]).sum(axis=1, dtype=np.int64)
                    most = (total - differing) // 2
                    for j in some[100 * most >= percent * (total - most)].tolist():
                        if sets is None or _are_similar(sets[i], sets[j], percent):
                            links.append((i, j))
                            left[j] = False
                            waiting.append(j)
    return links


def _are_similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    at = np.searchsorted(one, other)
    common = int((one[np.minimum(at, len(one) - 1)] == other).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def connect_groups(members: DataFrame, link: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """(node, component) for the ``members`` (id, group, size and what ``link`` reads) that ``link`` connects within their group.

    A document can be in several groups. Groups too large for a tile are cut into tiles that are compared pair by pair, unless the links found
    within them and to the group's first document already connect all.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, links = table["id"].to_numpy(), np.array(link(table), dtype=np.int64).reshape(-1, 2)
        low, high = stars(ids[links[:, 0]], ids[links[:, 1]])
        return pa.table({"a": low, "b": high, "large": pa.array(np.full(len(low), table["tiles"][0].as_py() > 1))})

    found = "a bigint, b bigint, large boolean"
    groups = members.groupBy("group").agg((F.floor(F.sum("size") / TILE_SHINGLES) + 1).alias("tiles"), F.min("id").alias("first"))
    tile, tiles = F.pmod(F.xxhash64("id"), F.col("tiles")), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    members = stage_table(spread_join(members, groups, ["group"], "id").withColumn("tile", tile), "tiles")
    pivots = members.where("tiles > 1 and id = first").withColumn("tile", tiles)
    links = stage_table(members.unionByName(pivots).groupBy("group", "tile").applyInArrow(compare, found), "similar")
    within = named_nodes(links.where("not large").select(F.col("a").alias("low"), F.col("b").alias("high")))
    large = members.where("tiles > 1")
    if large.isEmpty():
        return within
    links = links.where("large").select("a", "b")
    named = large.join(connected_components(links), large["id"] == F.col("node"), "left").withColumn("name", F.coalesce("component", "id"))
    apart = named.groupBy("group").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low < high").select("group")
    pairs = large.join(apart, "group").withColumn("with", tiles).where("with <> tile").withColumn(
        "pair", F.struct(F.least("tile", "with"), F.greatest("tile", "with")))
    across = pairs.drop("with", "tile").groupBy("group", "pair").applyInArrow(compare, found).select("a", "b")
    return within.unionByName(connected_components(links.unionByName(across)))


def similar_documents(docs: DataFrame, width: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row: documents connected by pairs of at least this similarity.

    Sets hold the different ``width``-word shingles of the whole text, with A-Z in lower case; a shorter text is one shingle.
    ``similarity`` is used in whole percent. Each component is named by its smallest id. Texts without words
    are linked with nothing. Rows with the same id count as linked; null ids are linked with nothing. An empty table gives
    no rows. Other columns are not read.

    Each task first links equal sets among its own documents and sends the keys of one, so a group of copies, however large,
    sends few rows. Documents with a common key are compared by a few bits for each shingle set; only texts that may be similar by
    these are grouped and compared exactly.
    """
    bound_batches(docs.sparkSession)
    buckets = BUCKETS_PER_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 16 << 20):
            ids = np.array([-1 if i is None else i for i in batch["id"].to_pylist()], dtype=np.int64)
            sets = [shingle_set(t, width) for t in utf8(batch["text"])]
            sizes = np.array([len(s) for s in sets])
            seen, copies, keys = {}, [], []
            for i, (words, known) in enumerate(zip(sets, batch["id"].is_valid().to_pylist())):
                first = seen.setdefault(words.tobytes(), i) if len(words) and known else None
                keys.append(tile_keys(words, similarity) if first == i else words[:0])
                if first not in (None, i):
                    copies.append((first, i))
            first, copy = np.array(copies, dtype=np.int64).reshape(-1, 2).T
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            keys = np.concatenate(keys)
            order = np.argsort(keys)
            yield _packed(batch["id"], np.arange(len(ids)) % buckets, size=sizes, bits=[parity_bits(x) for x in sets])
            yield _packed(ids[first], copy % buckets, other=ids[copy])
            yield pack_keys(keys[order], ids[owner[order]], buckets)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pc.is_valid(batch["keys"])
            plain = batch.filter(pc.invert(packed))
            yield _rows(plain["id"], plain["size"], other=plain["other"], bits=plain["bits"])
            packs = batch.filter(packed)
            for some in (packs.slice(i, 64) for i in range(0, packs.num_rows, 64)):
                keys = np.concatenate([np.cumsum(from_planes(k), dtype=np.int64) for k in some["keys"].to_pylist()])
                owners = [from_planes(k) + i for k, i in zip(some["owners"].to_pylist(), some["id"].to_pylist())]
                yield _rows(np.concatenate(owners), None, key=keys)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the keys that more than one document has; sizes and links that are known pass through."""
        last_key, last_id, last_kept = np.zeros(0, np.int64), np.zeros(0, np.int64), True
        for batch in batches:
            known = pc.or_(pc.is_valid(batch["size"]), pc.is_valid(batch["other"]))
            yield batch.filter(known)
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            key, ids = np.concatenate([last_key, batch["key"].to_numpy()]), np.concatenate([last_id, batch["id"].to_numpy()])
            same = key[1:] == key[:-1]
            kept = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            kept[0] &= not (len(last_key) and last_kept)  # it was sent with the batch before
            last_key, last_id, last_kept = key[-1:], ids[-1:], bool(same[-1:].any())
            yield _rows(ids[kept], None, key=key[kept])

    def link_bits(table: pa.Table) -> list[tuple[int, int]]:
        return similar_links(table["size"].to_numpy().astype(np.int64), table["bits"].to_pylist(), similarity)

    def link_texts(table: pa.Table) -> list[tuple[int, int]]:
        sets = [shingle_set(t, width) for t in utf8(table["text"].combine_chunks())]
        return similar_links(np.array([len(s) for s in sets]), [parity_bits(s) for s in sets], similarity, sets)

    marks = texts.mapInArrow(signatures, "bucket int, id bigint, size int, other bigint, bits binary, keys binary, owners binary").repartition("bucket")
    marks = marks.mapInArrow(unpack, "id bigint, size int, key bigint, other bigint, bits binary").sortWithinPartitions("key")
    met = stage_table(marks.mapInArrow(meet, "id bigint, size int, key bigint, other bigint, bits binary"), "met")
    sizes = met.where("size is not null").select("id", "size", "bits")
    # Similar documents have many keys in common; each set of documents is compared once.
    shared = met.where("size is null and other is null").select("id", "key")
    groups = shared.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids")).groupBy("n", "ids").agg(F.min("key").alias("key"))
    members = spread_join(shared, groups.select("key"), ["key"], "id").select("id", F.col("key").alias("group"))
    links = connect_groups(members.join(sizes, "id"), link_bits).select(F.col("component").alias("a"), F.col("node").alias("b"))
    near = connected_components(links.unionByName(met.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b"))))
    near = stage_table(near.select(F.col("node").alias("id"), F.col("component").alias("group")), "candidates")
    words = F.octet_length("text") / 6  # near enough to cut groups into tiles
    found = connect_groups(texts.join(near, "id").withColumn("size", words), link_texts)
    result = sizes.join(found, sizes["id"] == found["node"], "left")
    return result.select(F.col("id").alias(id_column), F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def to_planes(values: np.ndarray) -> bytes:
    """64-bit integers with all their first bytes first, then all second ones: small numbers compress to little."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(raw: bytes) -> np.ndarray:
    """The signed integers that ``to_planes`` was given."""
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def pack_keys(keys: np.ndarray, ids: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Ascending keys and their documents, one row for each range of keys: steps between keys, ids above the least one.

    The same key is in the same bucket in every task.
    """
    bucket = (keys // np.uint64((1 << 64) // buckets + 1)).astype(np.int64)
    begins = np.flatnonzero(np.diff(bucket, prepend=-1))
    least = int(ids.min()) if len(ids) else 0
    parts = [(keys[a:b], ids[a:b]) for a, b in zip(begins, [*begins[1:], len(keys)])]
    return _packed(np.full(len(parts), least), bucket[begins], keys=[to_planes(np.diff(k, prepend=np.uint64(0))) for k, _ in parts],
                   owners=[to_planes(i - least) for _, i in parts])


def _packed(ids, bucket: np.ndarray, **values) -> pa.RecordBatch:
    kinds = {"size": pa.int32(), "other": pa.int64(), "bits": pa.binary(), "keys": pa.binary(), "owners": pa.binary()}
    columns = [pa.array(values[n], k) if n in values else pa.nulls(len(ids), k) for n, k in kinds.items()]
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), ids if isinstance(ids, pa.Array) else pa.array(ids, pa.int64()), *columns], ["bucket", "id", *kinds])


def _rows(ids, sizes, key=None, other=None, bits=None) -> pa.RecordBatch:
    def column(values, kind):
        return pa.nulls(len(ids), kind) if values is None else values if isinstance(values, pa.Array) else pa.array(values, kind)

    if key is None:  # any place will do
        key = np.zeros(len(ids), dtype=np.int64)
    return pa.RecordBatch.from_arrays([ids if isinstance(ids, pa.Array) else pa.array(ids), column(sizes, pa.int32()), column(key, pa.int64()),
                                       column(other, pa.int64()), column(bits, pa.binary())], ["id", "size", "key", "other", "bits"])


def keep_one_of_each(docs: DataFrame, width: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component, the row with the smallest id stays.

    Rows count, not ids: different texts under one id or without an id are compared like any others.
    """
    rows = number_rows(docs)
    groups = similar_documents(rows, width, similarity, "_row", text).select("_row", F.col("component_id").alias("group"))
    return keep_one_row(rows, groups, id_column)
