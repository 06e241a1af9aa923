"""Byte-level BPE encoding by replaying the merges over all words of a piece of the corpus at once."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linref.llm.arrow import bound_batches, release_memory, text_slices, utf8

# The split pattern of the vocabulary, with \s written out as the Unicode white space characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
#: First bytes of the white space characters beyond ASCII.
_WIDE_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")
#: Different words that are remembered between batches, and by a worker process between tasks, when other steps need its memory.
MEMORY_WORDS, WAITING_WORDS = 500_000, 100_000
#: Bytes of text whose new words are replayed together; a merge costs the same for few places as for many.
REPLAY_BYTES = 4 << 20


class Vocabulary:
    """Token bytes by rank, and the rank of every pair of tokens that joins to a token."""

    NONE = 1 << 30

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.spelled[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = sorted((ranks[t[:i]] << 20 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                       if t[:i] in ranks and t[i:] in ranks)
        self.keys, self.joined = (np.array(x, dtype=np.int64) for x in zip(*pairs))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or NONE; a negative token joins with nothing."""
        found = np.empty(len(left), dtype=np.int32)
        for i in range(0, len(left), 1 << 16):  # piece by piece, so that the steps between need little memory
            key = (left[i:i + (1 << 16)].astype(np.int64) << 20) + right[i:i + (1 << 16)]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found[i:i + (1 << 16)] = np.where(self.keys[at] == key, self.joined[at], self.NONE)
        return found


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: join the neighbours of lowest rank, the leftmost first, until none join."""
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], Vocabulary.NONE), i) for i in range(len(parts) - 1))
        if rank == Vocabulary.NONE:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """Token ids of every word, by applying the merges in rank order to all words together.

    An index holds, for each rank, the places in the words whose token pair joins to the token of that rank. The lowest rank
    is taken from the index and merged at all its places at once; only the pairs with the touched neighbours are
    entered anew. A word in which such a pair ranks below the current merge, so that its order counts, is redone alone.
    """
    if not words:
        return []
    none = vocabulary.NONE
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths + 1) - 1
    token = np.full(ends[-1] + 1, -1, dtype=np.int32)
    inside = np.ones(len(token), dtype=bool)
    inside[ends] = False
    token[inside] = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
    pair = np.append(vocabulary.rank_of(token[:-1], token[1:]), np.int32(none))

    order = np.flatnonzero(pair < none).astype(np.int32)
    order = order[np.argsort(pair[order], kind="stable")]
    ranks = pair[order]
    starts = np.flatnonzero(np.diff(ranks, prepend=-1))
    first = dict(zip(ranks[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))
    entered: dict[int, list[int]] = {}
    queue, alone = list(first), []
    while queue:
        r = heapq.heappop(queue)
        a, b = first.pop(r, (0, 0))
        at = order[a:b]
        if r in entered:
            at = np.unique(np.concatenate([at, entered.pop(r)]))
        at = at[pair[at] == r]
        right = after[at]
        if len(at) > 1 and (right[:-1] == at[1:]).any():  # as in "aaa": from the left, each token joins once
            free, last = [], -1
            for place, joins in zip(at.tolist(), right.tolist()):
                if place != last:
                    free.append(place)
                    last = joins
            at = np.array(free)
            right = after[at]
        if not len(at):
            continue
        following, left = after[right], before[at]
        token[at], token[right], pair[right] = r, -2, none
        after[at], before[following] = following, at
        to_left = vocabulary.rank_of(np.where(left >= 0, token[left], -1), token[at])
        to_right = vocabulary.rank_of(token[at], token[following])
        pair[left[left >= 0]] = to_left[left >= 0]
        pair[at] = to_right
        for places, found in ((left, to_left), (at, to_right)):
            joins = found < none
            for place, x in zip(places[joins].tolist(), found[joins].tolist()):
                if x < r:
                    alone.append(place)
                if x in entered:
                    entered[x].append(place)
                else:
                    entered[x] = [place]
                    if x not in first:
                        heapq.heappush(queue, x)
    kept = token >= 0
    counts = np.diff(np.cumsum(kept)[ends], prepend=0)
    ids, out, start = token[kept].tolist(), [], 0
    for n in counts.tolist():
        out.append(ids[start:start + n])
        start += n
    for i in np.unique(np.searchsorted(ends, alone)).tolist() if alone else ():
        out[i] = merge_word(words[i], vocabulary.ranks)
    return out


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class Encoder:
    """Encodes texts; words met before are remembered, the new ones of a call are replayed together.

    A text splits by itself after each space, except near runs of three white space characters or any beyond ASCII. So it
    is cut at spaces, and what stands between two of them is looked up with the space before it. A text
    with such runs is split as a whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        #: Ids as bytes: of words that follow a space, by the word; of pieces of the split pattern, by the piece.
        self.spaced: dict[bytes, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text as 32-bit integers."""
        self.forget(MEMORY_WORDS)
        new: set[bytes] = set()
        heads: list[list[bytes]] = []
        for text in texts:
            tangled = b"   " in text.translate(_TO_SPACE) or any(x in text for x in _WIDE_SPACE)
            first, *rest = [text] if tangled else text.split(b" ")
            heads.append([p.encode() for p in SPLIT.findall(first.decode())])
            new.update(set(rest).difference(self.spaced))
        split = {w: [p.encode() for p in SPLIT.findall(f" {w.decode()}")] for w in new}
        self._learn({p for some in (heads, split.values()) for ps in some for p in ps}.difference(self.pieces))
        piece = self.pieces.__getitem__
        self.spaced.update((w, b"".join(map(piece, ps))) for w, ps in split.items())
        found = []
        for text, head in zip(texts, heads):
            rest = text[sum(map(len, head)):].split(b" ")[1:]
            found.append(np.frombuffer(b"".join([*map(piece, head), *map(self.spaced.__getitem__, rest)]), dtype="<i4"))
        return found

    def forget(self, most: int) -> None:
        """Forget all words if there are more than ``most``."""
        if len(self.spaced) + len(self.pieces) > most:
            self.spaced, self.pieces = {}, {}

    def _learn(self, pieces: set[bytes]) -> None:
        ranks = self.vocabulary.ranks
        words = [p for p in pieces if p not in ranks]
        self.pieces.update((p, ranks[p].to_bytes(4, "little")) for p in pieces if p in ranks)
        self.pieces.update((w, array("i", ids).tobytes()) for w, ids in zip(words, replay_merges(words, self.vocabulary)))


_ENCODERS: dict[str, Encoder] = {}


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole text in ``out`` (array of int).

    The ids are those of the greedy byte-level BPE with the given ranks, without special tokens. ``ranks_path`` is read by
    each task. Null text counts as empty and gives an empty array. An ``out`` column of the input is replaced.
    """
    bound_batches(docs.sparkSession)
    names = [c for c in docs.columns if c != out]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _ENCODERS.setdefault(ranks_path, Encoder(load_vocabulary(ranks_path)))
        for batch in text_slices(batches, text, REPLAY_BYTES):
            ids = coder.encode(utf8(batch[text]))
            ends = np.cumsum([0, *map(len, ids)], dtype="int32")
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], column], [*names, out])
        coder.forget(WAITING_WORDS)
        release_memory()

    schema = docs.select(*names, F.array().cast("array<int>").alias(out)).schema
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that the token ids stand for in ``out`` (binary); null ids give no bytes."""
    bound_batches(encoded.sparkSession)
    names = [c for c in encoded.columns if c != out]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = load_vocabulary(ranks_path).spelled
        for batch in batches:
            column = batch[ids]
            tokens, ends = column.flatten().to_numpy(), np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()])
            texts = [b"".join([spelled[i] for i in tokens[a:b].tolist()]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(texts, pa.binary())], [*names, out])

    return encoded.mapInArrow(decode, encoded.select(*names, F.lit(b"").alias(out)).schema)
