"""Language-model scores of texts: a Katz backoff model over word pairs.

Texts stay where they are. Each task numbers the words of a slice of documents and asks once for every different word and
word pair of the slice; what it asks for also carries the slice's own counts. The answers, the counts over all learning
documents, are stored in tables that are partitioned by a hash of the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linref.llm.arrow import bound_batches, text_slices, utf8
from linref.llm.similarity import mix, word_hashes
from linref.llm.skew import spread_join
from linref.session import stage_table

#: Tokens in a slice of documents, unless one document alone has more.
SLICE_TOKENS = 1_000_000
#: N-grams that one task counts at a time, on average.
PART_KEYS = 2_000_000
#: Counts up to this one are discounted by Good-Turing estimates.
LARGEST_DISCOUNTED = 5
WORD, PAIR = 0, 1
_END, _START = mix(np.array([1, 2], dtype=np.uint64))

_SLICE = "slice bigint, ids array<bigint>, learn array<boolean>, lengths array<int>, words array<bigint>, n_tokens bigint, tokens binary"
_COUNTS = "slice bigint, kind int, part int, totals array<bigint>, summary array<bigint>"
_SCORES = ("id bigint, learn boolean, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, waits array<bigint>, "
           "contexts array<struct<context:bigint,total:bigint,mass:double,lower:double>>")


@dataclass(frozen=True)
class Discounts:
    """What counts are worth after some of their weight is set aside for n-grams that were never seen.

    ``small`` holds the worth of the counts 0 to 5; larger counts lose as much as a count of five, so that every context
    has some weight left.
    """
    small: tuple[float, ...]

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        table = np.array(self.small)
        return np.where(counts < len(table), table[np.minimum(counts, len(table) - 1)], counts - (len(table) - 1 - table[-1]))


def good_turing(seen: list[int]) -> Discounts:
    """Discounts from the numbers of n-grams seen once, twice and so on up to six times.

    Katz's estimate, unless the numbers are too few for it to give falling discounts; then each count loses the same part of one.
    """
    k = LARGEST_DISCOUNTED
    worth = []
    if all(seen[:k + 1]) and (common := (k + 1) * seen[k] / seen[0]) < 1:
        worth = [((r + 1) * seen[r] / seen[r - 1] - r * common) / (1 - common) for r in range(1, k + 1)]
    if not worth or any(not 0 < w < r for r, w in enumerate(worth, 1)):
        lost = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] and seen[1] else 0.5
        worth = [r - lost for r in range(1, k + 1)]
    return Discounts((0.0, *worth))


class _Slice:
    """The n-grams of one slice: its words and word pairs, each in order of hash, with their counts in learning documents."""

    def __init__(self, table: pa.Table | pa.RecordBatch, at: int = 0):
        def column(name: str) -> np.ndarray:
            return table[name][at].values.to_numpy(zero_copy_only=False)

        self.ids, self.learn, self.lengths = table["ids"][at].values, column("learn"), column("lengths")
        self.tokens = _unpack(table["tokens"][at].as_py(), table["n_tokens"][at].as_py())
        self.words = column("words").view(np.uint64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.before = np.empty_like(self.tokens)
        self.before[1:] = self.tokens[:-1]
        self.before[self.begins] = len(self.words)  # the start of a text
        learning = np.repeat(self.learn, self.lengths)
        self.word_counts = np.bincount(self.tokens[learning], minlength=len(self.words))
        codes, self.pair_of = np.unique(self.before.astype(np.int64) * len(self.words) + self.tokens, return_inverse=True)
        self.context, self.word = np.divmod(codes, len(self.words))
        self.pair_counts = np.bincount(self.pair_of[learning], minlength=len(codes))
        hashes = np.append(self.words, _START)
        self.keys = {WORD: self.words, PAIR: mix(mix(hashes[self.context]) + hashes[self.word])}
        self.order = {kind: np.argsort(keys) for kind, keys in self.keys.items()}


def _number_words(slice_tokens: int):
    """One row per slice: its documents as numbers of words; the commonest words have the smallest numbers."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learn, hashes, held, n = [], [], [], 0, 0

        def numbered() -> pa.RecordBatch:
            words, back, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            place = np.empty(len(order), dtype=np.int32)
            place[order] = np.arange(len(order))
            return pa.RecordBatch.from_pylist([{
                "slice": (TaskContext.get().partitionId() << 24) + n, "ids": ids, "learn": learn, "lengths": np.array([len(h) for h in hashes], dtype=np.int32),
                "words": words[order].view(np.int64), "n_tokens": len(back), "tokens": _pack(place[back])}], schema=_SLICE_SCHEMA)

        for batch in text_slices(batches, "text"):
            for i, flag, text in zip(batch["id"].to_pylist(), batch["learn"].to_pylist(), utf8(batch["text"])):
                ids.append(i)
                learn.append(flag)
                hashes.append(np.append(word_hashes(text), _END))
                held += len(hashes[-1])
                if held >= slice_tokens or len(ids) >= 1 << 16:
                    yield numbered()
                    ids, learn, hashes, held, n = [], [], [], 0, n + 1
        if ids:
            yield numbered()
    return number


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd"), dtype=np.int32)


_SLICE_SCHEMA = pa.schema([("slice", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
                           ("words", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("tokens", pa.binary())])


def _ask(parts: int):
    """Rows of n-gram hashes and the slice's own counts of them, dealt by ranges of the hash."""
    edges = (np.arange(1, parts, dtype=np.float64) / parts * 2.0 ** 64).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                grams = _Slice(batch, at)
                for kind, counts in ((WORD, grams.word_counts), (PAIR, grams.pair_counts)):
                    order = grams.order[kind]
                    keys, own = grams.keys[kind][order], counts[order].astype(np.int32)
                    cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(parts, batch["slice"][at].as_py())), pa.array(np.full(parts, kind, np.int32)), pa.array(np.arange(parts, dtype=np.int32)),
                         pa.ListArray.from_arrays(cuts, pa.array(keys.view(np.int64))), pa.ListArray.from_arrays(cuts, pa.array(own))],
                        ["slice", "kind", "part", "keys", "counts"])
    return ask


def _add_up(table: pa.Table) -> pa.Table:
    """The counts over all slices, for each slice in the order in which it asked; the first row sums up the part."""
    keys = table["keys"].combine_chunks()
    different, back = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(back, weights=table["counts"].combine_chunks().flatten().to_numpy(), minlength=len(different)).astype(np.int64)
    seen = np.bincount(np.minimum(totals, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)
    cuts = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())]).astype(np.int32)
    summary = [[*seen[1:].tolist(), int(totals.sum())]] + [None] * (table.num_rows - 1)
    return pa.table({"slice": table["slice"], "kind": table["kind"], "part": table["part"],
                     "totals": pa.ListArray.from_arrays(cuts, pa.array(totals[back])), "summary": pa.array(summary, pa.list_(pa.int64()))})


def _score(n_words: int, n_different: int, worth: dict[int, Discounts], unknown: float):
    """Scores of a slice's documents; ``waits`` lists the contexts whose backoff weights are still to be added."""
    def score(slices: pa.Table, counts: pa.Table) -> pa.Table:
        grams, total = _Slice(slices), {}
        counts = counts.sort_by("part")
        for kind, order in grams.order.items():
            found = counts.filter(pc.equal(counts["kind"], kind))["totals"].combine_chunks().flatten().to_numpy()
            total[kind] = np.empty(len(order), dtype=np.int64)
            total[kind][order] = found
        of_word, of_pair = total[WORD], total[PAIR]
        alone = np.where(of_word > 0, worth[WORD](of_word) / max(n_words, 1), unknown)
        n_texts = of_word[grams.words == _END].sum()
        of_context = np.append(of_word, n_texts)[grams.context]
        valued = worth[PAIR](of_pair)
        value = np.log10(np.where(of_pair > 0, valued / np.maximum(of_context, 1), alone[grams.word]))

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, grams.begins)

        base = np.log10((of_word + 1) / (n_words + n_different + 1))
        waiting = ((of_pair == 0) & (of_context > 0))[grams.pair_of]
        hashes = np.append(grams.words, _START).view(np.int64)
        cuts = np.concatenate([[0], np.cumsum(by_text(waiting.astype(np.int32)))]).astype(np.int32)
        n = len(grams.lengths)
        texts = {"id": grams.ids, "learn": grams.learn, "row": (slices["slice"][0].as_py() << 16) + np.arange(n), "n_tokens": grams.lengths.astype(np.int64),
                 "n_known": by_text((of_word > 0)[grams.tokens].astype(np.int64)), "base_score": by_text(base[grams.tokens]),
                 "score": by_text(value[grams.pair_of]), "waits": pa.ListArray.from_arrays(cuts, pa.array(hashes[grams.before[waiting]]))}
        share = grams.pair_counts / np.maximum(of_pair, 1)  # of all slices' occurrences; the shares of a pair add up to one
        mass = np.bincount(grams.context, weights=valued * share, minlength=len(hashes))
        lower = np.bincount(grams.context, weights=alone[grams.word] * share, minlength=len(hashes))
        used = np.flatnonzero(mass)
        contexts = pa.StructArray.from_arrays([pa.array(hashes[used]), pa.array(np.append(of_word, n_texts)[used]), pa.array(mass[used]), pa.array(lower[used])],
                                              ["context", "total", "mass", "lower"])
        ends = np.concatenate([[0], np.full(n, len(used))]).astype(np.int32)
        return pa.table({**texts, "contexts": pa.ListArray.from_arrays(ends, contexts)})
    return score


def score_texts(docs: DataFrame, learn: Column, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, learned, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from the rows where ``learn`` is true and scores all. Tokens are the words of the whole text, A-Z in lower
    case, then one end. ``score`` is the log10 probability of the text. A word pair that was seen gets its
    discounted count over that of its first word; any other pair gets the second word's own probability times the first
    word's backoff weight. That weight is normalised exactly: what follows a word has probability 1 in all. A word never
    seen gets what the discounts of single words leave. ``base_score`` is the log10 probability by single words with one added to each
    count; ``n_known`` counts tokens that were seen, ``train_tokens`` all tokens learned from.

    Null text counts as empty (its end is a token), a null ``learn`` as false. Repeated rows count and are scored each. With nothing to
    learn from, every token has probability 1. An empty table gives no rows; other columns are not read.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    slices = stage_table(rows.mapInArrow(_number_words(SLICE_TOKENS), _SLICE), "word-numbers")
    parts = (slices.agg(F.sum("n_tokens")).first()[0] or 0) // PART_KEYS + 1
    asked = slices.mapInArrow(_ask(parts), "slice bigint, kind int, part int, keys array<bigint>, counts array<int>").where(F.size("keys") > 0)
    counts = stage_table(asked.groupBy("kind", "part").applyInArrow(_add_up, _COUNTS), "ngram-counts")

    sums = {kind: [0] * (LARGEST_DISCOUNTED + 3) for kind in (WORD, PAIR)}
    for r in counts.select("kind", F.posexplode("summary")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect():
        sums[r["kind"]][r["pos"]] = r["n"]
    *seen, n_words = sums[WORD]
    worth = {kind: good_turing(n[:-1]) for kind, n in sums.items()}
    left = sum(n * (r - float(worth[WORD](np.array([r]))[0])) for r, n in enumerate(seen, 1))
    score = _score(n_words, sum(seen), worth, left / n_words if n_words else 1.0)
    found = stage_table(slices.groupBy("slice").cogroup(counts.drop("summary").groupBy("slice")).applyInArrow(score, _SCORES), "scores")

    contexts = found.select(F.inline("contexts")).groupBy("context").agg(F.max("total").alias("total"), F.sum("mass").alias("mass"), F.sum("lower").alias("lower"))
    weights = contexts.select("context", F.log10((1 - F.col("mass") / F.col("total")) / (1 - F.col("lower"))).alias("weight"))
    waits = found.select("row", F.explode("waits").alias("context")).groupBy("row", "context").agg(F.count("*").alias("n"))
    backoff = spread_join(waits, weights, ["context"], "row").groupBy("row").agg(F.sum(F.col("n") * F.col("weight")).alias("backoff"))
    return found.join(backoff, "row", "left").select(
        F.col("id").alias(id_column), F.col("learn").alias("learned"), "n_tokens", "n_known", F.lit(n_words).cast("bigint").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))
