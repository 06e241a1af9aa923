"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linref.llm.arrow import bound_batches, release_memory, text_slices

DIMENSIONS = 1024
#: Letters share this many random vectors; a to z have their own, vector 0 stands for what is between words.
SYMBOLS = 128
UNKNOWN = "und"
#: Different n-grams whose vectors a task keeps.
KEPT_VECTORS = 20_000


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every character: 1 to 26 for a to z, 27 and up for other letters, else 0."""
    table = np.zeros(0x110000, dtype=np.int32)
    for c in range(0x80, 0x110000):
        if chr(c).isalpha():
            table[c] = 27 + c % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))


def ngram_vectors(ngrams: np.ndarray) -> np.ndarray:
    """A vector for each trigram code: its letters' vectors, rotated by their place and multiplied."""
    letters = _letter_vectors()
    first, second, third = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters
    return first[ngrams // SYMBOLS ** 2] * second[ngrams // SYMBOLS % SYMBOLS] * third[ngrams % SYMBOLS]


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The trigram codes of the whole text and how often each occurs; words begin and end with symbol 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    s = np.concatenate([[0], _symbols()[points], [0]])
    s = s[(s != 0) | (np.concatenate([[1], s[:-1]]) != 0)]  # one 0 between words
    if len(s) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.unique(s[:-2] * SYMBOLS ** 2 + s[1:-1] * SYMBOLS + s[2:], return_counts=True)


def learn_languages(labelled: DataFrame, text: str = "text", label: str = "lang") -> dict[str, np.ndarray]:
    """A prototype vector for each label: the bundle of all n-gram vectors in its texts.

    All labelled rows count. Tasks send n-gram counts, which Spark adds up; what reaches the driver is one vector for each
    language. Rows without text or label are skipped; without any such row there are no prototypes.
    """
    bound_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            for language, t in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                codes, n = count_ngrams(t)
                if language not in totals:
                    totals[language] = np.zeros(SYMBOLS ** 3, dtype=np.int64)
                totals[language][codes] += n
        for language, n in totals.items():
            codes = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes)), pa.array(codes), pa.array(n[codes])], ["label", "code", "n"])

    def bundle(table: pa.Table) -> pa.Table:
        codes, counts, total = table["code"].to_numpy(), table["n"].to_numpy(), np.zeros(DIMENSIONS)
        for i in range(0, len(codes), 10_000):
            total += counts[i:i + 10_000] @ ngram_vectors(codes[i:i + 10_000]).astype(np.float64)
        return pa.table({"label": [table["label"][0].as_py()], "vector": [total]})

    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text is not null and label is not null")
    counts = rows.mapInArrow(count, "label string, code bigint, n bigint").groupBy("label", "code").agg(F.sum("n").alias("n"))
    found = counts.groupBy("label").applyInArrow(bundle, "label string, vector array<double>").collect()
    return {r["label"]: np.array(r["vector"]) for r in found}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine (0 at least) between the text and the nearest prototype.

    The whole text is read. Null texts and texts without a letter are ``und`` with score 0, as is any text when there are no
    prototypes. Ties go to the first label in order. Columns with these two names are replaced.
    """
    bound_batches(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    labels = sorted(k for k, v in prototypes.items() if v.any())
    towards = np.array([prototypes[k] / np.linalg.norm(prototypes[k]) for k in labels], dtype=np.float32).reshape(len(labels), DIMENSIONS)
    row_of = vectors = None
    kept = 0

    def predict(t: str | None) -> tuple[str, float]:
        codes, n = count_ngrams(t or "")
        if not len(codes) or not labels:
            return UNKNOWN, 0.0
        bundle = np.zeros(DIMENSIONS, dtype=np.float32)
        for i in range(0, len(codes), 2000):
            bundle += n[i:i + 2000].astype(np.float32) @ vectors_of(codes[i:i + 2000])
        length = float(np.linalg.norm(bundle))
        cosines = towards @ bundle / length if length else np.zeros(len(labels))
        best = int(np.argmax(cosines))
        return labels[best], min(1.0, max(0.0, float(cosines[best])))

    def vectors_of(codes: np.ndarray) -> np.ndarray:
        """Vectors of these n-grams; the first different ones that a task meets are kept."""
        nonlocal row_of, vectors, kept
        if row_of is None:
            row_of, vectors, kept = np.full(SYMBOLS ** 3, -1, dtype=np.int32), np.empty((KEPT_VECTORS, DIMENSIONS), dtype=np.float32), 0
        if len(new := codes[row_of[codes] < 0]):
            made = ngram_vectors(new).astype(np.float32)
            if kept + len(new) > KEPT_VECTORS:
                known = row_of[codes] >= 0
                out = np.empty((len(codes), DIMENSIONS), dtype=np.float32)
                out[known], out[~known] = vectors[row_of[codes[known]]], made
                return out
            row_of[new] = np.arange(kept, kept + len(new))
            vectors[kept:kept + len(new)] = made
            kept += len(new)
        return vectors[row_of[codes]]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal row_of, vectors
        for batch in text_slices(batches, text):
            found = [predict(t) for t in batch[text].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], [*names, "lang_pred", "score"])
        row_of = vectors = None
        release_memory()

    return docs.mapInArrow(identify, docs.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def held_out(id_column: str | Column = "doc_id") -> Column:
    """True for the quarter of the documents that no model learns from, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string") if isinstance(id_column, str) else id_column) % 4 == 2
