"""Language-model scores against a plain Katz model that keeps whole n-grams in dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linref.llm import scoring

SCHEMA = "doc_id bigint, text string, row string, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def katz(learned, texts):
    """Base score, known tokens and score of each text."""
    words, pairs = Counter(), Counter()
    for t in map(tokens, learned):
        words.update(t)
        pairs.update(zip(["\t", *t], t))
    context = Counter(words)
    context["\t"] = len(learned)
    n = words.total()

    def worth(counts):
        seen = Counter(counts.values())
        table = scoring.good_turing([seen[r] for r in range(1, 7)]).small
        return {k: table[c] if c <= 5 else c - (5 - table[5]) for k, c in counts.items()}

    alone, both = worth(words), worth(pairs)
    rest = 1 - sum(alone.values()) / n

    def word(w):
        return alone[w] / n if w in alone else rest

    def after(v, w):
        if (v, w) in pairs:
            return both[v, w] / context[v]
        if not context[v]:
            return word(w)
        followers = [b for a, b in pairs if a == v]
        return word(w) * (1 - sum(both[v, b] for b in followers) / context[v]) / (1 - sum(map(word, followers)))

    for v in [*words.keys() - {"\n"}, "\t"]:  # what follows a word has probability 1 in all
        assert math.isclose(sum(after(v, w) for w in [*words, "never seen"]), 1, rel_tol=1e-9)
    for t in map(tokens, texts):
        yield (sum(math.log10((words[w] + 1) / (n + len(words) + 1)) for w in t), sum(w in words for w in t),
               sum(math.log10(after(v, w)) for v, w in zip(["\t", *t], t)))


@pytest.mark.parametrize("slice_tokens, part_keys", [(1_000_000, 2_000_000), (20, 50)])
def test_scores_equal_a_plain_katz_model(spark, monkeypatch, slice_tokens, part_keys):
    monkeypatch.setattr(scoring, "SLICE_TOKENS", slice_tokens)
    monkeypatch.setattr(scoring, "PART_KEYS", part_keys)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]  # invented words, the first ones frequent
    texts = [" ".join(vocabulary[int(40 * draw.random() ** 3)] for _ in range(draw.randint(0, 30))) for _ in range(80)]
    texts += [None, "", " \t\n", "W1 w1 É é", "unknown words only", "w1 " * 3000, *texts[:3]]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    learn = F.col("doc_id") % 4 != 1
    found = {r["doc_id"]: r for r in scoring.score_texts(docs, learn).collect()}
    assert len(found) == len(texts)
    for i, (base, known, score) in enumerate(katz([t for i, t in enumerate(texts) if i % 4 != 1], texts)):
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["learned"]) == (len(tokens(texts[i])), known, i % 4 != 1)
        assert r["train_tokens"] == sum(len(tokens(t)) for i, t in enumerate(texts) if i % 4 != 1)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isclose(r["score"], score, rel_tol=1e-9)


def test_nothing_to_learn_from_and_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b", "x", "y"), (1, "a b", "x", "y"), (1, "a b", "x", "y")], SCHEMA)
    rows = scoring.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in rows] == [(3, 0, 0, 0.0)] * 3
    assert scoring.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_discounts_fall_with_the_count():
    for seen in ([1000, 400, 220, 140, 100, 75], [3, 0, 0, 0, 0, 0], [5, 9, 1, 1, 0, 2], [0] * 6):
        worth = scoring.good_turing(seen).small
        assert worth[0] == 0 and all(0 < w < r for r, w in enumerate(worth[1:], 1))
