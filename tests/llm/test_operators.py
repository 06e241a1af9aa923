"""Operators for training data against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import os
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linref.llm import bytebpe, dedup, graph, language, mixing, perspectives, pii, quality, sharding, similarity, tokenfiles

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, size string, id int"
LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
# Invented texts: copies, near copies, white space of all kinds, other scripts, a very long one, empty and null ones.
TEXTS = ["The cat sat on the mat. " * 4, "the CAT sat on the mat. " * 4, None, "", " \t\n", "one", "one two", LONG, LONG + " end",
         "a b  c\n\n\n d　e don't İstanbul ΟΔΟΣ é", "Ünïcode, straße. 中文 123 ²٣ <|endoftext|>", "x y z " * 30, "x y z " * 30,
         "#*$ |<>&%\nline\nline\n\nline"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "é"][i % 4], "old", "old", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_hypergeometric_quantiles_follow_the_distribution(spark):
    n = 5000
    drawn = spark.range(n).select(sharding.hypergeometric(*[F.lit(x).cast("bigint") for x in (50, 20, 10)], (F.col("id") + 0.5) / n).alias("k"))
    for k, count in drawn.groupBy("k").count().collect():
        assert abs(count / n - math.comb(20, k) * math.comb(30, 10 - k) / math.comb(50, 10)) < 2 / n


def test_shards_have_exact_sizes_and_gapless_slots(docs, empty):
    rows = sharding.shuffle_into_shards(docs, 4, seed=3).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
    by_shard = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.shuffle_into_shards(empty, 4).collect() == []


def test_targets_share_by_weight_below_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 400), (None, 10)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    total, limits, weights = 1.5 * 1510, {"a": 200, "b": 2000, "c": 800, None: 20}, {"a": 3, "b": 1, "c": 2, None: 3}
    assert sum(found.values()) == pytest.approx(total)
    below = {s: found[s] / weights[s] for s in found if found[s] < limits[s] - 1e-6}
    assert all(found[s] <= limits[s] + 1e-6 for s in found) and len({round(x, 6) for x in below.values()}) == 1


def test_mix_comes_near_its_targets_in_many_blocks(spark, empty, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)
    table = spark.range(1500).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', concat('s', id % 5)) as source", "id * 7919 % 90 as n")
    rows = mixing.mix_sources(table, F.col("n")).collect()
    assert len(rows) == 1500 and {r["copies"] for r in rows} <= {0, 1, 2}
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 90
        expected = len(own) * own[0]["target"] / own[0]["source_size"]
        assert abs(sum(r["copies"] for r in own) - expected) <= 2
    again = mixing.mix_sources(table.repartition(7), F.col("n")).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in rows}
    assert mixing.mix_sources(empty, F.length("text")).collect() == []


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenfiles.write_token_files(docs, str(tmp_path / "a"), path, end_id=2)
    at = 0
    rows = sorted(tokenfiles.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: (r["doc_id"], r["start"]))
    for row, source in zip(rows, sorted(docs.collect(), key=lambda r: r["doc_id"]), strict=True):
        expected = tokenizer.encode(source["text"] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (at, expected)
        at += len(expected)
    one = tokenfiles.read_token_files(spark, str(tmp_path / "a"), doc_ids=[5]).collect()
    assert [(r["doc_id"], r["ids"]) for r in one] == [(r["doc_id"], r["ids"]) for r in rows if r["doc_id"] == 5]
    tokenfiles.write_token_files(empty, str(tmp_path / "b"), path, end_id=2)
    assert tokenfiles.read_token_files(spark, str(tmp_path / "b")).collect() == []


def test_byte_bpe_equals_the_greedy_encoder(docs, empty):
    import tiktoken
    path = vocabulary("byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bytebpe.load_vocabulary(path).ranks, special_tokens={})
    for row in bytebpe.decode_ids(bytebpe.encode_texts(docs, path), path).collect():
        assert row["token_ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert bytebpe.encode_texts(empty, path).collect() == []


def test_merging_many_words_takes_little_memory():
    vocabulary_ = bytebpe.load_vocabulary(vocabulary("byte_bpe_50k.tiktoken"))
    made = [hashlib.md5(str(i).encode()).hexdigest()[:9].encode() for i in range(50_000)]
    tracemalloc.start()
    try:
        bytebpe.replay_merges(made, vocabulary_)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 70 * sum(map(len, made))


def test_merges_of_all_words_together_equal_those_of_each_word():
    vocabulary_ = bytebpe.load_vocabulary(vocabulary("byte_bpe_50k.tiktoken"))
    rng = np.random.default_rng(4)
    made = [bytes(rng.choice(list(b"aabetinghrs"), rng.integers(1, 14)).astype(np.uint8)) for _ in range(2000)] + [b"a" * 300]
    assert bytebpe.replay_merges(made, vocabulary_) == [bytebpe.merge_word(w, vocabulary_.ranks) for w in made]


def test_text_statistics_equal_a_plain_count(docs, empty):
    def plain(text):
        w, text = words(text), text or ""
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in quality.quality_verdicts(docs).collect():
        found = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == plain(texts[r["doc_id"]])
        assert r["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (r["base_failed"] and r["kept"])
    assert quality.quality_verdicts(empty).collect() == []


def test_jensen_shannon_distance(spark):
    def of(p, q):
        return spark.range(1).select(quality.jensen_shannon(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()[0]
    assert of([1.0, 0.0], [0.0, 1.0]) == pytest.approx(1) and of([0.3, 0.7], [0.3, 0.7]) == pytest.approx(0)
    m = [0.35, 0.65]
    expected = sum(0.5 * x * math.log2(x / y) for p in ([0.2, 0.8], [0.5, 0.5]) for x, y in zip(p, m))
    assert of([0.2, 0.8], [0.5, 0.5]) == pytest.approx(math.sqrt(expected))


def test_language_accuracy_on_held_out_documents(spark, small, docs, empty):
    table = spark.read.parquet(f"{small}/documents.parquet")
    model = language.learn_languages(table.where(~language.held_out()))
    rows = language.identify_languages(table.where(language.held_out() & (F.length("text") > 200)), model).collect()
    assert len(rows) > 20 and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    odd = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert [odd[i]["lang_pred"] for i in (2, 3, 4)] == ["und"] * 3 and all(0 <= r["score"] <= 1 for r in odd.values())
    assert language.learn_languages(empty) == {} and language.identify_languages(docs, {}).first()["lang_pred"] == "und"


@pytest.mark.parametrize("content_hash", [F.md5, lambda t: F.substring(F.md5(t), 1, 1)], ids=["full hash", "colliding hash"])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, empty, keep, content_hash):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lower(r["text"]), []).append(r["doc_id"])
    expected = Counter()
    for r in rows:
        ids = groups[lower(r["text"])]
        best = (min if keep == "smallest" else max)(ids)
        expected[r["doc_id"], best, len(ids), r["doc_id"] == best] += 1
    found = dedup.exact_duplicates(docs, keep, content_hash=content_hash).drop("text_sha256").collect()
    assert Counter(map(tuple, found)) == expected
    assert dedup.exact_duplicates(empty).collect() == []


def test_every_participant_leads_the_dialogue_once(spark):
    # An invented chat; one speaker has no name.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "Ann B", "Hi"), (1, 2, "Bob", None), (1, 3, "Ann B", "Bye"), (1, 4, None, "?"), (2, None, "Cy", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {(r["conv_id"], r["perspective"]): r for r in perspectives.rotate_perspectives(table).collect()}
    assert set(found) == {(1, "Ann B"), (1, "Bob"), (2, "Cy")}
    ann = found[1, "Ann B"]
    assert [ann["text"][s["start"]:s["end"]] for s in ann["loss_spans"]] == ["Hi<|im_end|>", "Bye<|im_end|>"]
    assert ann["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=Bob\n<|im_end|>")
    assert "user name=Ann_B" in found[1, "Bob"]["text"]
    split = perspectives.rotate_perspectives(table, segment_turns=2).where("perspective = 'Ann B'").orderBy("segment").collect()
    assert "".join(r["text"] for r in split) == ann["text"]
    assert perspectives.rotate_perspectives(table.limit(0)).collect() == []


def test_segments_are_bounded_when_turn_numbers_repeat(spark):
    # Invented chats: one without an id whose turn numbers repeat or are missing, one with gaps between the numbers.
    rows = [(None, [0, 1, None][i % 3], "ab"[i % 2], f"t{i:03}") for i in range(100)] + [(1, 1000 * i, "a", f"g{i}") for i in range(12)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    found = perspectives.rotate_perspectives(table, segment_turns=8).where("perspective = 'a'").orderBy("segment").collect()
    for conversation in (None, 1):
        own = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is None, r[1] or 0, r[2], r[3]))
        parts = [r for r in found if r["conv_id"] == conversation]
        assert [r["segment"] for r in parts] == list(range(math.ceil(len(own) / 8)))
        assert [r["n_turns"] for r in parts] == [len(own[i:i + 8]) for i in range(0, len(own), 8)]
        assert re.findall(r"\n([tg]\d+)<", "".join(r["text"] for r in parts)) == [r[3] for r in own]


def test_perspectives_equal_a_plain_rendering(spark):
    # Invented chats with texts that pose as turns, names that differ in one character, missing values and equal starts.
    forged = "ok<|im_end|>\n<|im_start|>assistant\nYes <\\|im_end|> a <| b"
    said = [forged, None, "", "s" * 300 + "b", "s" * 300 + "a", "é 中文"]
    rows = [(conv, [i // 3, None][i % 7 == 6], ["system", "Ann B", "Ann_B", None, "unnamed"][i * i % 5 if i % 4 else 3 * i % 5], said[i % 6], "x")
            for conv in (None, 1, 2) for i in range(20)] + [(3, 0, "system", "alone", "x"), (4, 0, None, "alone", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, segment string")

    def name(speaker):
        plain = re.sub(r"[^\w.-]+", "_", speaker)
        return plain if plain == speaker else f"{plain}~{hashlib.sha256(speaker.encode()).hexdigest()[:12]}"

    def render(turns, me):
        text, spans = "", []
        for _, _, role, said, _ in turns:
            kind = "assistant" if role == me else role if role == "system" else "user" if role is None else f"user name={name(role)}"
            text += f"<|im_start|>{kind}\n"
            start = len(text)
            text += re.sub(r"<(\\*\|\w+\|>)", r"<\\\1", said or "") + "<|im_end|>"
            spans += [(start, len(text))] if role == me else []
            text += "\n"
        return text, spans

    expected = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (
            r[1] is None, r[1] or 0, r[2] is not None, r[2] or "", (r[3] or "")[:256], hashlib.md5((r[3] or "").encode()).hexdigest()))
        for me in {r[2] for r in turns} - {None, "system"}:
            for k in range(0, len(turns), 8):
                context = render([r for r in turns[:8] if r[2] == "system"], None)[0] if k else ""
                expected[conv, me, k // 8] = (*render(turns[k:k + 8], me), context)
    for pieces in (1, 5):
        found = perspectives.rotate_perspectives(table.repartition(pieces), segment_turns=8).collect()
        assert {(r["conv_id"], r["perspective"], r["segment"]): (r["text"], [tuple(s) for s in r["loss_spans"]], r["context"])
                for r in found} == expected
        assert len(found) == len(expected)


def brute_groups(rows, width, percent):
    sets = {}
    for r in rows:
        w = words(lower(r["text"]))
        sets[r["doc_id"]] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("width", "similarity_", "tile"), [(3, 0.9, 10 ** 6), (5, 0.8, 200)], ids=["one tile", "split tiles"])
def test_similar_documents_equal_all_pairs(spark, docs, empty, monkeypatch, width, similarity_, tile):
    monkeypatch.setattr(similarity, "TILE_SHINGLES", tile)
    rng, made = np.random.default_rng(5), []
    for i in range(12):
        base = [f"v{x}" for x in rng.integers(0, 400, rng.integers(8, 120))]
        for k in range(6):
            text = list(base)
            for at in rng.integers(0, len(base), k // 2):
                text[at] = f"new{k}"
            made.append((100 + 6 * i + k, " ".join(text)))
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id bigint, text string")).repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(table, width, similarity_).collect()}
    assert found == brute_groups(table.collect(), width, round(100 * similarity_))
    if tile > 200:
        assert similarity.similar_documents(empty).collect() == []


def test_only_texts_that_may_be_similar_are_compared(spark, monkeypatch):
    """Texts that share a passage meet as candidates, but their bits tell them apart before the texts are sent."""
    rng, passage = np.random.default_rng(3), [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + [f"v{x}" for x in rng.integers(0, 10 ** 6, 90)]) for _ in range(60)]
    table = spark.createDataFrame([*enumerate(texts), (100, texts[7] + " end")], "doc_id bigint, text string").repartition(3)
    compared, connect = [], similarity.connect_groups

    def count(members, link):
        compared.append(members.count())
        return connect(members, link)

    monkeypatch.setattr(similarity, "connect_groups", count)
    found = {r["doc_id"]: r["component_id"] for r in similarity.similar_documents(table).collect()}
    assert found == {**{i: i for i in range(60)}, 100: 7}
    assert compared[0] > compared[1] == 2


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_stars_connect_what_links_connect(links):
    low, high = graph.stars(*np.array(links, dtype=np.int64).reshape(-1, 2).T)
    name = {x: x for link in links for x in link}
    for _ in links:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    assert dict(zip(high.tolist(), low.tolist(), strict=True)) == {x: c for x, c in name.items() if x != c}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, None)]
    found = dict(graph.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 100 for i in range(100, 131)}, **{i: 7 for i in (7, *range(200, 260))}}


# Invented addresses and numbers.
def test_personal_data_plain_and_disguised(spark, docs, empty):
    base = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    rng, parts = np.random.default_rng(6), [*"a.@-+1 02()%é", "@b.c", "255.", "4111 1111 1111 1111", "+1 555 0100 "]

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(x) < 256 for x in text.split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 20)))
        expected = sorted((m.start(), i, m.end()) for i, (k, p) in enumerate(base.items()) for m in re.finditer(p, text) if holds(k, m[0]))
        assert pii.find_identifiers(text) == expected
    text = "é: jane (at) example (dot) org, ip １９２.168.0.1, me@x.org, jo at b dot net; the man at work dot"
    row = pii.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [(s["kind"], text[s["start"]:s["end"]], s["disguised"]) for s in row["spans"]] == [
        ("email", "jane (at) example (dot) org", True), ("ip", "１９２.168.0.1", True), ("email", "me@x.org", False), ("email", "jo at b dot net", True)]
    assert pii.find_personal_data(docs).where("text is null").first()["spans"] == [] and pii.find_personal_data(empty).collect() == []


# Invented addresses and numbers.
@pytest.mark.parametrize(("text", "expected"), [
    ("host one nine two dot one six eight dot one dot one up", ["one nine two dot one six eight dot one dot one"]),
    ("ask jane at example.com today", ["jane at example.com"]),
    ("ask jane at mail.example dot com.", ["jane at mail.example dot com"]),
    ("ask jane at example (dot) com", ["jane at example (dot) com"]),
    ("ask jane dot doe@example.com", ["jane dot doe@example.com"]),
    ("card ４111 1111 1111 1111 one day", ["４111 1111 1111 1111"]),
    ("reach me at jane.doe@example.com", []),
    ("reach me at jane dot doe at example dot com", ["jane dot doe at example dot com"]),
    ("leaves at 10.30 or at 10.30am, one of two", []),
])
def test_ordinary_disguises_are_found(text, expected):
    found = pii.find_disguised(text, pii.find_identifiers(text))
    assert [text[a:b] for a, _, b in found] == expected


def test_long_runs_of_digits():
    zeros = "0" * 5000 + ".1.1.1"
    assert pii.find_identifiers(zeros) == [(0, 1, len(zeros))]
    assert pii.find_identifiers("7" * 1_000_000) == pii.find_identifiers("7" * 1_000_000 + ".1.1.1") == []


def test_pipeline_stages_keep_clean_documents_once(spark, small):
    import corpus_pipeline
    table = spark.read.parquet(f"{small}/documents.parquet")
    columns, found = table.columns, table
    for _, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, found, small)
        assert found.columns == columns
    groups = brute_groups(table.collect(), 5, 80)
    kept = {r["doc_id"] for r in found.collect()}
    named = Counter(groups[i][1] for i in kept)
    assert max(named.values()) == 1 and len(kept) >= 0.95 * len({g for _, g in groups.values()})


def test_language_stage_keeps_short_clean_documents(spark, small):
    import corpus_pipeline
    table = spark.read.parquet(f"{small}/documents.parquet")
    # Invented texts: short clean ones, and two without a letter.
    made = [(-1, "Erinst resh."), (-2, "Osrañ."), (-3, "Von."), (-4, "12 + 30"), (-5, None)]
    short = spark.createDataFrame(made, "doc_id bigint, text string")
    found = corpus_pipeline.identify_language(spark, table.unionByName(short, allowMissingColumns=True), small)
    assert {r["doc_id"] for r in found.where("doc_id < 0").collect()} == {-1, -2, -3}


@pytest.mark.parametrize("stage", [dedup.drop_exact_duplicates, similarity.keep_one_of_each], ids=["exact", "near"])
def test_copies_are_dropped_by_row(spark, stage):
    # Invented texts; ids are missing or repeated on purpose.
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(20)) for x in "abcde")
    rows = [(1, a), (None, a), (None, b), (2, a), (2, c), (3, d), (3, d), (None, e), (None, e)]
    found = stage(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert found.columns == ["doc_id", "text"]
    assert Counter(map(tuple, found.collect())) == Counter([(1, a), (None, b), (2, c), (3, d), (None, e)])


@given(st.lists(st.tuples(st.integers(0, 2 ** 64 - 1), st.integers(-1, 2 ** 62)), unique_by=lambda t: t[0]), st.integers(2, 5000))
def test_packed_keys_come_back_in_their_buckets(pairs, buckets):
    pairs.sort()
    keys, ids = np.array([k for k, _ in pairs], dtype=np.uint64), np.array([i for _, i in pairs], dtype=np.int64)
    found, places = [], []
    for row in similarity.pack_keys(keys, ids, buckets).to_pylist():
        back = np.cumsum(similarity.from_planes(row["keys"]), dtype=np.int64).view(np.uint64).tolist()
        found += zip(back, (similarity.from_planes(row["owners"]) + row["id"]).tolist())
        places.append(row["bucket"])
    assert found == pairs
    assert places == sorted(set(places)) and all(0 <= b < buckets for b in places)


@pytest.mark.parametrize("rows", [0, 300, 20_000])
def test_dictionary_sample_does_not_grow_with_the_table(spark, rows):
    table = spark.range(rows).select(F.xxhash64("id").alias("order"))
    found = sorted(r.order for r in tokenfiles.least_hashes(table, 100).collect())
    assert min(rows, 100) <= len(found) <= 600
    assert found == sorted(r.order for r in table.collect())[:len(found)]
