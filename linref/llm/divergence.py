"""Which words set the sources of a language apart, and how far the sources lie from each other."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linref.llm.arrow import bound_batches, text_slices, utf8
from linref.session import stage_table

#: Different words of a task that are counted before they are passed on.
HELD_TERMS = 1_000_000
#: Words of all vocabularies up to which their digests are sent to every task; more are joined by a shuffle.
BROADCAST_TERMS = 500_000
#: Numbers in the table of words and sources that one task compares at a time, on average.
BLOCK_CELLS = 4_000_000
# ASCII letters in lower case and all bytes of other characters belong to words; everything else separates them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: The report in DuckDB SQL over a view ``documents``.
SOURCE_DIVERGENCE_SQL = """
WITH docs AS (SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (SELECT d, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                           '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT d) >= 30),
langs AS (SELECT lang, count(k.term) AS v, coalesce(sum(k.n), 0) AS total FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept k USING (lang) GROUP BY lang),
pairs AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
every AS (SELECT p.lang, p.source, k.term, coalesce(c.n, 0) AS n, k.n AS all_n FROM pairs p JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (SELECT e.lang, e.source, e.term, e.n, 1 + (1000000000::HUGEINT * (e.n + 5)) // (sum(e.n) OVER (PARTITION BY e.lang, e.source) + 5 * v) AS p,
                  1 + (1000000000::HUGEINT * (e.all_n + 5)) // (total + 5 * v) AS q FROM every e JOIN langs USING (lang)),
apart AS (SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value FROM pairs a JOIN pairs b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
          GROUP BY ALL),
results AS (SELECT lang, source, 'pair' AS part, item, value FROM apart
            UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM results)
WHERE part = 'pair' OR rank <= 50
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every word by language and source, over as many documents as a task can hold."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(times), pa.string()), pa.array([source] * len(times), pa.string()), pa.array(times.keys(), pa.binary()).cast(pa.string()),
                 pa.array(times.values(), pa.int64()), pa.array([documents[t] for t in times], pa.int64())], ["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in text_slices(batches, "text"):
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"])):
            times, documents = found.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_TERM_BYTES).split()
            times.update(terms)
            documents.update(set(terms))
        if sum(len(times) for times, _ in found.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def _share(n: str, total: str, kept: str) -> Column:
    """Thousand-millionths of the words that a word makes up, five added to each count, in whole numbers."""
    return F.expr(f"1 + (1000000000BD * cast({n} + 5 as decimal(20,0))) div cast({total} + 5 * {kept} as decimal(20,0))")


def _distances(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of the differences between every two sources over the words of one block."""
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    terms, row = np.unique(shares["term_id"].to_numpy(), return_inverse=True)
    place = {name: i for i, name in enumerate(names)}
    table = np.tile(absent, (len(terms), 1))
    table[row, [place[s] for s in shares["source"].to_pylist()]] = shares["p"].to_numpy()
    sums = np.array([np.abs(table - table[:, i:i + 1]).sum(axis=0) for i in range(len(names))])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    names = pa.array(names, pa.string())
    lang = pa.array([sources["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(sums[a, b], pa.int64())})


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    A language's vocabulary is the words found in at least ``min_docs`` of its documents; A-Z count as lower case. Shares are whole thousand-millionths,
    with five added to every count. ``part`` is ``term`` for the words whose share in the source exceeds that in the language
    most (ranks up to ``top_terms``), and ``pair`` for the distance to each other source: the differences between the shares, summed
    over the vocabulary. Ranks go by falling value, then by item.

    Words travel as 64-bit digests. Their text is read again for the digests that reach the vocabulary; where its smallest
    and largest differ, words share a digest and are counted apart. The result gets its text last. Comparing sources takes work and gives rows in
    proportion to the square of their number.

    Null lang, source and text count as empty. Repeated rows count each. A source without words gets pairs only; with an
    empty vocabulary their value is 0. An empty table gives no rows; other columns are not read.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = stage_table(docs.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
                        .withColumn("digest", digest("term")), "term-counts")
    frequent = stage_table(found.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"), "frequent")
    sent = F.broadcast if frequent.count() <= BROADCAST_TERMS else lambda digests: digests
    texts = stage_table(found.select("lang", "digest", "term").join(sent(frequent), ["lang", "digest"]).groupBy("lang", "digest").agg(
        F.min("term").alias("low"), F.max("term").alias("high")), "term-texts")
    shared = texts.where("low <> high").select("lang", "digest")
    single = found.select("lang", "source", "digest", F.lit("").alias("apart"), "n", "docs").join(
        sent(texts.where("low = high").select("lang", "digest")), ["lang", "digest"])
    several = found.withColumnRenamed("term", "apart").join(sent(shared), ["lang", "digest"])  # told apart by their text
    counts = stage_table(single.unionByName(several).groupBy("lang", "source", "digest", "apart").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "kept-counts")
    key = ["lang", "digest", "apart"]
    terms = stage_table(counts.groupBy(*key).agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
                        .drop("docs").withColumn("term_id", F.monotonically_increasing_id()), "terms")
    counts = counts.drop("docs").join(terms, key)

    sources = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_n").alias("all_total")), "lang", "left").fillna(0, ["total", "kept", "all_total"])
    sources = stage_table(sources.withColumn("absent", F.when(F.col("kept") > 0, _share("0", "total", "kept")).otherwise(0)), "sources")
    shares = stage_table(counts.join(sources, ["lang", "source"]).select(
        *key, "source", "term_id", _share("n", "total", "kept").alias("p"), _share("all_n", "all_total", "kept").alias("q")), "shares")

    cells = sources.groupBy("lang").agg((F.count("*") * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = cells // BLOCK_CELLS + 1
    everywhere = sources.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = shares.select("lang", "source", "term_id", "p", F.pmod(F.xxhash64("term_id"), F.lit(blocks)).cast("int").alias("block"))
    distances = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        _distances, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    group = Window.partitionBy("lang", "source")
    ranked = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    value = F.col("p") - F.col("q")
    above = shares.where("p > q").withColumn("value", value).withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    named = above.join(texts, ["lang", "digest"]).withColumn("item", F.when(F.col("apart") == "", F.col("low")).otherwise(F.col("apart")))
    names = ["lang", "source", "part", "item", "value", "rank"]
    return distances.withColumn("part", F.lit("pair")).withColumn("rank", ranked).select(*names).unionByName(
        named.withColumn("part", F.lit("term")).withColumn("rank", ranked).where(F.col("rank") <= top_terms).select(*names))
