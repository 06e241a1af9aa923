"""The source divergence report against its DuckDB SQL, also where different words share a digest."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linref.llm import divergence

SCHEMA = "text string, lang string, source string, item string, n int"


def by_sql(docs):
    con = duckdb.connect()
    con.register("documents", pa.Table.from_pandas(docs.toPandas(), preserve_index=False))
    return sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.fixture(scope="module")
def docs(spark):
    # Invented texts: common and rare words, case, other scripts, words split by digits, sources without words.
    texts = ["The river runs, the RIVER bends", "l'été à Oslo été", "one2two ΟΔΟΣ οδος", "", None, "12 + 3!", "rare" + "x" * 50]
    rows = [(f"{texts[(i * i + i // 7) % 7] or ''} w{chr(97 + i % 5)}" if i % 11 else texts[i % 7], ["en", "fr", None][i % 3], ["a", "b", None, "é", ""][i % 5],
             "old", 1) for i in range(600)]
    rows += [("word " * 20_000, "en", "a", "old", 1), (None, "xx", "a", "old", 1), (None, "xx", "b", "old", 1)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3)


@pytest.mark.parametrize("cells", [4_000_000, 10])
@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("bigint"), lambda term: F.lit(0).cast("bigint")])
def test_report_equals_its_sql(docs, monkeypatch, digest, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    monkeypatch.setattr(divergence, "BROADCAST_TERMS", cells)
    found = sorted(map(tuple, divergence.source_divergence(docs, digest=digest).collect()))
    assert found == by_sql(docs) and any(r[2] == "term" for r in found)


def test_no_rows(docs):
    assert divergence.source_divergence(docs.limit(0)).collect() == []
