"""From raw documents to token ids: language filter, two deduplications, source mix and encoding.

``run(spark, tables_dir)`` applies the stages in order. Each one is written as Parquet to the shared folder of the session
and read again, so that lost executors never cost more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linref.llm import bytebpe, dedup, language, mixing, similarity
from linref.llm.queries import count_words, vocabulary
from linref.session import stage_table
from linref.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognised language.

    The score does not decide: short texts score low, so that any least score would drop clean ones. A text in a
    language that no labelled document has stays, as one in the nearest known language.
    """
    found = language.identify_languages(docs, language.learn_languages(docs.where(~language.held_out())))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id."""
    return dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a Jaccard similarity of 80 % or more on five-word shingles."""
    return similarity.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its target share of the words."""
    return mixing.take_mix(docs, count_words())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bytebpe.encode_texts(docs, vocabulary("byte_bpe_50k.tiktoken")).select("doc_id", "source", "token_ids")


STAGES = [("language", identify_language), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("mix", mix_sources), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
