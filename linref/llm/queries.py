"""Reports over a folder of Parquet tables, one for each operator of this package.

Each takes a session and the folder, applies its operator to the whole ``documents`` (or ``conversations``) table
with production settings, and returns a summary by document id that other systems can be held against.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linref.llm import bytebpe, dedup, divergence, language, mixing, perspectives, pii, quality, scoring, sharding, similarity, tokenfiles
from linref.session import new_work_dir
from linref.sources.tables import read_table


def count_words() -> Column:
    """The number of words in ``text``; null has none."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def vocabulary(name: str) -> str:
    """Path of a file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard (0 to 15, sizes at most one apart) and slot in a uniform shuffle, with size and checksum."""
    shards = sharding.shuffle_into_shards(read_table(spark, tables_dir, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("bigint").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2 in turn and share 150 % of all words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", count_words().alias("n_words"))
    mixed = mixing.mix_sources(docs, F.col("n_words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and list each one's place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    tokenfiles.write_token_files(read_table(spark, tables_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].to_pylist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                                              pa.array([zlib.crc32(x) for x in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokenfiles.read_token_files(spark, path).mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode the ids, and give digests of both."""
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoded = bytebpe.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")
    decoded = bytebpe.decode_ids(encoded, path)
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents")).withColumnRenamed("distance", "language_distance")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    prototypes = language.learn_languages(docs.where(~language.held_out()))
    found = language.identify_languages(docs.select("doc_id", language.held_out().alias("held_out"), "text"), prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy group of every document; of equal texts, the one with the largest id stays."""
    return dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return perspectives.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 90 % or more on three-word shingles."""
    return similarity.similar_documents(read_table(spark, tables_dir, "documents"), width=3, similarity=0.9)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions of personal data in every document; counts and digest cover what is written plainly."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    plain = F.filter("spans", lambda s: ~s.disguised)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(F.filter(plain, lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, by a word-pair model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = scoring.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets each source of a language apart: its most overused words and its distance to the other sources."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))
