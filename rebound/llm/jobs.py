"""Jobs over a folder of tables: each takes (spark, source_dir) and returns one result.

The folder holds documents, embeddings, pages and conversations as Parquet datasets. Tokenizer files
are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm import (
    infilling, language_id, license_scan, markov_scores, page_text, piece_codec, shingle_join, source_divergence, source_mix, token_counts,
    vector_dedup, vector_search,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.9, as links and components."""
    return vector_dedup.link_vectors(_table(spark, source_dir, "embeddings"), 0.9)


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, with the labelled documents as examples."""
    labelled = _table(spark, source_dir, "documents").select("text", F.col("lang").alias("language"))
    return language_id.identify_pages(_table(spark, source_dir, "pages"), labelled)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix with source weights 5, 2, 1 and at most 3 repeats."""
    return source_mix.mix_report(_table(spark, source_dir, "documents"), (5, 2, 1), 3)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best matches, by integer inner product, of every embedding whose id is divisible by 50."""
    return vector_search.search(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, source_dir, "documents"))


def shingle_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by shingle sets with a Jaccard similarity of at least 0.75."""
    return shingle_join.shingle_components(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 1024)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to the same text."""
    return piece_codec.encode_texts(_table(spark, source_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; one document in seven is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return markov_scores.score_texts(_table(spark, source_dir, "documents"), held_out)


def source_word_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words, and each one's 10 most telling terms."""
    return source_divergence.audit_sources(_table(spark, source_dir, "documents"), min_docs=10, top=10)


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_texts(_table(spark, source_dir, "pages"))


def infilling_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fill-in-the-middle example for every document, with digests of its output and of the text restored from it."""
    return infilling.example_digests(infilling.infill_texts(_table(spark, source_dir, "documents")))
