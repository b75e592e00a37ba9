"""Turn raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's docs. All stages but the last return the columns of docs unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rebound.llm.language_id import keep_known_languages
from rebound.llm.piece_codec import encode_texts
from rebound.llm.shingle_join import drop_near_duplicates
from rebound.llm.source_mix import mix_sources
from rebound.llm.tables import stored

PIECE_MODEL = "piece_bpe_32k.model"
#: Rows that Spark sends to Python at a time. Whole texts are long, and its own 10,000 would fill the executors.
BATCH_ROWS = "1000"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language. The small batches hold for all later stages too."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return keep_known_languages(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights by dropping and repeating documents."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text with the tokenizer in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", deduplicate),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
