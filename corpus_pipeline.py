"""From raw documents to token ids: the stages of a training corpus, one after the other.

Every stage works on all documents that its predecessor kept. Stages that
filter or cut return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, mixing, near_duplicates, passages, quality
from starmart.sources.landing import read_table
from starmart.sources.tables import new_root, read_stored, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_good_documents(docs, model)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; a document that keeps no word goes."""
    cut = passages.cut_repeated_passages(docs).where(F.col("text").rlike("[^ \\t-\\r]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.load_codec())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    root = new_root(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        write_table(stage(spark, docs, sf_dir), root, f"stage_{place}")
        docs = read_stored(spark, root, f"stage_{place}")
    return docs
