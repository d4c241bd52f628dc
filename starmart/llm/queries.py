"""Each operator applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    archives, bpe, html_text, licences, mixing, near_duplicates, packing, passages, quality, set_sketches, vectors, whitening,
)
from starmart.sources.landing import read_table


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the licence sentences and licences it names."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page its main text."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words a mix with the default weights takes."""
    plan = mixing.mixing_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), bpe.load_codec())


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many words repeat passages of earlier documents, and a digest of the words kept."""
    return passages.passage_digests(read_table(spark, tables_dir, "documents"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the size of its shingle set and the first document of its group of near duplicates."""
    return near_duplicates.similar_documents(read_table(spark, tables_dir, "documents"))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page its archive record, read back from the archives written."""
    manifest = archives.write_archives(read_table(spark, tables_dir, "pages"))
    return archives.read_archives(manifest).drop("url", "payload")


def packed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), packing.load_encoding())


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    known = vectors.usable(read_table(spark, tables_dir, "embeddings"))
    return vectors.nearest_neighbours(vectors.build_index(known), known.where("vec_id % 100 = 0"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the text statistics and whether it is good enough to train on."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.quality_verdicts(docs, model)


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four leading components of all vectors, whitened."""
    table = read_table(spark, tables_dir, "embeddings")
    return whitening.whiten(table, whitening.fit_whitening(table))


def similar_set_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the first document of its group of near duplicates, found by sketches of its words in threes."""
    return set_sketches.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
