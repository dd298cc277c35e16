"""From raw documents to token ids, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.  All but the last keep
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, secret_scan, shingle_join, source_mixture, token_counts, toxicity
from ledgerlens.llm.queries import size_class
from ledgerlens.llm.tables import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, takes for clean."""
    model = toxicity.fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_severity(docs, model, prefix="_model_").where("not _model_is_toxic").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    copies = shingle_join.link_documents(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a label."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of all tokens, taken evenly from text types, languages and sources; no document twice."""
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file()))
    sized = docs.withColumn("domain", size_class())
    levels = ["domain", "lang", "source"]
    tokens = token_counts.count_tokens(sized, codec, [*levels, "doc_id"])
    mixed = source_mixture.mix_sources(sized, levels, tokens, share=0.8, epochs=1)
    return mixed.where("copies > 0").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return byte_bpe.encode_texts(docs, byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file())))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
