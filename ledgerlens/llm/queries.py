"""The corpus operators applied to whole tables; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_bpe, html_text, personal_data as personal, ranked_search, secret_scan, shingle_join, source_mixture as mixture, syncmers,
                            token_counts, topk_search, toxicity, warc_bundles)
from ledgerlens.llm.tables import read_table


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return both digests."""
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file()))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encoding_digests(byte_bpe.encode_texts(documents, codec), codec)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language for every document, learnt from the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score_severity(documents, model).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = topk_search.whole_numbers(read_table(spark, data_dir, "embeddings"))
    return topk_search.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC bundles and list the records read back from them."""
    index = warc_bundles.write_bundles(read_table(spark, data_dir, "pages"))
    return warc_bundles.read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of checked spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return personal.span_report(personal.find_personal_data(documents))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and how close an edited copy and the next document come."""
    return syncmers.compare_with_edits(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document; the secrets themselves are not repeated."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scanned.select("doc_id", F.size("secrets").alias("n_secrets"), "secrets")


def size_class() -> Column:
    """A coarse text type by length, the top level of the source tree."""
    n_chars = F.coalesce("n_chars", F.length("text"), F.lit(0))
    return F.when(n_chars < 1_000, "note").when(n_chars < 10_000, "article").otherwise("long read")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used when text types, languages and sources get equal weights in tokens."""
    codec = byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.rank_file()))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    sized = documents.withColumn("domain", size_class())
    levels = ["domain", "lang", "source"]
    mixed = mixture.mix_sources(sized, levels, token_counts.count_tokens(sized, codec, [*levels, "doc_id"]))
    return mixed.where("copies > 0").drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return shingle_join.link_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark passage best by their words."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return ranked_search.search(read_table(spark, data_dir, "benchmark"), documents)
