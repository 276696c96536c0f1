"""The text operators over the tables ``documents``, ``pages`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontaminate,
    encoding,
    html_text,
    importance,
    licenses,
    quality,
    repeats,
    secrets,
    simhash,
    token_counts,
    url_reputation,
    warc,
    whitening,
)
from .shared import shared_folder

# (allow or block, host, path)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge_quality(table(spark, data_dir, "documents"))
    return judged.drop("text", "lang", "source", "n_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages that occur elsewhere too, and the hash of the rest."""
    documents = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    whole = documents.select(
        "doc_id",
        repeats.text_id(text).alias("text_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("whole_sha256"),
    )
    rest = repeats.without_repeats(documents).select("text_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha256"))
    return whole.join(rest, "text_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha256", "whole_sha256").alias("kept_sha256"),
    )


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, also with other numbers, names and units."""
    documents, benchmark = (table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.benchmark_passages(documents, benchmark).drop("text_hash")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes of every document's token ids and of the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    there_and_back = encoding.decode_ids(encoding.encode_texts(documents, path), path)
    return there_and_back.select(
        "doc_id",
        "n_tokens",
        encoding.ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and whether that is too many for a context of 2048."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("word_bpe_49k.json"), 2048).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a new web archive in the shared folder, and read back by its address."""
    pages = table(spark, data_dir, "pages")
    folder = f"{shared_folder(spark)}/captures-{uuid.uuid4().hex}"
    warc.write_archive(pages, folder)
    return warc.read_captures(spark, folder, pages, with_payload=False).drop("payload")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules and the reputation of their hosts let pass.

    A host's reputation comes from its pages that carry a labelled document, bad if of low quality or toxic.
    """
    pages, documents, labels = (table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    outcomes = url_reputation.outcomes_by_text(pages, documents, labels.select("doc_id", bad.alias("bad")))
    return url_reputation.judge_urls(pages, outcomes, URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, each distinct text scanned once."""
    ledger = f"{shared_folder(spark)}/secret-ledger-{uuid.uuid4().hex}"
    scanned = secrets.scan_versions(table(spark, data_dir, "documents"), ledger)
    plain = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in plain],
        F.sha2(secrets.span_list(F.col("found"), plain), 256).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every sound embedding, one row each."""
    whitened = whitening.whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    parts = whitened.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "part"))
    return parts.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        "n",
        "deviation",
        F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"),
        "identity_error",
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weights of all documents for the benchmark's distribution, and the ranks of the 5 % drawn."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
