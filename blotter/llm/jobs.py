"""Corpus jobs of (spark, data folder).

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id,
toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding) as Parquet. Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    archives, decontaminate, language, license_wording, licenses, near_duplicates, packing, phrases, repeats, top_k, toxicity,
    url_filter, whitening,
)
from blotter.llm.sampling import crc32_of
from blotter.session import output_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

LICENSE_NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = PACKING_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network trained on the three quarters not held out."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", crc32_of("doc_id") % 4 == 2)
    model = language.train(docs.where(~F.col("held_out")))
    found = language.identify(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that restate a benchmark item, with the passage and its similarity."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontaminate.contaminated_passages(docs, benchmark)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again anywhere."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"), min_bytes=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its worst sentence; a fifth of the labels is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(crc32_of("doc_id") % 5 != 0))
    return toxicity.score(docs, model).select(
        "doc_id",
        (crc32_of("doc_id") % 5 == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "worst_sentence",
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back through the index, and report each record."""
    folder = output_dir(spark, "page-archives")
    index = archives.write_archives(_table(spark, data_dir, "pages"), folder)
    return archives.read_records(index, folder).select(
        F.col("id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.col("warc_digest").alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        "refers_to",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document, 4096 tokens to a sequence."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _stepped_vectors(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Embeddings in steps of 1/64, counted from `offset`; without any that is NULL or holds NULL or no finite number."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + offset)
    return _table(spark, data_dir, "embeddings").where(finite).select("vec_id", steps.alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector, in steps of 1/64.

    Vectors that are NULL or hold a component that is NULL or not finite take no part.
    """
    vectors = _stepped_vectors(spark, data_dir)
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 components of highest variance, fitted to all distinct ones."""
    vectors = _stepped_vectors(spark, data_dir, offset=1_000_000)
    whitened = whitening.whiten(vectors, whitening.fit(vectors, most=16))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that exceed chance by most, among those that occur 100 times."""
    return phrases.collocations(phrases.phrase_counts(_table(spark, data_dir, "documents"), min_count=100, longest=5), most=2000)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` are about licences'
    names alone, and `labels` adds licences whose wording is there. `score` is the
    share of a document's words that belong to either.
    """
    found = licenses.license_passages(_table(spark, data_dir, "documents"), LICENSE_NAMES | license_wording.TEMPLATES)
    named = F.filter("passages", lambda p: p["template"].isin(*LICENSE_NAMES))
    labels = lambda passages: F.array_join(F.array_sort(F.array_distinct(passages["template"])), ",")
    return found.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.col("passages")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )
