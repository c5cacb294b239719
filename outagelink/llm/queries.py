"""The operators of this package applied to the tables of one folder.

Each function takes the session and the folder and covers the whole table.
Tokenizer files are found through TOKENIZER_DIR."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from . import decontaminate, embedding_dedup, html_text, lexical_search, merge_automaton, near_dedup, packing, pii, quality, token_files
from . import toxicity, url_filter
from .tokens import read_tokenizer


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 85 % of their three-word shingles in common."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), read_tokenizer("byte_bpe_50k.json"), end_id=0, size=2048)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and reads them back: place, length and checksum of each."""
    target = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), target, read_tokenizer("word_bpe_49k.json"), end_id=2)
    read = token_files.read_token_files(spark, target)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *[c.alias(name) for name, c in pii.count_kinds(F.col("spans"), pii.KINDS[:4]).items()],
        F.sha2(pii.as_text(strict), 256).alias("base_sha256"),
        pii.as_text(F.col("spans")).alias("spans"),
    )


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold four fifths or more of a benchmark item."""
    return decontaminate.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labelled ones is held out for measuring it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document and whether to keep it."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_dedup.near_vectors(table(spark, folder, "embeddings"), threshold=0.9)


URL_RULES = {
    "com/": url_filter.ALLOW,
    "example.com/en/": url_filter.BLOCK,
    "www.example.com/en/": url_filter.ALLOW,
    "net/es/": url_filter.BLOCK,
    "net/fr/": url_filter.BLOCK,
}


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each page is wanted."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    pages = table(spark, folder, "pages")
    out = html_text.extract_main_text(pages, html_text.train_labeller(pages))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def encoded_and_decoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    definition = read_tokenizer("byte_bpe_50k.json")
    encoded = merge_automaton.encode_documents(table(spark, folder, "documents"), definition)
    return merge_automaton.decode_documents(encoded, definition).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by their common terms."""
    return lexical_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), best=50)
