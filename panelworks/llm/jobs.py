"""The text operators applied, with production settings, to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import (
    exact_dedup,
    language_id,
    language_model,
    near_dedup,
    packing,
    page_text,
    passage_dedup,
    phrases,
    piece_encoding,
    quality_ledger,
    url_rules,
    web_archive,
)
from panelworks.session import input_path, new_path

# Addresses that the crawl takes or leaves; the longest rule that fits counts.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of each stays."""
    found = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    pieces = packing.pack_examples(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the piece ids of every document, and of the text decoded from them."""
    decoded = piece_encoding.decode_texts(piece_encoding.encode_texts(_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and verdict for every document."""
    ledger = quality_ledger.quality_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "*", (~quality_ledger.passes(1)).alias("base_failed"), quality_ledger.passes(2).alias("kept")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as passages of an earlier one, and a digest of the rest."""
    cleaned = passage_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    rest = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), quality_ledger.BLANKS, " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(rest.cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well the runs of up to three words of every document agree with those of the corpus."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, by a model learned from a sample of the pages."""
    pages = _table(spark, folder, "pages")
    found = page_text.extract_text(pages, page_text.learn_pages(pages))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page stored in a web archive and read back, with the page that each copy refers to."""
    path = new_path(spark, "web_archive", folder)
    web_archive.write_archive(_table(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of up to five words that belong together most, for each language of the documents."""
    return phrases.collocations(_table(spark, folder, "documents"))
