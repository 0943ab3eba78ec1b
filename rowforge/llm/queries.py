"""The operators of this package over the tables of one folder, with production
parameters. Each function takes a session and the folder holding the tables as
``<name>.parquet`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.benchmark_overlap import benchmark_overlap
from rowforge.llm.language_id import identify_language, language_profiles
from rowforge.llm.near_duplicates import near_duplicates
from rowforge.llm.nearest_vectors import nearest_vectors
from rowforge.llm.piece_tokens import encode_pieces
from rowforge.llm.repeated_passages import repeated_passages
from rowforge.llm.secret_scan import find_secrets
from rowforge.llm.site_boilerplate import drop_boilerplate
from rowforge.llm.source_mix import mix_sources
from rowforge.llm.toxicity import fit_toxicity, score_toxicity
from rowforge.llm.warc import archive_pages
from rowforge.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=2)


def _fold(id_col: str, folds: int):
    """The part of the data a row belongs to, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def documents_with_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of 50 words and more that stand in several documents."""
    return repeated_passages(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of
    the examples, so the result shows how well the profiles do on new text."""
    docs = _table(spark, folder, "documents")
    profiles = language_profiles(docs.where(_fold("doc_id", 4) != 2))
    held_out = docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "text")
    return identify_language(held_out.select(F.struct("doc_id", "held_out").alias("row"), "text"), profiles, "row").select(
        "row.*", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secrets of every document and list where they stand."""
    found = find_secrets(_table(spark, folder, "documents"))

    def listed(spans):
        text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(text, ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items of which documents hold ten consecutive words."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Choose how often each document is taken so that sources meet their targets."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Take out lines that stand on more than one in a hundred pages of a source."""
    return drop_boilerplate(_table(spark, folder, "documents"), dropped_col="n_dropped")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; labels of a fifth of the documents are held
    out of the examples, so the result shows how well the scores do on new text."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    index = fit_toxicity(docs, labels.where(_fold("doc_id", 5) != 0))
    rows = docs.select(F.struct("doc_id", (_fold("doc_id", 5) == 0).alias("held_out")).alias("row"), "text")
    return score_toxicity(rows, index, "row").select(
        "row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones as revisits, and list the records
    by reading the archives' headers."""
    path = work_dir(spark, "warc")
    archive_pages(_table(spark, folder, "pages"), path)
    columns = "record_id string, record_type string, refers_to string, payload_digest string, payload_length long"
    records = spark.read.format("warc").schema(columns).load(path).where(F.col("record_type").isin("response", "revisit"))

    def page(urn: str):
        return F.regexp_extract(urn, r"(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Count the tokens of every document and fingerprint its ids and what they decode to.
    The vocabulary is by default the merge-type one in the folder ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(_table(spark, folder, "documents"), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "agrees",
    )
