"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.llm import warc
from lotatlas.llm.capture_index import build_capture_index
from lotatlas.llm.decontamination import find_leaks
from lotatlas.llm.exact_dedup import find_duplicate_groups
from lotatlas.llm.fuzzy_lines import remove_similar_lines
from lotatlas.llm.jaccard_join import similar_groups
from lotatlas.llm.language_id import LanguageModel
from lotatlas.llm.licenses import scan_licenses
from lotatlas.llm.mixing import MixConfig, plan_mix
from lotatlas.llm.pii import pseudonymise
from lotatlas.llm.substring_dedup import remove_repeated_substrings
from lotatlas.llm.toxicity import ToxicityModel
from lotatlas.plans.results import log
from lotatlas.workspace import new_staging_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
# Spark config entry that holds the surrogate key. Spark redacts entries with "secret" in their name.
SURROGATE_KEY_SETTING = "spark.lotatlas.surrogates.secret"
# For trial runs only. This key is public, so anyone can verify a guess at the value behind a surrogate.
_DEMO_KEY = "not a secret"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, stored as either a single Parquet file or a directory of them."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, by default in the shared staging directory, and return their capture index."""
    output_dir = archive_dir or new_staging_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return build_capture_index(
        warc.read_captures(warc.list_archives(spark, output_dir))
    ).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
        "position",
        "url_key",
        "timestamp",
        "capture_number",
        "n_captures",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they quote or paraphrase."""
    return find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def is_held_out() -> Column:
    """Flag the 25% of documents whose labels are held out for evaluation and never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the held-out set."""
    return ToxicityModel.fit(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    scores = toxicity_model(spark, data_dir).score(read_table(spark, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in the documents with surrogates, using the key configured in `SURROGATE_KEY_SETTING`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set. Surrogates under the public trial key protect nobody.",
            SURROGATE_KEY_SETTING,
        )
    return pseudonymise(read_table(spark, data_dir), key or _DEMO_KEY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return each document's removal statistics and remaining text."""
    return remove_repeated_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        "spans",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_duplicate_groups(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the training mix samples from each document."""
    return plan_mix(read_table(spark, data_dir), TRAINING_MIX)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking at 0.75 Jaccard similarity on five-word shingles."""
    return similar_groups(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them. The rest are `held_out` for evaluation."""
    docs = read_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )
