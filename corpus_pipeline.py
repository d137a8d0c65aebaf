"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, and mix the sources.

Each stage takes the output of the previous stage. `sf_dir` is the data directory containing the tables
`documents`, `labels` and `benchmark`.

All stages process texts without truncation and preserve every column, regardless of its name or null values. Rows
without a `doc_id` are dropped, rows sharing a `doc_id` are deduplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotatlas.llm.decontamination import drop_contaminated
from lotatlas.llm.exact_dedup import drop_exact_duplicates
from lotatlas.llm.jaccard_join import drop_near_duplicates
from lotatlas.llm.mixing import mix_sources
from lotatlas.llm.queries import TRAINING_MIX, read_table, toxicity_model
from lotatlas.llm.toxicity import drop_toxic
from lotatlas.workspace import scratch


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    Null and empty texts get the same score as a text with no informative words.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the first. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near duplicates. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Texts with no words are always kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training mix, numbering repeats in `copy` (overwritten if it exists).

    Texts with no words are never sampled, and a null source is treated as a separate source.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is written to shared storage, and only the last is retained."""
    docs = read_table(spark, sf_dir)
    with scratch(spark) as materialize_result:
        for name, stage_fn in STAGES:
            with scratch(spark) as materialize_stage:
                materialize = (
                    materialize_result if name == STAGES[-1][0] else materialize_stage
                )
                docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs
