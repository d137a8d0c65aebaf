"""End-to-end tests for the queries and the corpus pipeline on Parquet data directories."""

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotatlas import workspace
from lotatlas.llm import queries, statements
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_zipf_words,
    collect_by_doc_id,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

JVM_ONLY_QUERIES = (
    queries.pseudonymised_documents,
    queries.source_mix,
    queries.document_licenses,
    queries.deduplicated_lines,
)


def write_data_dir(output_dir, sample_dir, **rows_by_table):
    for name in ("documents", "pages", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = pa.table(connection.sql(statement)).to_pylist()
    assert_same_rows(collect_rows(query(spark, sample_dir)), expected)


def test_empty_tables_return_empty_results(spark, sample_dir, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        sample_dir,
        benchmark=[{"item_id": 1, "text": generate_text("item", 20)}],
    )
    other_queries = (
        queries.archived_pages,
        queries.repeated_passages,
        corpus_pipeline.run,
    )
    other_queries += (
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.document_languages,
    )
    with ThreadPoolExecutor() as pool:
        assert not any(
            pool.map(
                lambda query: query(spark, data_dir).collect(),
                (*JVM_ONLY_QUERIES, *other_queries),
            )
        )


def test_jvm_only_queries_use_no_python_operators(spark, sample_dir, monkeypatch):
    plans, original_save = [], workspace.save

    def record_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(
        workspace, "save", lambda df, path: original_save(record_plan(df), path)
    )
    with ThreadPoolExecutor() as pool:
        row_counts = set(
            pool.map(
                lambda query: len(record_plan(query(spark, sample_dir)).toArrow()),
                JVM_ONLY_QUERIES,
            )
        )
    assert row_counts == {queries.read_table(spark, sample_dir).count()}
    assert not re.search(
        "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean = {
        doc_id: " ".join(generate_zipf_words(doc_id, 100)) for doc_id in range(120)
    }
    # The insult is a made-up word.
    toxic = {
        doc_id: " ".join([*generate_zipf_words(doc_id, 97), *["wyxhead"] * 3])
        for doc_id in range(200, 260)
    }
    rejected = {
        300: clean[0].replace(" ", "\n"),
        301: f"{clean[1]} and so on",
        302: f"{generate_text('host', 200)} {benchmark_text}",
    }
    texts = clean | toxic | rejected
    data_dir = write_data_dir(
        tmp_path,
        sample_dir,
        documents=[
            {"doc_id": doc_id, "text": text, "source": "ab"[doc_id % 2]}
            for doc_id, text in texts.items()
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
            for doc_id in clean | toxic
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == [*queries.read_table(spark, data_dir).columns, "copy"]
    # Source a would get 3/4 of 18,000 words but is capped at twice its 6,000, leaving exactly one epoch for b.
    expected = [(doc_id, copy) for doc_id in clean for copy in range(1, 3 - doc_id % 2)]
    assert sorted((row.doc_id, row.copy) for row in mixed_df.collect()) == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", {7}),
        ("exact_dedup", {2, 5}),
        ("near_dedup", {5}),
        ("decontamination", {6}),
        ("mixing", {1, 2, 3}),
    ],
)
def test_stage_handles_nulls_long_texts_duplicates_and_conflicting_columns(
    spark, sample_dir, tmp_path, name, dropped
):
    # The insult is a made-up word.
    benchmark_text = generate_text("item", 30)
    long_text = " ".join(generate_zipf_words("long", 60_000))
    insults = "wyxhead " * 3
    training_texts = {
        doc_id: insults * (doc_id % 3 == 0) + " ".join(generate_zipf_words(doc_id, 60))
        for doc_id in range(180)
    }
    data_dir = write_data_dir(
        tmp_path,
        sample_dir,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in training_texts.items()
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id % 3 == 0)}
            for doc_id in training_texts
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    texts = {
        4: long_text,
        1: None,
        2: "",
        3: " ",
        5: long_text,
        6: benchmark_text,
        7: training_texts[0],
    }
    docs = documents(spark, texts)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    result_df = (
        result_df.where("copy = 1").drop("copy") if name == "mixing" else result_df
    )
    extra_columns = {
        "lang": None,
        "source": None,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra"),
    }
    assert collect_by_doc_id(result_df) == {
        doc_id: {"text": texts[doc_id], **extra_columns}
        for doc_id in texts.keys() - dropped
    }
    assert result_df.columns == docs.columns
