"""End-to-end tests of the queries and the pipeline on full tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from cabcarbon.llm import queries
from cabcarbon.llm.recipe import DOMAIN_WEIGHTS, read_table
from cabcarbon.llm.sentence_pieces import decoded_text, read_model
from cabcarbon.llm.steps import stored
from tests.comparing import assert_same_rows, collect_column, collect_rows, run_sql
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents_frame,
    with_clashing_columns,
)

SQL_BY_QUERY = {
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
}
JVM_ONLY_QUERIES = [
    queries.exact_duplicates,
    queries.personal_data,
    queries.mixed_documents,
]
OTHER_QUERIES = [
    queries.similar_embeddings,
    queries.language_model_scores,
    queries.quality_scores,
    queries.document_tokens,
]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_same_rows(query(spark, small_dir), run_sql(SQL_BY_QUERY[query], small_dir))


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *JVM_ONLY_QUERIES[1:], *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_execution_or_cross_joins(
    spark, small_dir, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
        if keyword in plans
    ]


def test_mixture_token_shares_match_domain_weights(spark, medium_dir):
    tokens = (
        queries.mixed_documents(spark, medium_dir)
        .toPandas()
        .groupby("domain")
        .n_tokens.sum()
    )
    assert (tokens / tokens.sum()).to_dict() == pytest.approx(DOMAIN_WEIGHTS, abs=0.02)


def test_each_stage_transforms_previous_stage_output(spark, small_dir, tmp_path):
    source_df = read_table(spark, small_dir, "documents").drop("n_chars")
    edge_case_df = documents_frame(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    tables = [
        stored(
            with_clashing_columns(
                source_df.union(source_df.where("doc_id < 9")).union(edge_case_df)
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(stored(stage(spark, tables[-1], small_dir)))
    _, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        table.where("doc_id IS NOT NULL") for table in tables
    )

    def get_expected_ids(docs, sql, condition):
        pq.write_table(
            docs.select("doc_id", "text").toArrow(), tmp_path / "documents.parquet"
        )
        ids = run_sql(
            f"SELECT DISTINCT doc_id FROM ({sql}) WHERE {condition} ORDER BY 1",
            tmp_path,
        )
        return ids["doc_id"].to_pylist()

    labels = read_table(spark, small_dir, "labels")
    assert set(collect_column(labels.join(filtered_df, "doc_id"), "quality")) == {1}
    assert (
        labels.where("quality = 1").join(filtered_df, "doc_id", "left_anti").count()
        <= 1
    )
    assert collect_column(exact_deduped_df, "doc_id") == get_expected_ids(
        filtered_df, queries.EXACT_DUPLICATES_SQL, "kept"
    )
    assert collect_column(near_deduped_df, "doc_id") == get_expected_ids(
        exact_deduped_df, queries.NEAR_DUPLICATES_SQL, "doc_id = component_id"
    )
    assert (
        set(collect_column(mixed_df, "doc_id"))
        < set(collect_column(near_deduped_df, "doc_id"))
        < set(collect_column(exact_deduped_df, "doc_id"))
    )
    assert collect_rows(
        encoded_df, "doc_id", decoded_text("token_ids", read_model())
    ) == collect_rows(mixed_df, "doc_id", "text")
    assert set(
        collect_rows(encoded_df, *[f"`{name}`" for name in CLASHING_COLUMNS])
    ) == {("mine",) * len(CLASHING_COLUMNS)}
