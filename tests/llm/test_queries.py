"""Tests that compare reports with their reference SQL and check their query plans."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import plain_sql, queries
from tests.llm.corpus import make_edge_case_rows, table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    texts = [text for _, text in make_edge_case_rows()]
    pq.write_table(table(enumerate(texts)), tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, plain_sql.EXACT_DUPLICATES_SQL),
        (queries.rule_verdicts, plain_sql.QUALITY_RULES_SQL),
    ],
    ids=["exact_copies", "rule_verdicts"],
)
def test_report_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        sql_result = conn.sql(sql)
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(collect_rows(query(spark, corpus_dir)), expected)


@pytest.mark.parametrize("query", [queries.secret_findings, queries.rule_verdicts])
def test_builtin_function_scans_avoid_shuffles_and_python_udfs(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)
