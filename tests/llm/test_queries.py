"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import html
import re

import pytest

from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support import assert_matches_sql, fetch_duckdb_rows, collect_sorted_rows
from vaultmart.llm import expected_sql, queries


@pytest.fixture(scope="module")
def corpus_dir(samples):
    return str(samples / "sf0.001")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, expected_sql.BENCHMARK_OVERLAP),
        (queries.quality_verdicts, expected_sql.QUALITY_VERDICTS),
    ],
    ids=["benchmark overlap", "quality verdicts"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_repeated_passages_reports_counts_and_digest(spark, corpus_dir):
    expected = reference_suffix_dedup(
        fetch_duckdb_rows(corpus_dir, "SELECT doc_id, text FROM documents"), 100
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, corpus_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, removed_spans, retained_bytes in expected
    ]


def test_page_texts_extracts_article_blocks(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = fetch_duckdb_rows(
        sample_dir, "SELECT page_id, url, html FROM pages ORDER BY page_id"
    )
    expected = [
        (page_id, url, extract_article_text(markup), len(extract_article_text(markup)))
        for page_id, url, markup in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(fetch_duckdb_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    held_out_rows = (
        queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in held_out_rows
        if row.doc_id in labels
    ]
    assert sum(is_correct) > 0.93 * len(is_correct)


@pytest.mark.parametrize("query", [queries.personal_data, queries.leaked_secrets])
def test_report_counts_and_digest_match_spans(spark, sample_dir, query):
    report_df = query(spark, sample_dir)
    span_types = [
        name.removeprefix("n_") for name in report_df.columns if name.startswith("n_")
    ]
    rows = report_df.collect()
    assert any(row.spans for row in rows)
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in span_types
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode())
        assert all(
            row[f"n_{span_type}"] == row.spans.count(span_type)
            for span_type in span_types
        )
