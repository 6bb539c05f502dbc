"""Tests for text quality metrics (against a Python reference) and host-level filtering."""

import random
from collections import Counter

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    TextGenerator,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, physical_plan, collect_sorted_rows
from vaultmart.llm.quality_rules import evaluate_quality, compute_text_metrics

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def create_docs_with_source(spark, rows):
    return with_conflicting_columns(
        create_df(spark, {**DOCUMENT_SCHEMA, "source": "string"}, rows)
    )


def reference_metrics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng, alphabet = random.Random(17), [*"ab😀#<\u00a0\x1c\x85", *"    \n\n\t\r\x0b"]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randint(0, 400))))
        for doc_id in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1, TextGenerator(18).text(30_000)),
        (2, "a " * 30_000),
        (3, "a b"),
        (4, "a a a a"),
    ]
    result_df = evaluate_quality(create_docs_with_source(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )


def test_host_is_rejected_only_with_sufficient_evidence(spark):
    valid_text = TextGenerator(19).text(80)
    counts_by_host = {f"site{i}.example": (40, i % 8) for i in range(40)}
    counts_by_host |= {"https://WWW.spam.example/a": (5, 100), "spam.example": (5, 100)}
    counts_by_host |= {"tiny.example": (1, 2), None: (1, 300)}
    rows = [
        (0, valid_text, host)
        for host, (n_passing, _) in counts_by_host.items()
        for _ in range(n_passing)
    ]
    rows += [
        (1, "short", host)
        for host, (_, n_failing) in counts_by_host.items()
        for _ in range(n_failing)
    ]
    rows += [(2, valid_text.replace(" ", " | "), "site1.example")]
    results = set(
        collect_sorted_rows(
            evaluate_quality(create_docs_with_source(spark, rows)),
            "doc_id",
            "host",
            "kept",
        )
    )
    assert {
        host for doc_id, host, is_kept in results if doc_id == 0 and not is_kept
    } == {"spam.example"}
    assert not any(is_kept for doc_id, _, is_kept in results if doc_id > 0)


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        compute_text_metrics(
            spark.range(9).selectExpr("id doc_id", "'h' host", "'t' text")
        )
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_docs_with_source(spark, [])).collect() == []
