"""Tests for maximal segments (against brute force) and toxicity scoring on held-out texts."""

from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import create_df, sort_rows, collect_sorted_rows
from vaultmart.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
# Made-up insults.
INSULTS = ["zorkface", "grumwit", "blätherer"]


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides."""
    ranges = combinations(range(start, end + 1), 2)
    best_score, _, best_start, best_end = max(
        ((sum(scores[lo:hi]), lo - hi, lo, hi) for lo, hi in ranges), default=[0] * 4
    )
    if best_score <= 0:
        return []
    left = reference_maximal_segments(scores, start, best_start)
    right = reference_maximal_segments(scores, best_end, end)
    return [*left, (best_start, best_end, best_score), *right]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 5).filter(bool), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last] + 1, score)
        for first, last, score in segments
    ] == reference_maximal_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def rows():
    generator, rows = TextGenerator(4), []
    for doc_id in range(800):
        words = generator.words(generator.randint(20, 300))
        for _ in range(generator.randint(1, 5) if doc_id % 8 == 0 else 0):
            words.insert(generator.randrange(len(words)), generator.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(spark, rows):
    duplicate_rows = [
        (1000 + i, "kittens and rainbows you zorkface") for i in range(300)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 1000))
        for doc_id, _ in rows[:600] + duplicate_rows
    ]
    labels += [(None, 1), (700, None), (0, 0), (900, 0), (903, 0)]
    return fit_toxicity(
        documents(spark, rows + duplicate_rows + EDGE_CASE_ROWS),
        create_df(spark, LABEL_SCHEMA, labels),
    )


def test_classifies_held_out_documents(spark, rows, model):
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, rows[600:]), model), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == list(
        range(600, 800, 8)
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    filler = TextGenerator(5).text(30_000)
    text = f"{filler} Grumwit, BLÄTHERER, zorkface! {filler} zorkface and grumwit and blätherer"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    toxic_passages = [text[passage.start : passage.end] for passage in row.passages]
    assert toxic_passages == [
        "Grumwit, BLÄTHERER, zorkface",
        "zorkface and grumwit and blätherer",
    ]
    assert row.score > 0.9


def test_keeps_edge_cases_and_benign_words_from_duplicated_toxic_text(spark, model):
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, "kittens and rainbows"),
        (2, TextGenerator(6).text(30_000)),
    ]
    docs_df = documents(spark, [*clean_rows, (1, "grumwit"), (None, "you zorkface")])
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(clean_rows)


def test_empty_training_set_yields_low_scores(spark):
    model = fit_toxicity(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))
    assert score_toxicity(documents(spark, []), model).count() == 0
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model), "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.1 for (score,) in scores
    )
