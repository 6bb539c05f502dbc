"""Tests for phrase and proximity search against a brute-force reference implementation."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, physical_plan, collect_sorted_rows
from vaultmart.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_phrases,
    measure_contamination,
)
from vaultmart.session import checkpointed

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        for offset in range(max(len(item) - window + 1, bool(item))):
            phrase = item[offset : offset + window]
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                lookahead = enumerate(words[start : start + len(phrase) + slop], start)
                positions = [
                    next((pos for pos, word in lookahead if word == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("slop", [0, 2])
def test_contamination_matches_brute_force_reference(spark, slop):
    rng = random.Random(15)

    def generate_text(count: int) -> str:
        return "".join(
            rng.choices(["a ", "A, ", "b ", "é-", "É ", "c1\n", "d_"], k=count)
        )

    rows = [(n, generate_text(rng.randint(0, 60))) for n in range(200)]
    rows += [*EDGE_CASE_ROWS, (7, generate_text(20_000)), (8, "a " * 500)]
    items = [(n, generate_text(rng.randint(3, 9))) for n in range(5, 15)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, "one"),
        (5, generate_text(6)),
        (None, "without an"),
    ]
    options = {"window": 5, "slop": slop, "block_bytes": 300}
    benchmark = with_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, items))
    result = measure_contamination(documents(spark, rows), benchmark, **options)
    expected = [
        (doc_id, *reference_contamination(text, items, 5, slop))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "items"
    ) == sort_rows(expected)


def test_multi_segment_index_returns_match_positions(spark):
    rows = [(n, "so to be or not to be, to be or") for n in range(20)]
    index = build_index(documents(spark, rows), segment_bytes=100)
    assert "Exchange" not in physical_plan(index)
    matches = find_phrases(
        checkpointed(index),
        create_df(spark, BENCHMARK_SCHEMA, [(1, "To be or not")]),
        window=3,
    )
    expected = [(n, "1", *span) for n in range(20) for span in [(1, 5), (7, 10)]]
    assert collect_sorted_rows(matches, "doc_id", "item_id", "start", "end") == expected


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    text_gen = TextGenerator(16)
    item = text_gen.text(13)
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, f"{text_gen.text(248)} {item}"),
        (2, text_gen.text(30_000)),
    ]
    docs = documents(
        spark, [*clean_rows, (1, f"{text_gen.text(247)} {item}"), (None, item)]
    )
    clean_df = drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item)]))
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "one")]), (EDGE_CASE_ROWS, []), ([(1, "")], [(1, "")])],
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    assert drop_contaminated(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    ).count() == len(rows)
