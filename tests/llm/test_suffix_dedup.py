"""Tests for suffix arrays and substring deduplication against naive reference implementations."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import sort_rows
from vaultmart.llm.suffix_array import build_lcp_array, build_suffix_array
from vaultmart.llm.suffix_dedup import remove_duplicate_substrings


def reference_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, original byte count, removed spans and retained bytes."""
    seen_windows, results = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen_windows:
                duplicate_mask[start : start + length] = True
            seen_windows.add(data[start : start + length])
        removed_spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            removed_spans.tolist(),
            retained_bytes,
        )
    return sort_rows(results[row] for row in rows)


def build_corpus() -> list[tuple]:
    generator = TextGenerator(3)
    line = generator.text(13)
    passage = generator.text(60)
    long_text = generator.text(40_000)
    texts = [
        f"{generator.text(generator.randint(0, 9))} {line} {generator.text(9)}"
        for _ in range(150)
    ]
    texts += [
        f"{generator.text(20)}{passage[generator.randint(0, 99) :]}{generator.text(9)}"
        for _ in range(80)
    ]
    texts += [
        long_text,
        generator.altered(long_text, 900),
        "a" * 5000,
        "ab" * 700,
        "a" * 100,
        "a" * 99,
        passage,
    ]
    texts += ["x" + "é" * 60 + "à", "y" + "é" * 60 + "è", passage * 3, "\x00" * 300]
    generator.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, passage[:150]),
        *[(999, generator.text(50))] * 2,
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(("length", "max_pieces"), [(100, 2048), (100, 2), (12, 50)])
def test_removes_all_but_first_occurrence(spark, length, max_pieces):
    rows = build_corpus()
    result = remove_duplicate_substrings(
        documents(spark, rows), length, max_pieces
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == reference_suffix_dedup(rows, length)
    assert all(row.text == bytes(row.kept).decode(errors="replace") for row in result)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
