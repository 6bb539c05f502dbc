"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import re
import string
import uuid

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import sort_rows, collect_sorted_rows
from vaultmart.llm.queries import TOKEN_RANKS, get_tokenizer_path
from vaultmart.llm.secret_scan import SECRET_PATTERNS, find_secrets
from vaultmart.llm.spans import match_patterns

FRAGMENTS = [
    *"\"' :=.ſ",
    "ToKen",
    "api_key",
    "ecret",
    "abc",
    "AKIA",
    "ABCDEFGH",
    "0123456789ab",
]


def reference_secret_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)"""
    assignment_pattern += r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    return [
        (*match.span(), secret_type)
        for secret_type, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


@pytest.fixture
def scan(spark):
    return lambda rows: collect_sorted_rows(
        find_secrets(documents(spark, rows), get_tokenizer_path(TOKEN_RANKS))
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_secret_patterns_match_reference_regexes(text):
    assert match_patterns(pa.array([text]), SECRET_PATTERNS) == [
        reference_secret_spans(text)
    ]


def test_detects_random_strings_without_keyword(scan):
    generator = TextGenerator(13)
    alphabet = string.ascii_letters + string.digits + "_-"
    keys = [
        "".join(generator.choices(alphabet, k=generator.randint(20, 60)))
        for _ in range(300)
    ]
    results = scan((doc_id, f"é use {key}.") for doc_id, key in enumerate(keys))
    assert (
        sum(
            spans == [(6, 6 + len(keys[doc_id]), "random")] for doc_id, spans in results
        )
        >= 297
    )


@pytest.mark.parametrize("digits", [string.digits, "234567"], ids=["base36", "base32"])
@pytest.mark.parametrize("length", [20, 32])
def test_detects_lowercase_alphanumeric_keys(scan, digits, length):
    generator = TextGenerator(14)
    keys = [
        "".join(generator.choices(string.ascii_lowercase + digits, k=length))
        for _ in range(300)
    ]
    results = scan((doc_id, f"use {key}.") for doc_id, key in enumerate(keys))
    assert sum(spans == [(4, 4 + length, "random")] for _, spans in results) >= 285


def test_distinguishes_keys_from_words_with_digits(scan):
    rows = [(1, "xq7zkwv39tpbr2mhd4fj"), (2, "convert2utf8string base64encodedvalue")]
    assert scan(rows) == [(1, [(0, 20, "random")]), (2, [])]


def test_ignores_digests_identifiers_and_words(scan):
    non_secrets = [
        hashlib.sha1(b"x").hexdigest().upper(),
        f"https://example.org/orders/{uuid.UUID(int=7**45)}",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6+R9GqQ8K/uxy9rx7HNQl",
        "checksum: Zm9vYmFyQmF6UXV4MTIzNDU2Nzg5MA==",
        "getHTTPResponseCode2 MAX_TCP_RETRY_COUNT_V2 usr/lib/x86_64-linux-gnu 2020-01-31_12-00-00",
        "PROTOCOL_TLSv1_1 _SSLv2_IF_EXISTS 1.76949_72214_60691_40550e+0",
        "Donaudampfschifffahrtsgesellschaft 4111111111111111 " + "-" * 40,
    ]
    assert scan(enumerate(non_secrets)) == [
        (doc_id, []) for doc_id in range(len(non_secrets))
    ]


def test_handles_edge_cases_and_secret_at_end_of_long_text(scan):
    long_text = "word" * 100_000 + " token = 'q7Zk2mXv9Lp4Rt8W'"
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (1, [(400_001, len(long_text) - 1, "assign")])
    ]
    assert scan([*EDGE_CASE_ROWS, (1, long_text)]) == sort_rows(expected)
    assert scan([]) == []
