"""Tests for array-based tokenization, n-gram hashing and the supporting Spark job helpers."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from vaultmart.llm.arrays import NOT_WHITE_SPACE, Words
from vaultmart.llm.jobs import bounded_sample, map_groups, sanitize_text, work_tables
from vaultmart.session import get_checkpoint_folder

TEXTS = st.lists(st.text("aAb é\n.\x00😀", max_size=40), max_size=5)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == sum(expected, [])


@settings(database=None, deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_ngrams_are_equal(texts):
    hashes, offsets = Words.of(pa.array(texts, pa.string()), NOT_WHITE_SPACE).ngrams(3)
    tokenized = [text.encode().lower().split() for text in texts]
    ngrams = [
        tuple(w[i : i + 3]) for w in tokenized if w for i in range(max(1, len(w) - 2))
    ]
    assert offsets[-1] == len(ngrams)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately truncated UTF-8 sequence.
    invalid_df = spark.sql("SELECT string(X'61C3') AS text")
    assert invalid_df.select(sanitize_text()).toArrow()["text"].to_pylist() == [
        "a\ufffd"
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(bounded_sample(spark.range(0, 5000, 1, n), col("id"), 70))
        for n in (1, 5)
    ]
    assert len(samples[0]) == 70 and samples[0] == samples[1]


def test_map_groups_does_not_split_groups_across_calls(spark):
    def count_by_key(table: pa.Table):
        return table.group_by("key").aggregate([([], "count_all")]).to_batches()

    df = spark.range(600).selectExpr("id % 20 AS key", "'ten bytes.' AS text")
    counts_df = map_groups(df, "key", count_by_key, "key long, count_all long", size=70)
    assert collect_sorted_rows(counts_df) == [(key, 30) for key in range(20)]


def test_work_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    initial_entries = set(get_checkpoint_folder(spark).entries())
    with work_tables(spark) as materialize:
        assert materialize(spark.range(3)).count() == 3
        assert set(get_checkpoint_folder(spark).entries()) > initial_entries
    assert set(get_checkpoint_folder(spark).entries()) == initial_entries
