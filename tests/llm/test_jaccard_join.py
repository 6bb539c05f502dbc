"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import sort_rows, collect_sorted_rows
from vaultmart.llm import jaccard_join as module
from vaultmart.llm.jaccard_join import (
    choose_banding,
    drop_near_duplicates,
    jaccard_join,
)


def build_corpus() -> list[tuple]:
    text_gen = TextGenerator(1)
    base_text = text_gen.text(120)
    boilerplate = text_gen.text(60)
    long_text = text_gen.text(30_000)
    texts = [text_gen.altered(base_text, text_gen.randint(0, 4)) for _ in range(150)]
    texts += [
        f"{boilerplate} {text_gen.text(text_gen.randint(3, 30))}" for _ in range(60)
    ]
    texts += [
        long_text,
        text_gen.altered(long_text, 200),
        text_gen.altered(long_text, 2000),
        "ONE",
        "two words",
        "Two\nwords",
    ]
    chain = [text_gen.text(100)]
    for _ in range(25):
        chain.append(text_gen.altered(chain[-1], 1))
    # The last two texts have four and five n-grams, so their similarity equals the threshold.
    texts += [*chain, "a b c d e f g h", "a b c d e f g h i"]
    text_gen.shuffle(texts)
    return [(-1, base_text), *enumerate(texts), *EDGE_CASE_ROWS, (None, base_text)]


def reference_jaccard_join(rows: list[tuple]) -> list[tuple]:
    def extract_ngrams(doc_id, text):
        words = (text or "").lower().encode().split() if doc_id is not None else []
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = [extract_ngrams(*row) for row in rows]
    adjacency = [
        [
            j
            for j, b in enumerate(ngram_sets)
            if a and i != j and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for i, a in enumerate(ngram_sets)
    ]
    labels, prev_labels = [doc_id for doc_id, _ in rows], None
    while labels != prev_labels:
        prev_labels = labels
        labels = [
            min([prev_labels[i], *(prev_labels[j] for j in neighbors)])
            for i, neighbors in enumerate(adjacency)
        ]
    return sort_rows(zip((doc_id for doc_id, _ in rows), labels, map(len, adjacency)))


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.9)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    banding = choose_banding(threshold, recall)
    assert banding.bands * banding.rows <= 128
    assert banding._replace(bands=banding.bands - 1).recall(threshold) < recall
    assert banding.recall(threshold) >= recall


@pytest.mark.parametrize(
    "block_bytes", [4 << 20, 40_000], ids=["whole buckets", "split buckets"]
)
def test_clusters_and_link_counts_match_all_pairs_reference(spark, block_bytes):
    rows = build_corpus()
    joined_df = jaccard_join(documents(spark, rows), block_bytes=block_bytes)
    assert collect_sorted_rows(
        joined_df, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_join(rows)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_map_groups = module.map_groups

    def map_groups_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    text = TextGenerator(21).text(100)
    docs = documents(spark, [(n, f"{text} {n // 2}") for n in range(2000)])
    joined_df = jaccard_join(docs, block_bytes=40_000)
    assert collect_sorted_rows(joined_df, "class_id", "n_links") == [(0, 1999)] * 2000
    assert sum(row_counts) < 2200


def test_dedup_keeps_lowest_id_per_cluster_with_split_buckets(spark):
    rows = [row for row in set(build_corpus()) if row[0] is not None]
    deduped_df = drop_near_duplicates(documents(spark, rows), block_bytes=40_000)
    assert collect_sorted_rows(deduped_df, "doc_id") == sorted(
        {(min_id,) for _, min_id, _ in reference_jaccard_join(rows)}
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text_gen = TextGenerator(2)
    text = text_gen.text(200)
    other_text = text_gen.text(200)
    long_text = text_gen.text(30_000)
    rows = [
        (3, text),
        (2, text_gen.altered(text, 1)),
        (4, text),
        (4, other_text),
        (5, long_text),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        {rows[1], *rows[3:]}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
