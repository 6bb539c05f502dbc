"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

Exact duplicates are removed first. Texts that share a band of their MinHash signature become
candidates and are verified against their full n-gram sets. Candidate pairs are never materialized:
texts are packed into blocks of bounded size, and each task verifies one tile, i.e. a block against
itself or against another block that shares a bucket. A task returns only link counts and a spanning
forest, so a skewed bucket is split into many evenly sized tasks without losing any links.

Large groups of near-duplicates are compared with their leader first. Jaccard distance is a metric,
so texts within half the maximum distance of the leader (the core) are all linked to each other and
need no pairwise verification.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from vaultmart.llm.arrays import (
    GOLDEN_RATIO_64,
    NOT_WHITE_SPACE,
    Words,
    to_list_array,
    mix64,
    counts_to_offsets,
    find_run_starts,
)
from vaultmart.llm.jobs import (
    DOCUMENT_KEY,
    document_key,
    to_keyed_rows,
    checkpoint_result,
    map_groups,
    make_text_udf,
    sanitize_text,
    work_tables,
)
from vaultmart.operators.graph import find_connected_components
from vaultmart.operators.joins import join_on

# Minimum size counted per text, so the byte budget also bounds the number of texts in a block.
_MIN_BYTES = 2048
# Maximum number of incidence matrix cells per multiplication.
_MATRIX_CELLS = 1 << 22
_LINK_SCHEMA = "doc_id long, text_hash long, links long, root long"


class Banding(NamedTuple):
    """LSH parameters that split a MinHash signature into `bands` of `rows` hashes each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int = 128) -> Banding:
    """Return the banding with the longest bands (fewest false positives) that meets `recall`."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `class_id` and `n_links` for every row of `docs`.

    Two rows are linked if their sets of word n-grams (lowercased, split on whitespace) have a
    Jaccard similarity of at least `threshold`. A pair exactly at the threshold is found with
    probability `recall`, and more similar pairs with higher probability. `n_links` is the number
    of other rows linked to a row, and `class_id` is the minimum id in its connected component.

    A text with fewer than `n` words is a single n-gram; long texts are not truncated. A row with
    a null id, null text or no words has no links and uses its own id as `class_id`. Duplicate rows
    count as copies of each other. Clusters are keyed by id, so different texts that share an id
    can merge their clusters. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _cluster_documents(
        docs, n, threshold, recall, block_bytes, core=(1 + threshold) / 2
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Otherwise, rows with a null id or no words
    are kept, since they have no links. Empty input returns an empty DataFrame.
    """
    # Link counts are not needed here, so any link to the leader determines a text's cluster.
    clusters = _cluster_documents(
        docs, n, threshold, recall, block_bytes, core=threshold
    )
    # A struct key is never null, so the deduplication and the join can share one shuffle.
    key = struct(*DOCUMENT_KEY).alias("key")
    canonical_keys = clusters.filter("doc_id <=> class_id").select(key).distinct()
    deduped_docs = to_keyed_rows(docs).select(key, "row").dropDuplicates(["key"])
    return deduped_docs.join(canonical_keys, "key", "left_semi").select("row.*")


def _cluster_documents(
    docs: DataFrame,
    n: int,
    threshold: float,
    recall: float,
    block_bytes: int,
    core: float,
) -> DataFrame:
    """Run the similarity join and assign each document to a cluster.

    In a large group, texts with similarity of at least `core` to the leader all count as linked.
    """
    spark = docs.sparkSession
    compute_buckets = partial(
        _compute_lsh_buckets, n=n, banding=choose_banding(threshold, recall)
    )
    docs = docs.select(*document_key(), sanitize_text())
    with work_tables(spark) as materialize:

        def find_links(tiles: DataFrame, min_similarity: float) -> DataFrame:
            verify = partial(_verify_tiles, n=n, threshold=min_similarity)
            tiles = join_on(tiles, candidate_texts, DOCUMENT_KEY)
            return materialize(map_groups(tiles, "tile", verify, _LINK_SCHEMA))

        sketches = materialize(
            docs.select(
                *DOCUMENT_KEY,
                unhex(sha2("text", 256)).alias("digest"),
                octet_length("text").alias("bytes"),
                make_text_udf(spark, compute_buckets, "array<long>")("text").alias(
                    "buckets"
                ),
            )
        )
        texts = materialize(_deduplicate_sketches(sketches))
        bucket_members = materialize(_find_shared_buckets(texts))
        leaders = bucket_members.groupBy("doc_id").agg(F.min("leader").alias("leader"))
        candidates = materialize(
            texts.drop("buckets", "digest").join(leaders, "doc_id")
        )
        # Candidates grow with the corpus. A shuffle hash join scales and avoids sorting the texts.
        candidate_keys = candidates.select(*DOCUMENT_KEY, "copies").hint("shuffle_hash")
        candidate_texts = materialize(
            join_on(docs, candidate_keys, DOCUMENT_KEY).dropDuplicates(
                list(DOCUMENT_KEY)
            )
        )

        cores = find_links(_build_leader_tiles(candidates, block_bytes), core).filter(
            "doc_id != root"
        )
        cores = cores.select(*DOCUMENT_KEY, col("root").alias("core"))
        blocks = materialize(
            _assign_blocks(
                candidates.join(cores, list(DOCUMENT_KEY), "left"), block_bytes
            )
        )
        links = find_links(_assign_tiles(blocks, bucket_members), threshold).union(
            _count_core_links(blocks)
        )

        clusters = _aggregate_tile_results(texts, links)
        clustered_docs = join_on(
            sketches, clusters, ["digest"], "left", col("doc_id").isNotNull()
        )
        class_id = coalesce("class_id", "doc_id").alias("class_id")
        n_links = coalesce("n_links", lit(0)).alias("n_links")
        return checkpoint_result(
            clustered_docs.select(*DOCUMENT_KEY, class_id, n_links)
        )


def _ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.of(pc.utf8_lower(texts), NOT_WHITE_SPACE).ngrams(n)


def _compute_lsh_buckets(texts: pa.Array, n: int, banding: Banding) -> pa.ListArray:
    """Hash each band of each text's MinHash signature. Texts without words get no buckets."""
    ngrams, offsets = _ngrams(texts, n)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    ngrams = ngrams.astype(np.uint32)
    seeds = np.arange(1, math.prod(banding) + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    permutations = (mix64(seeds).astype(np.uint32) | 1).reshape(banding)
    buckets = np.empty((len(starts), banding.bands), np.uint64)
    permuted = np.empty_like(ngrams)
    for band, multipliers in enumerate(permutations):
        bucket = np.full(len(starts), seeds[band])
        for multiplier in multipliers:
            np.multiply(ngrams, multiplier, out=permuted)
            bucket = mix64(bucket + np.minimum.reduceat(permuted, starts))
        buckets[:, band] = bucket
    return to_list_array(
        counts_to_offsets(has_words * banding.bands), buckets.view(np.int64).ravel()
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct valid text, with its minimum id and number of `copies`."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (F.size("buckets") > 0)
    )
    first_copy = F.min(struct(*DOCUMENT_KEY, "bytes", "buckets")).alias("first")
    texts = valid_sketches.groupBy("digest").agg(first_copy, count("*").alias("copies"))
    return texts.select("digest", "copies", "first.*")


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of each multi-document `bucket`, with the minimum id as `leader`."""
    postings = texts.select("doc_id", explode("buckets").alias("bucket"))
    leader = F.min("doc_id").alias("leader")
    size = count("*").alias("size")
    shared_buckets = postings.groupBy("bucket").agg(leader, size).filter("size > 1")
    return join_on(postings, shared_buckets.drop("size"), ["bucket"])


def _assign_blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each (`leader`, `core`) group into `parts` blocks and add the `block` id.

    Any partitioning would be correct; this one lets most texts appear in a single tile.
    """
    group_cols = ["leader", "core"]
    group_bytes = F.sum(greatest("bytes", lit(_MIN_BYTES)))
    block_counts = candidates.groupBy(*group_cols).agg(
        ceil(group_bytes / block_bytes).alias("parts")
    )
    salt = pmod(xxhash64(*DOCUMENT_KEY), col("parts"))
    block = xxhash64("leader", col("core").isNull(), salt)
    return join_on(candidates, block_counts, group_cols).withColumn("block", block)


def _build_leader_tiles(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """For groups that span several blocks, build tiles comparing the leader with each block."""
    members = _assign_blocks(candidates.withColumn("core", col("leader")), block_bytes)
    members = members.filter("parts > 1 AND doc_id != leader").withColumnRenamed(
        "block", "tile"
    )
    leaders = (
        members.selectExpr("tile", "leader AS doc_id")
        .distinct()
        .join(candidates, "doc_id")
    )
    leaders = leaders.groupBy("tile", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    left = leaders.selectExpr(
        "tile", *DOCUMENT_KEY, "true AS on_left", "false AS on_right"
    )
    return left.union(members.selectExpr("tile", *DOCUMENT_KEY, "false", "true"))


def _assign_tiles(blocks: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Assign each text to every `tile` where it shares a bucket with a text outside its core."""
    postings = bucket_members.drop("leader").join(
        blocks.select(*DOCUMENT_KEY, "core", "block"), "doc_id"
    )
    bucket_blocks = postings.selectExpr(
        "bucket", "core AS other_core", "block AS other"
    ).distinct()
    is_outside_core = expr("core IS NULL OR core IS DISTINCT FROM other_core")
    assignments = join_on(
        postings,
        bucket_blocks.drop("other").distinct(),
        ["bucket"],
        "inner",
        is_outside_core,
    )
    assignments = join_on(assignments, bucket_blocks, ["bucket", "other_core"])
    tile = xxhash64(least("block", "other"), greatest("block", "other")).alias("tile")
    side_flags = expr("block <= other AS on_left"), expr("block >= other AS on_right")
    return assignments.select(tile, *DOCUMENT_KEY, *side_flags).distinct()


def _count_core_links(blocks: DataFrame) -> DataFrame:
    cores = blocks.filter("core IS NOT NULL")
    sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    return join_on(cores, sizes, ["core"]).selectExpr(
        *DOCUMENT_KEY, "size - copies", "core"
    )


def _verify_tiles(rows: pa.Table, n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield the per-tile link count and component `root` of each text that has links."""
    rows = rows.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    tiles, doc_ids, text_hashes = (
        rows[name].to_numpy() for name in ("tile", *DOCUMENT_KEY)
    )
    on_left = rows["on_left"].to_numpy()
    on_right = rows["on_right"].to_numpy()
    copies = rows["copies"].to_numpy()
    ngrams, offsets = _ngrams(rows["text"], n)
    ngram_sets = [np.sort(ngrams[start:end]) for start, end in pairwise(offsets)]
    ngram_sets = [values[find_run_starts(values)] for values in ngram_sets]
    links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start, end in pairwise([*find_run_starts(tiles), len(rows)]):
        tile = slice(start, end)
        left, right = _find_similar_pairs(
            ngram_sets[tile], on_left[tile], on_right[tile], threshold
        )
        np.add.at(links[tile], left, copies[tile][right])
        np.add.at(links[tile], right, copies[tile][left])
        roots[tile] = start + _find_component_roots(end - start, left, right)
    columns = {
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "links": links,
        "root": doc_ids[roots],
    }
    yield pa.record_batch({name: values[links > 0] for name, values in columns.items()})


def _find_similar_pairs(
    ngram_sets: list[np.ndarray],
    on_left: np.ndarray,
    on_right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each similar (left, right) pair once, using a matrix product to intersect sets."""
    sizes = np.array([len(values) for values in ngram_sets], np.int32)
    values = np.concatenate(ngram_sets)
    order = np.argsort(values, kind="stable")
    doc_freqs = np.diff(find_run_starts(values[order]), append=len(values))
    row_idx = np.repeat(np.arange(len(ngram_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    col_idx = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    overlap = np.zeros((on_left.sum(), on_right.sum()), np.int32)
    chunk_width = max(1, _MATRIX_CELLS // len(ngram_sets))
    for start in range(0, len(doc_freqs), chunk_width):
        end = min(start + chunk_width, len(doc_freqs))
        cells = slice(offsets[start], offsets[end])
        incidence = np.zeros((len(ngram_sets), end - start), np.float32)
        incidence[row_idx[cells], col_idx[cells] - start] = 1
        overlap += (incidence[on_left] @ incidence[on_right].T).astype(np.int32)
    is_similar = (
        overlap / (sizes[on_left, None] + sizes[on_right] - overlap) >= threshold
    )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if (on_left & on_right).any() else is_similar
    )
    return np.flatnonzero(on_left)[left], np.flatnonzero(on_right)[right]


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of `size` nodes with its component's minimum node, given `left`-`right` edges."""
    roots = np.arange(size, dtype=np.int32)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        roots = roots[roots]
    return roots


def _aggregate_tile_results(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate per-tile results into `class_id` and `n_links` for each text `digest`."""
    link_counts = links.groupBy(*DOCUMENT_KEY).agg(F.sum("links").alias("links"))
    components = find_connected_components(
        links.selectExpr("doc_id AS node", "root AS item")
    )
    texts = texts.join(link_counts, list(DOCUMENT_KEY), "left")
    return texts.join(components, col("doc_id") == col("node"), "left").select(
        "digest",
        coalesce("group", "doc_id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
