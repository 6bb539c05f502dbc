"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a `length`-byte substring of one document. Its anchor (minimizer) is the minimum hash
of its k-grams, so identical windows have the same anchor and adjacent windows usually share one.
Consecutive windows with the same anchor form a piece. Sharding pieces by anchor co-locates all
occurrences of a window in one small suffix array, which identifies the first occurrence.
Hashes are only used for partitioning; windows are compared byte for byte.

Only first occurrences are emitted, as ranges of window start offsets; every other window is a
duplicate. This allows copies of a passage to be deduplicated before any shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from vaultmart.llm.arrays import (
    GOLDEN_RATIO_64,
    find_list_indices,
    find_run_starts,
    get_utf8_buffers,
)
from vaultmart.llm.jobs import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_result,
    map_groups,
    map_slices,
    once,
    sanitize_text,
    work_tables,
)
from vaultmart.llm.suffix_array import build_lcp_array, build_suffix_array
from vaultmart.operators.joins import join_on, union_all

_SHARD_BYTES = 1 << 18
# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 15
_RANGES_SCHEMA = "doc_id long, text_hash long, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, max_pieces: int = 2048
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Substrings never span documents
    and are always matched against the original input. Returns one row per input row, with `doc_id`,
    `n_bytes`, `removed` (maximal ranges, as `start` and exclusive `end` in UTF-8 bytes), `kept`
    (the remaining bytes) and `text` (`kept` decoded, with U+FFFD for partially removed characters).
    Anchors with more than `max_pieces` distinct pieces are split, without affecting the result.

    Null text is treated as empty, and long text is not truncated. Null ids sort first.
    Duplicate rows count as one document and get the same result; different texts with the same id
    are ordered by hash. Other columns are ignored, and empty input produces empty output.
    """
    if length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    docs = docs.select(*document_key(), sanitize_text().cast("binary").alias("text"))
    slack = 2 * length // 3
    with work_tables(docs.sparkSession) as materialize:
        unique_by_doc = materialize(
            _merge_ranges_by_document(_find_unique_anchor_ranges(docs, length, slack))
        )
        candidates = _with_gaps(docs, unique_by_doc, length).select(
            *DOCUMENT_KEY, _explode_passages(length)
        )
        pieces = _split_into_balanced_pieces(
            candidates, length, slack, max_pieces, materialize
        )
        search_shard = partial(_find_first_occurrences, length=length)
        first_ranges = map_groups(
            pieces, "anchor", search_shard, _RANGES_SCHEMA, _SHARD_BYTES
        )
        unique_ranges = unique_by_doc.select(
            *DOCUMENT_KEY, inline(arrays_zip("starts", "ends"))
        )
        first_ranges = checkpoint_result(
            _merge_ranges_by_document(first_ranges.union(unique_ranges))
        )
    annotated = _with_gaps(docs, first_ranges, length)
    annotated = annotated.select(
        "doc_id", "text", once(_covered_runs(length)).alias("removed")
    )
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    result = annotated.select(
        "doc_id", n_bytes, "removed", _remaining_bytes().alias("kept")
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_unique_anchor_ranges(docs: DataFrame, length: int, slack: int) -> DataFrame:
    """Return the window ranges whose anchor occurs only once, which can skip suffix sorting."""

    def extract_anchor_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = get_utf8_buffers(batch["text"])
        row_idx, start, end, anchor = _find_anchor_runs(data, offsets, length, slack)
        keys = {name: batch[name].take(row_idx) for name in DOCUMENT_KEY}
        ranges = {"start": start - offsets[row_idx], "end": end - offsets[row_idx]}
        return pa.record_batch({**keys, **ranges, "anchor": anchor.view(np.int64)})

    runs = map_slices(docs, extract_anchor_runs, f"{_RANGES_SCHEMA}, anchor long")
    range_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start", "end")]
    return (
        runs.groupBy("anchor")
        .agg(count("*").alias("runs"), *range_aggs)
        .filter("runs = 1")
    )


def _split_into_balanced_pieces(
    passages: DataFrame, length: int, slack: int, max_pieces: int, materialize: Callable
) -> DataFrame:
    """Split passages into distinct pieces with their first positions, limiting skew on `anchor`.

    Pieces with a skewed anchor, such as boilerplate that appears in many contexts, are split again
    using longer k-grams. At zero slack the anchor hashes the whole window, so its pieces are equal.
    """
    balanced_dfs = []
    while True:
        split_batch = partial(_split_passages, length=length, slack=slack)
        schema = "doc_id long, text_hash long, start long, text binary, anchor long"
        grouped = map_slices(passages, split_batch, schema, _SHARD_BYTES).groupBy(
            "anchor", "text"
        )
        first_position = F.min(struct(*DOCUMENT_KEY, "start")).alias("first")
        pieces = materialize(
            grouped.agg(first_position).select("first.*", "text", "anchor")
        )
        skewed_anchors = (
            pieces.groupBy("anchor").count().filter(col("count") > max_pieces)
        )
        skewed_anchors = materialize(skewed_anchors.select("anchor"))
        if not slack or skewed_anchors.isEmpty():
            return union_all([*balanced_dfs, pieces])
        balanced_dfs.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        passages = pieces.join(skewed_anchors, "anchor", "left_semi")
        slack //= 4


def _split_passages(
    passages: pa.RecordBatch, length: int, slack: int
) -> pa.RecordBatch:
    data, offsets = get_utf8_buffers(passages["text"])
    row_idx, start, end, anchor = _find_anchor_runs(data, offsets, length, slack)
    content = data.tobytes()
    texts = [
        content[low:high]
        for low, high in zip(start.tolist(), (end + length - 1).tolist())
    ]
    return pa.record_batch(
        {
            **{name: passages[name].take(row_idx) for name in DOCUMENT_KEY},
            "start": passages["start"].to_numpy()[row_idx] + start - offsets[row_idx],
            "text": pa.array(texts, pa.binary()),
            "anchor": anchor.view(np.int64),
        }
    )


def _find_first_occurrences(pieces: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows in a shard that have no earlier occurrence."""
    sort_keys = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    pieces = pieces.sort_by(sort_keys, null_placement="at_start").combine_chunks()
    data, offsets = get_utf8_buffers(pieces["text"])
    suffixes = build_suffix_array(data, length)
    piece_ends = np.repeat(offsets[1:], np.diff(offsets))
    windows = suffixes[suffixes + length <= piece_ends[suffixes]]
    group_starts = np.flatnonzero(build_lcp_array(data, windows, length) < length)
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(windows, group_starts)] = True
    start, end = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    row_idx = find_list_indices(offsets, start)
    shift = pieces["start"].to_numpy()[row_idx] - offsets[row_idx]
    keys = {name: pieces[name].chunk(0).take(row_idx) for name in DOCUMENT_KEY}
    yield pa.record_batch({**keys, "start": start + shift, "end": end + shift})


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end and anchor of each run of windows sharing an anchor.

    A run ends when the minimum hash changes or an incoming k-gram ties it, so a run never contains
    duplicate windows and has at most `slack + 1` windows. Runs depend only on their own text,
    which keeps them deterministic across task retries.
    """
    n_windows = len(data) - length + 1
    boundaries = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, n_windows, _HASH_CHUNK_SIZE):
        overlap = min(chunk_start, 1)
        chunk = data[
            chunk_start - overlap : chunk_start + _HASH_CHUNK_SIZE + length - 1
        ].astype(np.uint64)
        hashes = (
            _rolling_reduce(chunk + GOLDEN_RATIO_64, length - slack, _combine_hashes)
            * GOLDEN_RATIO_64
        )
        min_hashes = _rolling_reduce(hashes, slack + 1, np.minimum)
        is_boundary = hashes[slack:] == min_hashes
        is_boundary[find_run_starts(min_hashes)] = True
        chunk_boundaries = np.flatnonzero(is_boundary[overlap:])
        boundaries.append(chunk_start + chunk_boundaries)
        anchors.append(min_hashes[overlap + chunk_boundaries])
    boundaries = np.concatenate(boundaries)
    anchors = np.concatenate(anchors)
    start = np.sort(np.concatenate([boundaries, offsets[offsets < n_windows]]))
    row_idx = find_list_indices(offsets, start)
    end = np.minimum(np.append(start[1:], n_windows), offsets[row_idx + 1] - length + 1)
    row_idx, start, end = (values[start < end] for values in (row_idx, start, end))
    return row_idx, start, end, anchors[find_list_indices(boundaries, start)]


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * GOLDEN_RATIO_64
    hashes += right
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into `starts` and `ends`, merging adjacent ones."""
    bounds = [collect_list(name).alias(name) for name in ("start", "end")]
    ranges_by_doc = (
        ranges.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(*bounds)
    )
    starts = array_except("start", "end")
    ends = array_except("end", "start")
    return ranges_by_doc.select(
        *DOCUMENT_KEY, starts.alias("starts"), ends.alias("ends")
    )


def _with_gaps(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """Add a sorted `gaps` column with each document's window ranges not covered by `ranges`."""
    n_windows = greatest(F.length("text") - length + 1, lit(0)).cast("long")
    empty_array = array().cast("array<long>")
    gap_starts = array_append(coalesce("ends", empty_array), lit(0).cast("long"))
    gap_ends = array_append(coalesce("starts", empty_array), n_windows)
    gaps = arrays_zip(
        sort_array(array_except(gap_starts, gap_ends)).alias("start"),
        sort_array(array_except(gap_ends, gap_starts)).alias("end"),
    )
    joined = join_on(docs, ranges, DOCUMENT_KEY, "left")
    return joined.select(*DOCUMENT_KEY, "text", once(gaps).alias("gaps"))


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("text", (start + 1).cast("int"), (end - start).cast("int"))


def _explode_passages(length: int) -> Column:
    def extract_passage(gap: Column) -> Column:
        text = _slice_bytes(gap.start, gap.end + length - 1)
        return struct(gap.start.alias("start"), text.alias("text"))

    return inline(transform("gaps", extract_passage))


def _covered_runs(length: int) -> Column:
    """Return the maximal byte ranges covered by the windows in `gaps`."""

    def is_boundary_after(index: Column) -> Column:
        distance = get("gaps", index + 1).start - get("gaps", index).end
        return coalesce(distance >= length, lit(True))

    def to_byte_range(first_gap: Column, last_gap: Column) -> Column:
        return struct(
            first_gap.start.alias("start"), (last_gap.end + length - 1).alias("end")
        )

    first_gaps = F.filter("gaps", lambda _, index: is_boundary_after(index - 1))
    return zip_with(
        first_gaps,
        F.filter("gaps", lambda _, index: is_boundary_after(index)),
        to_byte_range,
    )


def _remaining_bytes() -> Column:
    starts = array_prepend("removed.end", lit(0).cast("long"))
    ends = array_append("removed.start", F.length("text").cast("long"))
    parts = zip_with(
        starts, ends, lambda start, end: _slice_bytes(start, end).cast("string")
    )
    return concat_ws("", parts).cast("binary")
