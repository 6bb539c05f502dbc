"""Detect benchmark contamination in training text using a positional inverted index.

As in a search engine, the index is partitioned by document into segments that each cover a few
megabytes of text. This bounds posting list size even for common terms, and the index can be built
without a shuffle. A search fetches only the posting lists of the benchmark's terms. For each n-gram
of a benchmark item, it starts from the term that is rarest in the segment, shifts the other lists
by their offsets in the n-gram, and intersects them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from vaultmart.llm.arrays import (
    Words,
    to_binary_array,
    counts_to_offsets,
    find_list_indices,
    ragged_indices,
    find_run_starts,
    get_utf8_buffers,
)
from vaultmart.llm.jobs import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_result,
    map_batches,
    map_each_group,
    iter_slices,
    sanitize_text,
    without,
    work_tables,
)
from vaultmart.operators.joins import union_all

# Each row is either a posting list (the 32-bit `positions` of a `term` in a segment) or a document.
INDEX_SCHEMA = (
    "segment long, term binary, positions binary, "
    "doc_id long, text_hash long, first_word long, n_words long"
)
_POSITION_KEY = ["segment", "first_word"]
_MATCH_SCHEMA = (
    "segment long, first_word long, doc_id long, item_id string, start long, end long"
)
# Number of candidate n-gram start positions that a task holds in memory at once.
_CANDIDATE_BATCH_SIZE = 1 << 20


def build_index(docs: DataFrame, segment_bytes: int = 4 << 20) -> DataFrame:
    """Index `docs` as `INDEX_SCHEMA` rows. Write the result to a table before searching it.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], segment_bytes):
                yield from _build_segment_index(
                    batch[row_slice], next(segment_ids)
                ).to_batches()

    return map_batches(
        docs.select(*document_key(), sanitize_text()), index_partition, INDEX_SCHEMA
    )


def find_phrases(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Search the materialized `index` for benchmark n-grams of `window` words.

    `benchmark` has `item_id` and `text`. A non-empty item shorter than `window` is a single n-gram.
    A match may contain up to `slop` extra words. Overlapping matches are merged into one row with
    `doc_id`, `item_id` as a string, and the `start` and exclusive `end` word offsets within the
    document identified by `segment` and `first_word`. Items are broadcast in blocks of about
    `block_bytes`.
    """
    spark = index.sparkSession
    items = benchmark.select(col("item_id").cast("string"), sanitize_text()).distinct()
    num_blocks = (
        1 + (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0) // block_bytes
    )
    documents = index.filter("term IS NULL").select(*_POSITION_KEY, "doc_id")
    matches = []
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        phrases = _Phrases.of(block_items.toArrow(), window)
        terms = spark.createDataFrame(pa.table({"term": phrases.terms}), "term binary")
        postings = index.select("segment", "term", "positions").join(
            broadcast(terms), "term"
        )
        search = partial(
            _search_segment, phrases=spark.sparkContext.broadcast(phrases), slop=slop
        )
        matches.append(
            map_each_group(
                union_all([postings, documents]), "segment", search, _MATCH_SCHEMA
            )
        )
    return union_all(matches)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, percent: int = 5, **options
) -> DataFrame:
    """Index `docs`, search them with `find_phrases`, and aggregate the matches per input row.

    The result has `doc_id`, `text_hash`, `n_words`, `n_hit` (words covered by a match), the sorted
    matching `items`, and `contaminated`: whether matches cover at least `percent`% of the words.

    Null text in either input has no words, and long text is not truncated. Each row of `docs` is
    evaluated independently, regardless of its id. Item ids are deduplicated; an item with a null id
    counts toward `n_hit` but is not listed. Other columns are ignored. An empty benchmark produces
    no matches.
    """
    with work_tables(docs.sparkSession) as materialize:
        index = materialize(build_index(docs))
        matches = find_phrases(index, benchmark, **options).groupBy(*_POSITION_KEY)
        hits = matches.agg(
            sort_array(collect_set(struct("start", "end"))).alias("runs"),
            sort_array(collect_set("item_id")).alias("items"),
        )
        hit_count_sql = """aggregate(
            runs,
            struct(0L AS words, 0L AS reach),
            (seen, run) -> struct(
                seen.words + greatest(run.end - greatest(run.start, seen.reach), 0) AS words,
                greatest(run.end, seen.reach) AS reach
            )
        ).words"""
        metrics = index.filter("term IS NULL").join(hits, _POSITION_KEY, "left")
        metrics = metrics.selectExpr(
            *DOCUMENT_KEY,
            "n_words",
            f"zeroifnull({hit_count_sql}) AS n_hit",
            "coalesce(items, array()) AS items",
        )
        contaminated = (col("n_hit") > 0) & (
            100 * col("n_hit") >= percent * col("n_words")
        )
        return checkpoint_result(metrics.withColumn("contaminated", contaminated))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `measure_contamination`, preserving all input columns."""
    return without(
        docs, measure_contamination(docs, benchmark, **options).filter("contaminated")
    )


@dataclass(frozen=True)
class _Phrases:
    """Dictionary-encoded n-grams for a block of benchmark items.

    For each distinct n-gram of an item, `items` holds an index into `item_ids`, and `windows` holds
    a row of indices into `terms`, padded with -1.
    """

    item_ids: pa.Array
    terms: pa.Array
    items: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Words.of(items["text"])
        encoded = words.strings().dictionary_encode()
        item_idx, offset = ragged_indices(
            np.maximum(words.counts - window + 1, np.minimum(words.counts, 1))
        )
        positions = (words.first[item_idx] + offset)[:, None] + np.arange(window)
        term_ids = encoded.indices.to_numpy().take(positions, mode="clip")
        term_ids[positions >= words.first[item_idx + 1, None]] = -1
        rows = np.unique(np.column_stack([item_idx.astype(np.int32), term_ids]), axis=0)
        return cls(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            rows[:, 0],
            rows[:, 1:],
        )


class _Postings:
    """Posting lists for one segment, in the same order as the query terms."""

    def __init__(self, segment: pa.Table, terms: pa.Array) -> None:
        posting_lists = segment["positions"].take(
            pc.index_in(terms, segment["term"].combine_chunks())
        )
        data, offsets = get_utf8_buffers(posting_lists.fill_null(b""))
        self.positions = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
        self.offsets = offsets // 4
        self.lengths = np.diff(self.offsets)
        term_ids = np.repeat(np.arange(len(terms)), self.lengths)
        self._keys = np.append(
            (term_ids << 33) + self.positions, np.iinfo(np.int64).max
        )

    def following(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the returned position is past the end of every document.
        """
        base = term_ids.astype(np.int64) << 33
        return self._keys[np.searchsorted(self._keys, base + positions)] - base


def _build_segment_index(docs: pa.RecordBatch, segment_id: int) -> pa.Table:
    words = Words.of(docs["text"])
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    posting_lists = to_binary_array(
        4 * counts_to_offsets(np.bincount(term_ids)), positions.view(np.uint8)
    )
    postings = pa.table({"term": encoded.dictionary, "positions": posting_lists})
    keys = {name: docs[name] for name in DOCUMENT_KEY}
    # A document with no words gets a null offset, as it would otherwise share the next document's.
    first_words = pa.array(words.first[:-1], mask=words.counts == 0)
    documents = pa.table({**keys, "first_word": first_words, "n_words": words.counts})
    rows = pa.concat_tables([postings, documents], promote_options="default")
    return rows.add_column(0, "segment", pa.array(np.full(len(rows), segment_id)))


def _search_segment(segment: pa.Table, phrases: Broadcast, slop: int) -> pa.Table:
    phrases = phrases.value
    documents = segment.filter(pc.is_valid(segment["first_word"])).sort_by("first_word")
    first_words = documents["first_word"].to_numpy()
    postings = _Postings(segment, phrases.terms)
    term_freqs = np.append(postings.lengths, np.iinfo(np.int64).max)[phrases.windows]
    min_freqs = term_freqs.min(axis=1)
    candidates = np.flatnonzero(min_freqs)
    batch_ids = np.cumsum(min_freqs[candidates] * (slop + 1)) // _CANDIDATE_BATCH_SIZE
    spans = np.zeros((3, 0), np.int64)
    for batch in np.split(candidates, find_run_starts(batch_ids)[1:]):
        ngram_idx, start, end = _intersect_postings(
            postings, phrases.windows[batch], term_freqs[batch], slop
        )
        in_same_doc = find_list_indices(first_words, start) == find_list_indices(
            first_words, end - 1
        )
        matches = np.stack([phrases.items[batch[ngram_idx]], start, end])[
            :, in_same_doc
        ]
        spans = _merge_overlapping_matches(np.concatenate([spans, matches], axis=1))
    item_idx, start, end = spans
    doc_idx = find_list_indices(first_words, start)
    result = documents.select([*_POSITION_KEY, "doc_id"]).take(doc_idx)
    result = result.append_column("item_id", phrases.item_ids.take(item_idx))
    result = result.append_column("start", pa.array(start - first_words[doc_idx]))
    return result.append_column("end", pa.array(end - first_words[doc_idx]))


def _intersect_postings(
    postings: _Postings, ngrams: np.ndarray, term_freqs: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram index, start and earliest possible end of each match."""
    freq_order = np.argsort(term_freqs, axis=1)
    rarest_terms = ngrams[np.arange(len(ngrams)), freq_order[:, 0]]
    ngram_idx, candidate_idx = ragged_indices(
        postings.lengths[rarest_terms] * (slop + 1)
    )
    posting_idx, slop_used = np.divmod(candidate_idx, slop + 1)
    start = postings.positions[postings.offsets[rarest_terms[ngram_idx]] + posting_idx]
    start = np.maximum(start - freq_order[ngram_idx, 0] - slop_used, 0)
    for offsets in freq_order.T[1:]:
        expected = start + offsets[ngram_idx]
        term = ngrams[ngram_idx, offsets[ngram_idx]]
        within_slop = (term < 0) | (
            postings.following(term.clip(0), expected) <= expected + slop
        )
        ngram_idx = ngram_idx[within_slop]
        start = start[within_slop]
    # Remaining candidates have every term near its expected position. Scan in order to verify them.
    first_term_matches = postings.following(ngrams[ngram_idx, 0], start) == start
    end = start
    for term in ngrams[ngram_idx].T:
        end = np.where(
            term < 0, end, postings.following(term.clip(0), end).clip(max=1 << 32) + 1
        )
    is_match = first_term_matches & (
        end - start <= (ngrams >= 0).sum(axis=1)[ngram_idx] + slop
    )
    return ngram_idx[is_match], start[is_match], end[is_match]


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping spans of the same item. Each column of `matches` is (item, start, end)."""
    item_idx, start, end = matches[:, np.lexsort(matches[::-1])]
    running_max_end = np.maximum.accumulate((item_idx << 33) + end)
    boundaries = np.flatnonzero(
        (item_idx << 33) + start >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [item_idx[boundaries], start[boundaries], np.maximum.reduceat(end, boundaries)]
    )
