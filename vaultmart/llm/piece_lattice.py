"""SentencePiece encoding and decoding, with the lattice built from DataFrame operations.

Each distinct word in the corpus is encoded once. Its substrings are joined to the piece table,
the matches are grouped into lattice edges, and a higher-order aggregate runs the Viterbi algorithm
over them. Documents then look up their words: the most frequent in a fixed-size broadcast, which
keeps hot keys out of the shuffle, and the rest through a join.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    expr,
    flatten,
    floor,
    get,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from vaultmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    find_list_indices,
    get_utf8_buffers,
)
from vaultmart.llm.jobs import (
    DOCUMENT_KEY,
    document_key,
    map_slices,
    stored,
    make_text_udf,
    sanitize_text,
    work_tables,
)
from vaultmart.llm.piece_table import Piece, PieceTable
from vaultmart.operators.joins import join_on
from vaultmart.session import scratch_folder

# Each lattice is a single row, and the aggregate copies the path at every step. Longer words,
# such as encoded blobs, use the same algorithm in a Python loop.
MAX_LATTICE_CHARS = 256
_WORDS_PER_TASK = 20_000
_MAX_COMMON_BYTES = 32
_SLICE_BYTES = 4 << 20
# Sentinel that terminates each word's ids in a flattened array.
_END = -1


def encode(
    docs: DataFrame, table: PieceTable, common_words: int = 1 << 18
) -> DataFrame:
    """Return `doc_id`, the full text's piece `ids`, and whether they decode to it (`round_trip`).

    The ids match the SentencePiece library, with two exceptions: a model without normalization
    does not treat U+2581 as a space, and consecutive unknown characters are not merged.
    At most `common_words` words of up to 32 bytes are broadcast; this does not affect the result.

    Null text is treated as empty and has no ids. Rows with null or duplicate ids are encoded
    normally. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(table)
    docs = docs.select(*document_key(), sanitize_text())
    with work_tables(spark) as materialize:
        count_words = partial(_count_words, model=model)
        word_counts = map_slices(
            docs.select("text"), count_words, "word string, n long", _SLICE_BYTES
        )
        word_counts = materialize(
            word_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        vocabulary = materialize(encode_words(word_counts, table))
        common = (
            _select_frequent_words(vocabulary, common_words)
            .select("word", "ids")
            .toArrow()
        )
        common = spark.sparkContext.broadcast(
            [column.combine_chunks() for column in common]
        )

        extract_rare = partial(_extract_rare_words, model=model, common=common)
        schema = "doc_id long, text_hash long, place long, word string"
        rare_words = map_slices(docs, extract_rare, schema, _SLICE_BYTES).join(
            vocabulary, "word"
        )
        rare_words = materialize(
            rare_words.select(
                *DOCUMENT_KEY, "place", array_append("ids", _END).alias("ids")
            )
        )
        ordered_ids = flatten(sort_array(collect_set(struct("place", "ids"))).ids)
        rare_words = (
            rare_words.repartition(*DOCUMENT_KEY)
            .groupBy(*DOCUMENT_KEY)
            .agg(ordered_ids.alias("rare"))
        )
        rare_words = stored(rare_words, scratch_folder(spark))
    # Text dominates the size of this shuffle, so compress it first.
    docs = docs.withColumn("text", make_text_udf(spark, _compress, "binary")("text"))
    assemble = partial(_assemble_token_ids, model=model, common=common)
    schema = "doc_id long, ids array<int>, round_trip boolean"
    return map_slices(join_on(docs, rare_words, DOCUMENT_KEY, "left"), assemble, schema)


def make_decoder(
    spark: SparkSession, table: PieceTable
) -> Callable[[Column | str], Column]:
    """Return a column function that decodes arrays of piece ids to text.

    Null and empty arrays decode to an empty string. Control pieces, nulls and out-of-range ids
    are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode = partial(_join_pieces, surfaces=table.surfaces, prefix=table.prefix)
    decode = make_text_udf(spark, decode, "binary")
    return lambda ids: make_valid_utf8(decode(ids).cast("string"))


def encode_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """Add a column of piece `ids`. Rows must be distinct and have a non-empty `word`."""
    spark = words.sparkSession
    is_short = F.length("word") <= MAX_LATTICE_CHARS
    # Repartition by word first so that grouping the edges needs no further shuffle.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, words.count() // _WORDS_PER_TASK
    )
    edges = _build_lattice_edges(
        words.filter(is_short).repartition(num_partitions, "word"), table
    )
    edge = struct("end", expr("`end` - size AS start"), *Piece._fields)
    lattices = edges.groupBy(*words.columns).agg(
        sort_array(collect_list(edge)).alias("edges")
    )
    encoded_short_words = lattices.select(*words.columns, _viterbi(table).alias("ids"))
    model = spark.sparkContext.broadcast(table)
    encode_long_udf = make_text_udf(
        spark, partial(_encode_long_words, model=model), "array<int>"
    )
    return encoded_short_words.union(
        words.filter(~is_short).withColumn("ids", encode_long_udf("word"))
    )


def _build_lattice_edges(words: DataFrame, table: PieceTable) -> DataFrame:
    """Return one row per character or matching piece in each word, with its `end` and `size`."""
    pieces = [
        {"piece": text, **piece._asdict()} for text, piece in table.pieces.items()
    ]
    schema = "piece string, id int, score float, node int, right int, low int, high int"
    pieces = words.sparkSession.createDataFrame(pa.Table.from_pylist(pieces), schema)
    substrings = (
        words.withColumn("end", expr("explode(sequence(1, length(word)))"))
        .withColumn(
            "size", expr(f"explode(sequence(1, least(`end`, {table.longest})))")
        )
        .withColumn("piece", expr("substring(word, `end` - size + 1, size)"))
    )
    edges = substrings.join(broadcast(pieces), "piece", "left")
    defaults = {
        name: value for name, value in table.unknown._asdict().items() if name != "id"
    }
    return edges.filter("score IS NOT NULL OR size = 1").fillna(defaults)


def _viterbi(table: PieceTable) -> Column:
    """Find the best final edge for each prefix, then backtrack to collect the piece ids.

    `edges` must be sorted by end position, then longest first.
    """

    def bpe_step(best: Column, edge: Column) -> Column:
        is_valid = (edge.right == 0) | best[edge["end"] - edge.right].node.between(
            edge.low, edge.high
        )
        is_unresolved = F.size(best) == edge["end"]
        return when(is_unresolved & is_valid, concat(best, array(edge))).otherwise(best)

    def unigram_step(best: Column, edge: Column) -> Column:
        path_score = best[edge.start].score + edge.score
        updated = array_append(
            F.slice(best, 1, edge["end"]), edge.withField("score", path_score)
        )
        return when(path_score <= get(best, edge["end"]).score, best).otherwise(updated)

    def backtrack(best: Column) -> Column:
        def backtrack_step(acc: Column, pos: Column) -> Column:
            is_known = best[pos].id.isNotNull()
            ids = when(is_known, array(best[pos].id)).otherwise(
                _unknown_ids(table, pos)
            )
            next_state = best[pos].start.alias("at"), concat(ids, acc.ids).alias("ids")
            return when(pos == acc.at, struct(*next_state)).otherwise(acc)

        length = F.size(best) - 1
        initial_state = struct(
            length.alias("at"), array().cast("array<int>").alias("ids")
        )
        return aggregate(sequence(length, lit(1)), initial_state, backtrack_step).ids

    empty_prefix = col("edges")[0].withField("score", lit(0).cast("float"))
    forward_step = bpe_step if table.merges else unigram_step
    return aggregate("edges", array(empty_prefix), forward_step, backtrack)


def _unknown_ids(table: PieceTable, pos: Column) -> Column:
    """Return the fallback ids for the out-of-vocabulary character at `pos` in `word`."""
    if table.first_byte_id is None:
        return array(lit(table.unknown_id))
    hex_pairs = regexp_extract_all(F.hex(substring("word", pos, lit(1))), lit(".."), 0)
    return transform(
        hex_pairs, lambda pair: conv(pair, 16, 10).cast("int") + table.first_byte_id
    )


def _encode_long_words(words: pa.Array, model: Broadcast) -> pa.Array:
    ids = [_find_best_path(word, model.value) for word in words.to_pylist()]
    return pa.array(ids, pa.list_(pa.int32()))


def _find_best_path(word: str, table: PieceTable) -> list[int]:
    max_piece_length = table.longest
    sizes = [0]
    pieces = [table.unknown]
    best_scores = [0.0]
    for end in range(1, len(word) + 1):
        sizes.append(1)
        pieces.append(table.pieces.get(word[end - 1], table.unknown))
        best_scores.append(best_scores[-1] + pieces[-1].score)
        for size in range(2, min(end, max_piece_length) + 1):
            if piece := table.pieces.get(word[end - size : end]):
                path_score = best_scores[end - size] + piece.score
                if table.merges:
                    is_better = (
                        piece.low <= pieces[end - piece.right].node <= piece.high
                    )
                else:
                    is_better = path_score >= best_scores[end]
                if is_better:
                    sizes[end], pieces[end], best_scores[end] = size, piece, path_score
    reversed_ids, pos = [], len(word)
    while pos:
        if pieces[pos].id is not None:
            reversed_ids.append(pieces[pos].id)
        elif table.first_byte_id is None:
            reversed_ids.append(table.unknown_id)
        else:
            reversed_ids += [
                table.first_byte_id + byte for byte in reversed(word[pos - 1].encode())
            ]
        pos -= sizes[pos]
    return reversed_ids[::-1]


def _count_words(batch: pa.RecordBatch, model: Broadcast) -> pa.RecordBatch:
    words, _ = model.value.words(batch["text"])
    return pa.record_batch(pc.value_counts(words).flatten(), ["word", "n"])


def _select_frequent_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent short words, using a histogram to avoid a sort."""
    short_words = vocabulary.filter(octet_length("word") <= _MAX_COMMON_BYTES)
    frequency_bin = floor(4 * log2("n"))
    cumulative_count, min_bin = 0, np.inf
    for bin_id, word_count in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_count += word_count
        if cumulative_count <= limit:
            min_bin = bin_id
    return short_words.filter(frequency_bin >= min_bin)


def _extract_rare_words(
    batch: pa.RecordBatch, model: Broadcast, common: Broadcast
) -> pa.RecordBatch:
    words, doc_offsets = model.value.words(batch["text"])
    rare_idx = np.flatnonzero(
        ~pc.is_in(words, common.value[0]).to_numpy(zero_copy_only=False)
    )
    row_idx = find_list_indices(doc_offsets, rare_idx)
    keys = {name: batch[name].take(row_idx) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {**keys, "place": rare_idx - doc_offsets[row_idx], "word": words.take(rare_idx)}
    )


def _compress(texts: pa.Array) -> pa.Array:
    text_bytes = texts.cast(pa.binary()).to_pylist()
    return pa.array(map(ZstdCompressor(level=1).compress, text_bytes), pa.binary())


def _assemble_token_ids(
    batch: pa.RecordBatch, model: Broadcast, common: Broadcast
) -> pa.RecordBatch:
    """Concatenate the token ids of each text's words. `rare` holds the ids not in the broadcast."""
    texts = pa.array(
        map(ZstdDecompressor().decompress, batch["text"].to_pylist()), pa.binary()
    )
    words, doc_offsets = model.value.words(texts.view(pa.string()))
    flat_rare_ids = batch["rare"].flatten().to_numpy()
    ends = np.flatnonzero(flat_rare_ids == _END)
    rare_ids = to_list_array(
        np.append(0, ends - np.arange(len(ends))), flat_rare_ids[flat_rare_ids != _END]
    )
    common_words, common_ids = common.value
    encodings = pa.concat_arrays([common_ids, rare_ids.cast(common_ids.type)])
    encoding_idx = pc.index_in(words, common_words).fill_null(-1).to_numpy().copy()
    encoding_idx[encoding_idx < 0] = np.arange(len(common_ids), len(encodings))
    ids = encodings.take(encoding_idx)
    ids = to_list_array(ids.offsets.to_numpy()[doc_offsets], ids.values)
    round_trip = pc.equal(
        _join_pieces(ids, model.value.surfaces, model.value.prefix), texts
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
    )


def _join_pieces(ids: pa.Array, surfaces: pa.Array, prefix: str) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    pieces = surfaces.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(surfaces)))
    )
    data, offsets = get_utf8_buffers(pieces.fill_null(b""))
    texts = to_binary_array(
        offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())], data
    )
    without_prefix = pc.binary_slice(texts, len(prefix), len(data))
    return pc.if_else(pc.starts_with(texts, prefix), without_prefix, texts)
