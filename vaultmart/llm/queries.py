"""Queries that run the corpus operators with production parameters on a Parquet directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html). Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from vaultmart.llm.chat_format import (
    format_reply_trees,
    extract_masked_text,
    parse_turns,
    turns_to_messages,
)
from vaultmart.llm.decontamination import measure_contamination
from vaultmart.llm.html_extraction import extract_main_text
from vaultmart.llm.jaccard_join import jaccard_join
from vaultmart.llm.piece_lattice import encode
from vaultmart.llm.piece_table import PieceTable
from vaultmart.llm.pii import PII_PATTERNS, bootstrap_tagger, find_personal_data
from vaultmart.llm.quality_rules import evaluate_quality
from vaultmart.llm.secret_scan import SECRET_PATTERNS, find_secrets
from vaultmart.llm.spans import Pattern, format_spans, filter_spans_by_kind
from vaultmart.llm.suffix_dedup import remove_duplicate_substrings
from vaultmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of document IDs held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labelled rows of `docs`, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters_df = jaccard_join(read_table(spark, sf_dir, "documents"))
    return clusters_df.select("doc_id", "class_id", "n_links")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and supporting passages."""
    docs = read_table(spark, sf_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, sf_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        to_json("passages").alias("passages"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a digest of the remaining text."""
    n_removed = expr(
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
    )
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token IDs and whether they decode back to the original text."""
    return encode_and_count(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def encode_and_count(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `ids`, `round_trip` and `n_tokens` for every row of `docs`."""
    piece_table = PieceTable.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode(docs, piece_table).withColumn("n_tokens", _array_size("ids"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the regex matches."""
    docs = read_table(spark, sf_dir, "documents")
    return _build_span_report(
        find_personal_data(docs, bootstrap_tagger(docs)), PII_PATTERNS
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format turns as conversations, parse them back, and return counts and digests for each."""
    conversations_df = format_reply_trees(turns_to_messages(turns_df)).select(
        "conv_id",
        parse_turns("formatted").alias("turns"),
        concat_ws("", extract_masked_text("formatted", "loss_mask")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations_df.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def leaked_secrets(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of known-pattern matches."""
    docs = read_table(spark, sf_dir, "documents")
    return _build_span_report(
        find_secrets(docs, get_tokenizer_path(TOKEN_RANKS, tokenizer_dir)),
        SECRET_PATTERNS,
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _build_span_report(spans_df: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    kinds = [pattern.kind for pattern in patterns]
    return spans_df.select(
        "doc_id",
        *(
            _array_size(filter_spans_by_kind("spans", kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind("spans", *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )
