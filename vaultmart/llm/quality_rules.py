"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's
failure rate is shrunk towards the mean across hosts using a beta prior estimated from the corpus,
so a few bad pages do not exclude a small host. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    var_pop,
    zeroifnull,
)

from vaultmart.llm.jobs import checkpoint_result, once, sanitize_text
from vaultmart.operators.joins import join_on

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count and maximum percentages. Length and repetition are the base rules."""

    min_words: int = 50
    max_repeat_words: int = 50
    max_symbols_per_word: int = 10
    max_dup_lines: int = 50
    max_host_failures: int = 50


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the `compute_text_metrics` columns and quality flags for every row of `docs`.

    `base_failed` flags text that is too short or too repetitive, and `failed` flags any rule
    violation. `host_failure_rate` is the host's smoothed fraction of failed rows. `kept` is true
    unless the row failed or that rate exceeds its threshold.

    `host_col` contains hostnames or URLs. Rows with a null host are evaluated on document-level
    rules only. Null text has zero words, and long text is not truncated. Duplicate rows are counted
    separately, IDs are passed through, and other columns are ignored. Empty input returns no rows.
    """
    too_short = col("n_words") < thresholds.min_words
    base_failed = too_short | _exceeds_percent(
        "n_repeat_words", thresholds.max_repeat_words, "n_words"
    )
    failed = (
        base_failed
        | _exceeds_percent("n_symbols", thresholds.max_symbols_per_word, "n_words")
        | _exceeds_percent("n_dup_lines", thresholds.max_dup_lines, "n_lines")
    )
    metrics_df = compute_text_metrics(
        docs.select("doc_id", _extract_domain(host_col).alias("host"), "text")
    )
    metrics_df = checkpoint_result(
        metrics_df.withColumns({"base_failed": base_failed, "failed": failed})
    )
    joined_df = join_on(
        metrics_df, estimate_host_failure_rates(metrics_df), ["host"], "left"
    )
    host_failed = zeroifnull("host_failure_rate") > thresholds.max_host_failures / 100
    return joined_df.withColumn("kept", ~col("failed") & ~host_failed)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `host` and the metrics computed from `text` for each row.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines`
    (non-blank lines), `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words
    covered by a repeated trigram). Requires no explode or shuffle.
    """
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_df = docs.select("doc_id", "host", sanitize_text())
    parsed_df = parsed_df.withColumn("lines", once(lines)).select(
        "doc_id",
        "host",
        regexp_count("text", lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        size("lines").alias("n_lines"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        once(words).alias("words"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": col("n_lines"),
        "n_dup_lines": col("n_dup_lines"),
        "n_repeat_words": _count_repeated_trigram_words("triples"),
    }
    parsed_df = parsed_df.withColumn("triples", once(_sorted_trigrams("words")))
    metric_cols = (value.cast("long").alias(name) for name, value in metrics.items())
    return parsed_df.select("doc_id", "host", *metric_cols)


def estimate_host_failure_rates(df: DataFrame) -> DataFrame:
    """Return each `host` with `host_failure_rate`, the posterior mean of its `failed` rate."""
    host_stats = df.filter(col("host").isNotNull()).groupBy("host")
    host_stats = host_stats.agg(
        F.count("*").alias("n"), count_if("failed").alias("failures")
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats)
    rate = (col("failures") + prior_mean * prior_strength) / (col("n") + prior_strength)
    return host_stats.select("host", rate.alias("host_failure_rate"))


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength of the beta prior by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior. The variance of
    their failure rates is corrected for sampling noise.
    """
    rate = col("failures") / col("n")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("n"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or noise == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


def _extract_domain(host_col: str) -> Column:
    host_or_url = col(host_col).cast("string")
    domain = lower(coalesce(try_parse_url(host_or_url, lit("HOST")), host_or_url))
    return regexp_replace(domain, r"^www\.", "")


def _sorted_trigrams(words_col: str) -> Column:
    """Return word trigrams with their position (`place`), sorted so duplicates are adjacent."""
    count = greatest(size(words_col) - 2, lit(0))
    slices = [
        F.slice(words_col, start, count).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    positions = F.slice(sequence(lit(0), count), 1, count).alias("place")
    return sort_array(arrays_zip(*slices, positions))


def _count_repeated_trigram_words(trigrams_col: str) -> Column:
    def equals_at(trigram: Column, index: Column) -> Column:
        other = get(trigrams_col, index)
        return (trigram.c == other.c) & (trigram.b == other.b) & (trigram.a == other.a)

    repeated = F.filter(
        trigrams_col, lambda x, i: equals_at(x, i - 1) | equals_at(x, i + 1)
    )
    positions = transform(repeated, lambda x: array(x.place, x.place + 1, x.place + 2))
    return size(array_distinct(flatten(positions)))
