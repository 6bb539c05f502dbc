"""Toxic passage detection using maximal scoring segments over per-word scores.

Words are scored by their log-odds between toxic and clean documents under a Dirichlet prior. The
Ruzzo-Tompa (1999) algorithm finds all maximal segments in linear time. In clean text the top score
follows an extreme value distribution (Karlin and Altschul, 1990), which is used to normalize for
text length. A logistic calibration curve maps a document's evidence to a probability.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    broadcast,
    col,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from vaultmart.llm.arrays import (
    Words,
    mix64,
    find_list_indices,
    lookup_indices,
    find_run_starts,
)
from vaultmart.llm.jobs import (
    bounded_sample,
    map_slices,
    once,
    make_text_udf,
    sanitize_text,
    work_tables,
)
from vaultmart.operators.joins import union_all

# Stem prefix lengths. A word takes the max of its own and its stems' scores, to cover rare forms.
STEM_BYTES = (4, 5, 7)
# Words and stems with lower log-odds are also common in clean text.
_MIN_LOG_ODDS = 1.5
# P-value threshold for a significant passage, relative to clean text of the same length.
SIGNIFICANCE = 0.05
# Minimum penalty for an out-of-vocabulary word, so passages don't extend past the toxic words.
_MIN_COST = 0.01
# Calibration uses out-of-fold scores: each fold is scored with a lexicon fitted on the others.
_FOLDS = 4
_FOLD_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_FOLDS) for label in ("clean", "toxic")
]
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, score: double>>"
)
# Prior intercept and slope of the calibration curve, and the regularization strength.
_PRIOR_CURVE = np.array([-4.0, 3.0])
_PRIOR_WEIGHT = 0.1


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their scores, followed by the out-of-vocabulary score."""

    keys: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ExtremeValueParams:
    """Null model: `n` clean words average `n * exp(log_rate - decay * s)` segments scoring >= `s`."""

    log_rate: float
    decay: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the surprisal (negative log p-value) of a segment score in clean text."""
        neg_log_evalue = self.decay * score - self.log_rate - log(n_words)
        return when(neg_log_evalue > 30, neg_log_evalue).otherwise(
            -log(-expm1(-exp(-neg_log_evalue)))
        )

    def passages(self, scan: Column) -> Column:
        """Return the statistically significant segments of a scanned text."""
        min_surprisal = -math.log(SIGNIFICANCE)
        return F.filter(
            scan.segments,
            lambda s: self.surprise(s.score, scan.n_words) >= min_surprisal,
        )

    def evidence(self, scan: Column) -> Column:
        """Return log1p of the total passage surprisal, falling back to the top segment's."""
        total_surprisal = aggregate(
            self.passages(scan),
            lit(0.0),
            lambda acc, s: acc + self.surprise(s.score, scan.n_words),
        )
        max_surprisal = self.surprise(array_max(scan.segments.score), scan.n_words)
        return log1p(greatest(total_surprisal, max_surprisal))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its segment score distribution in clean text, and a calibration curve.

    The curve's lower bound is `floor`, the base rate of toxicity among texts with no evidence.
    """

    lexicon: Lexicon
    clean_text: ExtremeValueParams
    floor: float
    intercept: float
    slope: float

    def score(self, scan: Column) -> Column:
        """Return the probability that a scanned text is toxic."""
        log_odds = self.intercept + self.slope * self.clean_text.evidence(scan)
        return 1 - (1 - self.floor) / (1 + exp(log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_words: int = 50_000,
    prior: float = 1.0,
    min_gain: float = 8.0,
) -> ToxicityModel:
    """Fit a model on the `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Uses at most `max_examples` labels, and counts exact and near-duplicates once. `prior` is the
    Dirichlet pseudocount per word, split in proportion to class size. The lexicon holds up to
    `max_words` words whose association with toxicity has a log-likelihood gain >= `min_gain`.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. If a class is missing,
    the lexicon is empty and all texts get the same score, which is low unless all examples are toxic.
    """
    spark = docs.sparkSession
    labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("toxic")
    )
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = broadcast(bounded_sample(labels, col("doc_id"), max_examples))
    labelled = docs.select("doc_id", sanitize_text()).join(labels, "doc_id")
    minhash = make_text_udf(spark, _compute_minhash, "long")("text").alias("family")
    duplicate_groups = labelled.select(minhash, "toxic", "text").groupBy(
        "family", "toxic"
    )
    fold = pmod("family", lit(_FOLDS)).alias("fold")
    with work_tables(spark) as materialize:
        examples = materialize(
            duplicate_groups.agg(F.min("text").alias("text")).select(
                fold, "toxic", "text"
            )
        )
        schema = ", ".join(f"{name} long" for name in ("key", *_FOLD_COUNT_COLUMNS))
        counts = map_slices(examples, _count_documents, schema, 2 << 20).groupBy("key")
        counts = materialize(
            counts.agg(*(F.sum(name).alias(name) for name in _FOLD_COUNT_COLUMNS))
        )
        *fold_lexicons, lexicon = _fit_lexicons(counts, max_words, prior, min_gain)
        scans = materialize(
            union_all(
                examples.filter(col("fold") == fold).select(
                    "toxic", _scan(examples, fold_lexicon)
                )
                for fold, fold_lexicon in enumerate(fold_lexicons)
            )
        )
        null_model = _fit_extreme_values(scans.filter("toxic = 0"))
        return ToxicityModel(
            lexicon, null_model, *_fit_calibration_curve(scans, null_model)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the significant `passages` for every row.

    A passage has a `start` and an exclusive `end` in code points, and its log-odds as `score`.
    Null or empty text gets no passages and the baseline score, and long text is not truncated.
    Rows are scored independently, regardless of id, and other columns are ignored.
    """
    scan = col("scan")
    return docs.select("doc_id", _scan(docs, model.lexicon)).select(
        "doc_id",
        model.score(scan).alias("score"),
        model.clean_text.passages(scan).alias("passages"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`, preserving all columns."""
    scanned = docs.select(struct("*").alias("row"), _scan(docs, model.lexicon))
    return scanned.filter(model.score(col("scan")) < threshold).select("row.*")


def find_maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of all maximal segments, in linear time.

    `sums_before` and `sums_after` are the prefix sums just before and after each positive score.
    """
    # Each entry also points to the nearest preceding entry with a lower starting prefix sum.
    stack: list[tuple[int, int, int]] = []
    for last, end_sum in enumerate(sums_after):
        first, prev_idx = last, len(stack) - 1
        while True:
            while (
                prev_idx >= 0 and sums_before[stack[prev_idx][0]] >= sums_before[first]
            ):
                prev_idx = stack[prev_idx][2]
            if prev_idx < 0 or sums_after[stack[prev_idx][1]] >= end_sum:
                break
            del stack[prev_idx + 1 :]
            first, _, prev_idx = stack.pop()
        stack.append((first, last, prev_idx))
    return [
        (first, last, sums_after[last] - sums_before[first]) for first, last, _ in stack
    ]


def _keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes followed by their stem hashes, and the source word index of each."""
    keys = [words.hashes()]
    word_indices = [np.arange(len(words.starts))]
    for length in STEM_BYTES:
        word_indices.append(np.flatnonzero(words.ends - words.starts > length))
        keys.append(mix64(words.heads(length)[word_indices[-1]]))
    return np.concatenate(keys).view(np.int64), np.concatenate(word_indices)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts))


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text. Near-duplicates are very likely to get the same value."""
    ngrams, offsets = _tokenize(texts).ngrams(13)
    min_hashes = [
        ngrams[start:end].min(initial=2**63 - 1) for start, end in pairwise(offsets)
    ]
    return pa.array(min_hashes, pa.int64())


def _count_documents(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the document frequency of each word and stem, by fold and label."""
    words = _tokenize(examples["text"])
    keys, word_idx = _keys(words)
    keys, key_idx = np.unique(keys, return_inverse=True)
    doc_idx = np.repeat(np.arange(len(examples)), words.counts)[word_idx]
    pairs = np.sort(key_idx * len(examples) + doc_idx)
    key_idx, doc_idx = np.divmod(pairs[find_run_starts(pairs)], len(examples))
    column_idx = 2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy()
    counts = np.zeros((len(_FOLD_COUNT_COLUMNS), len(keys)), np.int64)
    np.add.at(counts.ravel(), column_idx[doc_idx] * len(keys) + key_idx, 1)
    return pa.record_batch([keys, *counts], ["key", *_FOLD_COUNT_COLUMNS])


def _fit_lexicons(
    counts: DataFrame, max_words: int, prior: float, min_gain: float
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""
    totals = counts.agg(
        *(F.sum(name).alias(name) for name in _FOLD_COUNT_COLUMNS)
    ).first()
    columns, gains = {}, []
    for held_out in range(_FOLDS + 1):
        doc_freq, class_size = {}, {}
        for label in ("clean", "toxic"):
            train_columns = [
                f"{label}_{fold}" for fold in range(_FOLDS) if fold != held_out
            ]
            doc_freq[label] = expr(" + ".join(train_columns))
            class_size[label] = 1 + sum(totals[name] or 0 for name in train_columns)
        class_share = {
            label: class_size[label] / sum(class_size.values()) for label in class_size
        }
        rate = {
            label: (doc_freq[label] + prior * class_share[label]) / class_size[label]
            for label in class_size
        }
        total_freq = greatest(doc_freq["clean"] + doc_freq["toxic"], lit(1))
        gain = sum(
            zeroifnull(doc_freq[k] * log(doc_freq[k] / total_freq / class_share[k]))
            for k in class_size
        )
        log_odds = log(rate["toxic"] / rate["clean"])
        is_selected = (gain >= min_gain) & (log_odds > _MIN_LOG_ODDS)
        gains.append(when(is_selected, gain))
        columns[f"score_{held_out}"] = when(is_selected, log_odds)
        columns[f"excess_{held_out}"] = when(is_selected, rate["toxic"] - rate["clean"])
    max_gain = greatest(*gains)
    entries = (
        counts.filter(max_gain.isNotNull())
        .orderBy(max_gain.desc(), "key")
        .limit(max_words)
    )
    entries = entries.withColumns(columns).toArrow().sort_by("key")
    lexicons = []
    for held_out in range(_FOLDS + 1):
        fold_entries = entries.select(
            ["key", f"score_{held_out}", f"excess_{held_out}"]
        ).drop_null()
        keys, scores, excess = (column.to_numpy() for column in fold_entries.columns)
        # In toxic text, the excess probability mass on lexicon words equals the deficit on the rest.
        lexicons.append(Lexicon(keys, np.append(scores, -max(excess.sum(), _MIN_COST))))
    return lexicons


def _scan(docs: DataFrame, lexicon: Lexicon) -> Column:
    segments_udf = make_text_udf(
        docs.sparkSession, partial(_find_segments, lexicon=lexicon), _SCAN_SCHEMA
    )
    return once(segments_udf(sanitize_text())).alias("scan")


def _find_segments(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    words = _tokenize(texts)
    keys, word_idx = _keys(words)
    oov_score, all_segments = lexicon.scores[-1], []
    word_scores = np.full(len(words.starts), oov_score)
    np.maximum.at(
        word_scores, word_idx, lexicon.scores[lookup_indices(lexicon.keys, keys)]
    )
    # Count consecutive repeats of a word only once, since they add no evidence.
    is_run_start = np.zeros(len(word_scores) + 1, bool)
    is_run_start[find_run_starts(keys[: len(word_scores)])] = is_run_start[
        words.first
    ] = True
    hits = np.flatnonzero((word_scores > 0) & is_run_start[:-1])
    doc_idx = find_list_indices(words.first, hits)
    for start, end in pairwise([*find_run_starts(doc_idx), len(hits)]):
        doc_hits = hits[start:end]
        scores = word_scores[doc_hits]
        sums_after = np.cumsum(scores - oov_score) + oov_score * (
            doc_hits - doc_hits[0]
        )
        segments = find_maximal_segments(
            (sums_after - scores).tolist(), sums_after.tolist()
        )
        all_segments += [
            (doc_hits[first], doc_hits[last], score) for first, last, score in segments
        ]
    first, last, score = np.array(all_segments).reshape(-1, 3).T
    segments = words.spans(
        first.astype(np.int64), last.astype(np.int64), score=score.copy()
    )
    return pa.StructArray.from_arrays([words.counts, segments], ["n_words", "segments"])


def _fit_extreme_values(clean_scans: DataFrame) -> ExtremeValueParams:
    """Fit an exponential tail to the segment scores of clean texts by the method of moments.

    True log-odds of independent words would have a decay rate of 1. Real text is burstier, so the
    fitted rate may be lower, but it is capped at 1.
    """
    n_words = clean_scans.agg(F.sum("scan.n_words")).first()[0] or 1
    scores = clean_scans.select(explode("scan.segments.score").alias("score"))
    count, mean, scale = scores.agg(
        F.count("*"), avg("score"), stddev_pop("score")
    ).first()
    scale = max(scale or 0.0, 1.0)
    location = (mean or scale) - scale
    return ExtremeValueParams(
        math.log((count + 1) / n_words) + location / scale, 1 / scale
    )


def _fit_calibration_curve(
    scans: DataFrame, null_model: ExtremeValueParams
) -> tuple[float, float, float]:
    """Estimate the floor and fit a logistic curve above it by damped Newton on binned evidence.

    Without the floor, toxic texts with no evidence would flatten the curve.
    """
    evidence = F.round(null_model.evidence(col("scan")), 2).alias("evidence")
    bins = (
        scans.select(evidence, "toxic")
        .groupBy("evidence")
        .agg(F.count("*"), F.sum("toxic"))
    )
    evidence, n_docs, n_toxic = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    features = np.column_stack([np.ones(len(evidence)), evidence])
    floor = n_toxic[evidence == 0].sum() / (n_docs[evidence == 0].sum() + 1)
    coefs = _PRIOR_CURVE
    for _ in range(100):
        prob = np.exp(-np.logaddexp(0, -features @ coefs))
        n_explained = n_toxic * prob / (prob + floor * (1 - prob)) if floor else n_toxic
        gradient = features.T @ (n_explained - n_docs * prob) - _PRIOR_WEIGHT * (
            coefs - _PRIOR_CURVE
        )
        hessian = (
            features.T * n_docs * prob * (1 - prob)
        ) @ features + _PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1, 2 * np.abs(step).max())
    return float(floor), float(coefs[0]), float(coefs[1])
