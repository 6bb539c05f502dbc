"""A skip-chain conditional random field (CRF) for word tagging (Sutton and McCallum, 2004).

The variables are candidate entity words, selected by shape or context. Chain edges link adjacent
words. Skip edges link every mention of a word to the mention with the strongest cues, regardless
of distance or case. Skip edges create cycles, so inference uses loopy belief propagation.

Edges only penalise label disagreement, and non-cue features are normalised by the word's mention
count, so frequency alone does not change whether a word is an entity. Cue features, such as a
preceding title, get full weight at the best mention. Lowercase repeats without a cue contribute no
evidence and inherit their label from the word's other mentions.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vaultmart.llm.arrays import (
    GOLDEN_RATIO_64,
    SPACE,
    Words,
    is_continuation_byte,
    mix64,
    counts_to_offsets,
    find_list_indices,
    lookup_indices,
    find_run_starts,
)

# Edge kinds: adjacent within a phrase, adjacent across punctuation, and mentions of the same word.
JOINED, PARTED, SKIP = EDGE_KINDS = range(3)
_LOWER, _UPPER, _DIGIT = range(3)
_CHAR_CLASSES = {"Lu": _UPPER, "Lt": _UPPER, "Nd": _DIGIT}
# ASCII replacements for non-ASCII separators. Each is one character, to preserve span offsets.
_CHAR_REPLACEMENTS = (
    (r"[\x85\p{Zl}\p{Zp}]", "\n"),
    (r"[^\x20\P{Zs}]", " "),
    (r"[^\-\P{Pd}]", "-"),
    ("[\u2018\u2019]", "'"),
    (r"[^\x00-\x7f\pL\pM\pN\xad\x{200c}\x{200d}]", '"'),
)
_TOLERANCE = 0.02
# Minimum number of training occurrences for a feature to be learned.
_MIN_COUNT = 6
# Minimum document frequency, as a lowercase non-entity, for a common word such as "will".
_COMMON_WORD_FRACTION = 0.01
# A feature is a cue if at least this fraction of the training words that have it are entities.
_CUE_PRECISION = 0.9
# Cue weights are regularised towards this value, not zero, so they generalise to unseen text.
_CUE_PRIOR = 4.0


@dataclass(frozen=True)
class LowercaseWordModel:
    """Hashes of cue contexts (`announcers`) and common words (`everyday`) for lowercase words."""

    announcers: np.ndarray
    everyday: np.ndarray


@dataclass(frozen=True)
class Graph:
    """Each variable's word index, features and weight (1 / mention count), plus edges by kind.

    Skip edges are grouped by word and link its first mention to each later mention.
    """

    words: np.ndarray
    features: np.ndarray
    shares: np.ndarray
    edges: tuple[np.ndarray, ...]

    @classmethod
    def of(
        cls, words: Words, hashes: np.ndarray, lowercase_model: LowercaseWordModel
    ) -> "Graph":
        """Build a graph over capitalised words, numbers, and the two words before an `@`.

        Words with a context cue are also included, regardless of case or script.
        """
        initial_class = _classify_characters(words.raw, words.starts)
        next_byte = words.raw[words.ends]
        in_email = next_byte == ord("@")
        in_email[:-1] |= in_email[1:] & (words.starts[1:] - words.ends[:-1] == 1)
        in_email &= next_byte > SPACE
        is_lower = initial_class == _LOWER
        is_candidate = (
            ~is_lower
            | in_email
            | _has_entity_cue(words, hashes, is_lower, lowercase_model)
        )
        word_idx = np.flatnonzero(
            is_candidate & ~_is_consecutive_repeat(words, hashes, initial_class)
        )
        text_idx = find_list_indices(words.first, word_idx)

        chain = np.flatnonzero((np.diff(word_idx) == 1) & (np.diff(text_idx) == 0))
        is_joined = are_adjacent(words, word_idx[chain])
        is_joined &= is_lower[word_idx[chain]] == is_lower[word_idx[chain] + 1]
        mentions = np.flatnonzero(initial_class[word_idx] != _DIGIT)
        mentions = mentions[
            np.lexsort((hashes[word_idx[mentions]], text_idx[mentions]))
        ]
        is_repeat = np.zeros(len(mentions), bool)
        is_repeat[1:] = (np.diff(text_idx[mentions]) == 0) & (
            np.diff(hashes[word_idx[mentions]]) == 0
        )
        group_ids = np.cumsum(~is_repeat) - 1
        edges = (
            np.stack([chain[is_joined], chain[is_joined] + 1]),
            np.stack([chain[~is_joined], chain[~is_joined] + 1]),
            np.stack([mentions[~is_repeat][group_ids[is_repeat]], mentions[is_repeat]]),
        )
        mention_weights = np.ones(len(word_idx))
        mention_weights[mentions] = 1 / np.bincount(group_ids)[group_ids]
        features = _extract_features(words, hashes, word_idx, text_idx)
        # Hash lowercase features separately: cues for capitalised names may not apply to them,
        # as in "written by hand".
        features += is_lower[word_idx] * GOLDEN_RATIO_64
        return cls(word_idx, features, mention_weights, edges)

    def centred_edges(self, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the edges, centring each word's skip edges on its most likely entity mention."""
        first, later = self.edges[SKIP]
        log_odds = scores[1:].max(axis=0) - scores[0]
        group_starts = find_run_starts(first)
        group_ids = find_list_indices(group_starts, np.arange(len(first)))
        best = later[np.lexsort((-log_odds[later], group_ids))[group_starts]][group_ids]
        centre = np.where(log_odds[best] > log_odds[first], best, first)
        return *self.edges[:SKIP], np.stack(
            [centre, np.where(later == centre, first, later)]
        )


@dataclass(frozen=True)
class SkipChainCRF:
    """Per-label weights for the sorted feature `keys`, and pairwise potentials per edge kind.

    The last entry of `is_cue` and of each label's `weights` is reserved for unknown features.
    """

    keys: np.ndarray
    is_cue: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray
    small_words: LowercaseWordModel

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return marginal probabilities, with one row per label and one column per variable."""
        features = lookup_indices(self.keys, graph.features)
        is_cue = self.is_cue[features]
        initial_scores = _compute_unary_scores(
            self.weights, features, np.where(is_cue, 1, graph.shares)
        )
        edges = graph.centred_edges(initial_scores)
        is_cue[:, edges[SKIP][1]] = False
        scores = _compute_unary_scores(
            self.weights, features, np.where(is_cue, 1, graph.shares)
        )
        return run_belief_propagation(scores, edges, self.potentials, graph.shares)[0]


def split_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split texts on Unicode separators and return the words and their case-insensitive hashes."""
    for pattern, replacement in _CHAR_REPLACEMENTS:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return Words.of(texts), Words.of(pc.utf8_lower(pc.utf8_upper(texts))).hashes()


def are_adjacent(words: Words, word_idx: np.ndarray) -> np.ndarray:
    """Flag the words at `word_idx` that are one character from the next word on the same line."""
    is_adjacent = (words.starts[word_idx + 1] - words.ends[word_idx] == 1) & (
        words.raw[words.ends[word_idx]] != ord("\n")
    )
    return is_adjacent & ~np.isin(word_idx + 1, words.first)


def fit_lowercase_words(
    words: Words, hashes: np.ndarray, labels: np.ndarray
) -> LowercaseWordModel:
    """Learn cue contexts for lowercase entities, and common words, from per-word `labels`."""
    is_lower = _classify_characters(words.raw, words.starts) == _LOWER
    contexts = np.stack(_hash_contexts(words, hashes))
    keys, entity_counts = np.unique(
        contexts[:, is_lower & (labels > 0)], return_counts=True
    )
    counts = np.bincount(
        lookup_indices(keys, contexts[:, is_lower]).ravel(), minlength=len(keys) + 1
    )
    cue_contexts = keys[
        (entity_counts >= _MIN_COUNT) & (entity_counts >= _CUE_PRECISION * counts[:-1])
    ]
    non_entity_idx = np.flatnonzero(is_lower & (labels == 0))
    _, unique_idx = np.unique(
        _hash_words_per_text(words, hashes)[non_entity_idx], return_index=True
    )
    vocabulary, doc_freqs = np.unique(
        hashes[non_entity_idx[unique_idx]], return_counts=True
    )
    is_common = doc_freqs >= max(_MIN_COUNT, _COMMON_WORD_FRACTION * len(words.counts))
    return LowercaseWordModel(cue_contexts, vocabulary[is_common])


def find_repeated_mentions(
    entity_idx: np.ndarray,
    words: Words,
    hashes: np.ndarray,
    lowercase_model: LowercaseWordModel,
) -> np.ndarray:
    """Return indices of same-text mentions of the words at `entity_idx`, excluding common words."""
    keys = _hash_words_per_text(words, hashes)
    entity_idx = entity_idx[~_is_in(hashes[entity_idx], lowercase_model.everyday)]
    return np.flatnonzero(_is_in(keys, keys[entity_idx]))


def run_belief_propagation(
    scores: np.ndarray,
    edges: tuple[np.ndarray, ...],
    potentials: np.ndarray,
    mention_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product message passing. Return beliefs and expected label-pair counts by edge kind.

    `scores` has one row per label. A message is updated only if the change exceeds its tolerance,
    so a text's result does not depend on how long the rest of the batch takes to converge.

    Iterates until all messages converge. This is guaranteed because messages are bounded and the
    step size is halved whenever an update changes sign. If given, `mention_weights` scales the
    neighbour evidence that each mention forwards to the centre of its skip edge, so that it does
    not accumulate over many mentions.
    """
    left, right = np.concatenate(edges, axis=1)
    source = np.concatenate([left, right])
    target = np.concatenate([right, left])
    offsets = counts_to_offsets(
        np.array([endpoints.shape[1] for endpoints in edges] * 2)
    )
    factors = np.exp(np.concatenate([potentials.transpose(0, 2, 1), potentials]))
    messages = np.zeros((len(scores), len(source)))
    step_sizes = np.ones(messages.shape)
    prev_deltas = np.zeros(messages.shape)
    beliefs = scores.copy()
    active = np.arange(len(source))
    # Scale the tolerance by skip-edge degree so that many small messages are not all ignored.
    tolerances = np.full(len(source), _TOLERANCE)
    tolerances[offsets[-2] :] /= np.bincount(edges[SKIP][0])[edges[SKIP][0]]

    def compute_cavities(message_idx: np.ndarray) -> list[np.ndarray]:
        logits = beliefs.take(source[message_idx], axis=1)
        logits -= messages.take(message_idx - len(left), axis=1)
        splits = np.searchsorted(message_idx, offsets[1:-1])
        if mention_weights is not None:
            inbound = logits[:, splits[-1] :]
            mentions = source[message_idx[splits[-1] :]]
            inbound -= (1 - mention_weights[mentions]) * (
                inbound - scores.take(mentions, axis=1)
            )
        return np.split(_softmax(logits), splits, axis=1)

    while len(active):
        new_messages = np.log(
            np.concatenate(
                list(map(np.matmul, factors, compute_cavities(active))), axis=1
            )
        )
        deltas = (
            new_messages - new_messages[0] - messages.take(active, axis=1)
        ) * step_sizes.take(active, axis=1)
        changed = np.flatnonzero(np.abs(deltas).max(axis=0) > tolerances[active])
        active = active[changed]
        deltas = deltas.take(changed, axis=1)
        for label, delta in enumerate(deltas[1:], 1):
            step_sizes[label][active[delta * prev_deltas[label][active] < 0]] /= 2
            prev_deltas[label][active] = delta
            messages[label][active] += delta
            np.add.at(beliefs[label], target[active], delta)
        is_updated = np.zeros(scores.shape[1], bool)
        is_updated[target[active]] = True
        active = np.flatnonzero(is_updated[source])
    cavities = compute_cavities(np.arange(len(source)))
    expected_pairs = []
    for factor, left_cavity, right_cavity in zip(
        np.exp(potentials), cavities, cavities[len(edges) :]
    ):
        totals = (left_cavity * (factor @ right_cavity)).sum(axis=0)
        expected_pairs.append(factor * ((left_cavity / totals) @ right_cavity.T))
    return _softmax(beliefs), np.stack(expected_pairs)


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    lowercase_model: LowercaseWordModel,
    n_steps: int = 50,
    l2_penalty: float = 0.05,
) -> SkipChainCRF:
    """Fit the CRF by maximising the L2-regularised likelihood of `labels` with RMSProp.

    `labels` has one entry per variable. Label 0 marks words outside any entity.
    """
    keys, counts = np.unique(graph.features, return_counts=True)
    keys, counts = keys[counts >= _MIN_COUNT], np.append(
        counts[counts >= _MIN_COUNT], np.inf
    )
    features = lookup_indices(keys, graph.features)

    def sum_by_feature(amounts: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), amounts.ravel(), len(counts)
        ) * np.isfinite(counts)

    is_cue = (
        sum_by_feature(np.broadcast_to(labels > 0, features.shape))
        >= _CUE_PRECISION * counts
    )
    values = np.where(is_cue[features], 1, graph.shares)
    one_hot = np.eye(n_labels)[:, labels]
    prior = (
        np.stack([sum_by_feature(values * row) for row in one_hot])
        / counts
        * is_cue
        * _CUE_PRIOR
    )
    edges = graph.centred_edges(_compute_unary_scores(prior, features, values))
    values[:, edges[SKIP][1]] = graph.shares[edges[SKIP][1]]
    observed_pairs = np.stack(
        [one_hot[:, left] @ one_hot[:, right].T for left, right in edges]
    )
    weights = prior.copy()
    potentials = np.zeros(observed_pairs.shape)
    sq_grad_sums = np.ones(weights.shape), np.ones(potentials.shape)
    for learning_rate in np.linspace(1.2, 0.1, n_steps):
        scores = _compute_unary_scores(weights, features, values)
        beliefs, expected_pairs = run_belief_propagation(
            scores, edges, potentials, graph.shares
        )
        errors = np.stack(
            [sum_by_feature(values * error) for error in one_hot - beliefs]
        )
        gradients = (
            errors - l2_penalty * (weights - prior),
            observed_pairs - expected_pairs - l2_penalty * potentials,
        )
        for parameters, gradient, sq_grad_sum in zip(
            (weights, potentials), gradients, sq_grad_sums
        ):
            sq_grad_sum[:] = 0.8 * sq_grad_sum + gradient**2
            parameters += learning_rate * gradient / np.sqrt(sq_grad_sum + 1)
        potentials[:] = np.minimum(potentials, 0) * (1 - np.eye(n_labels))
        potentials[SKIP] = _estimate_skip_potential(observed_pairs[SKIP])
    return SkipChainCRF(keys, is_cue, weights, potentials, lowercase_model)


def _estimate_skip_potential(pair_counts: np.ndarray) -> np.ndarray:
    """Estimate the smoothed log-odds that two mentions disagree from label-pair counts.

    All disagreements get the same penalty; otherwise mention count alone would favour a label.
    """
    odds = (
        (pair_counts.sum() - pair_counts.trace() + 1)
        / (pair_counts.trace() + 1)
        / (len(pair_counts) - 1)
    )
    return min(np.log(odds), 0) * (1 - np.eye(len(pair_counts)))


def _compute_unary_scores(
    weights: np.ndarray, features: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.stack([(row[features] * values).sum(axis=0) for row in weights])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _is_consecutive_repeat(
    words: Words, hashes: np.ndarray, initial_class: np.ndarray
) -> np.ndarray:
    """Flag non-numeric words occurring three or more times in a row, which are never entities."""
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[find_run_starts(hashes)] = is_run_start[words.first] = True
    run_lengths = np.diff(np.flatnonzero(is_run_start))
    return np.repeat(run_lengths >= 3, run_lengths) & (initial_class != _DIGIT)


def _hash_contexts(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash each word's contexts: previous word and separator, previous bigram, and next bigram."""
    positions = (
        np.arange(len(hashes))
        + 2 * np.repeat(np.arange(len(words.counts)), words.counts)
        + 2
    )
    padded = np.zeros(len(hashes) + 2 * len(words.first), np.uint64)
    padded[positions] = hashes
    prev_word = padded[positions - 1] * GOLDEN_RATIO_64
    separator = np.roll(words.raw[words.ends], 1) * (prev_word != 0)
    next_bigram = padded[positions + 1] * GOLDEN_RATIO_64 - padded[positions + 2]
    return prev_word + separator, prev_word + padded[positions - 2], ~next_bigram


def _has_entity_cue(
    words: Words,
    hashes: np.ndarray,
    is_lower: np.ndarray,
    lowercase_model: LowercaseWordModel,
) -> np.ndarray:
    """Flag words that have a context cue or may continue a lowercase name that has one."""
    contexts = _hash_contexts(words, hashes)
    prev_word_cue, prev_bigram_cue, next_bigram_cue = (
        _is_in(row, lowercase_model.announcers) for row in contexts
    )
    is_joined = (
        are_adjacent(words, np.arange(len(hashes) - 1)) & is_lower[:-1] & is_lower[1:]
    )
    continues_name = np.zeros(len(hashes), bool)
    continues_name[1:] |= (prev_word_cue | prev_bigram_cue)[:-1] & is_joined
    continues_name[:-1] |= next_bigram_cue[1:] & is_joined
    continues_name[continues_name] = ~_is_in(
        hashes[continues_name], lowercase_model.everyday
    )
    return prev_word_cue | prev_bigram_cue | next_bigram_cue | continues_name


def _hash_words_per_text(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Salt word hashes with the text index so that mentions match only within the same text."""
    return hashes + np.repeat(
        mix64(np.arange(len(words.counts), dtype=np.uint64)), words.counts
    )


def _is_in(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(keys)).to_numpy(zero_copy_only=False)


def _classify_characters(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Classify the UTF-8 character containing each byte offset as digit, uppercase or other."""
    byte = raw[offsets]
    classes = (byte - np.uint8(ord("A")) < 26) * np.uint8(_UPPER)
    classes += (byte - np.uint8(ord("0")) < 10) * np.uint8(_DIGIT)
    multibyte_idx = np.flatnonzero(byte >= 0x80)
    start = offsets[multibyte_idx]
    for _ in range(3):
        start -= is_continuation_byte(raw[start])
    length = 2 + (raw[start] >= 0xE0) + (raw[start] >= 0xF0)
    code_points = raw[start] & (0x7F >> length)
    for byte_idx in range(1, 4):
        bits = raw.take(start + byte_idx, mode="clip") & 0x3F
        code_points = np.where(byte_idx < length, code_points << 6 | bits, code_points)
    code_points, inverse = np.unique(code_points, return_inverse=True)
    class_lookup = [
        _CHAR_CLASSES.get(unicodedata.category(chr(cp)), _LOWER) for cp in code_points
    ]
    classes[multibyte_idx] = np.array(class_lookup, np.uint8)[inverse]
    return classes


def _extract_features(
    words: Words, hashes: np.ndarray, word_idx: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return hashed context features for the words at `word_idx`, one row per feature template."""

    def get_feature_at(shift: int, feature_fn) -> np.ndarray:
        in_bounds = (word_idx + shift >= words.first[text_idx]) & (
            word_idx + shift < words.first[text_idx + 1]
        )
        return (
            feature_fn(np.where(in_bounds, word_idx + shift, word_idx)).astype(
                np.uint64
            )
            + 1
        ) * in_bounds

    def encode_shape(idx: np.ndarray) -> np.ndarray:
        initial_class = _classify_characters(words.raw, words.starts[idx])
        final_class = _classify_characters(words.raw, words.ends[idx] - 1)
        length = words.ends[idx] - words.starts[idx]
        return (
            initial_class
            + 3 * final_class
            + 9 * np.minimum(length, np.where(final_class == _DIGIT, 7, 2))
        )

    def encode_prev_separator(idx: np.ndarray) -> np.ndarray:
        start = words.ends[idx - 1]
        end = words.starts[idx]
        return words.raw[start] + 256 * np.minimum(end - start, 3)

    shape = encode_shape(word_idx)
    sep_before = get_feature_at(0, encode_prev_separator)
    sep_after = get_feature_at(1, encode_prev_separator)
    sep_before *= word_idx > words.first[text_idx]
    word = {shift: get_feature_at(shift, hashes.take) for shift in range(-3, 3)}
    templates = [
        (np.zeros(len(word_idx)),),
        (shape,),
        (word[0],),
        (word[-1], sep_before),
        (word[-1], word[-2]),
        (word[-1], shape),
        (word[-2], word[-3], get_feature_at(-1, encode_shape), sep_before),
        (word[-2], get_feature_at(-1, encode_shape), sep_before),
        (word[1], shape),
        (word[1], word[2]),
        (word[2], get_feature_at(1, encode_shape), shape, sep_after),
        (sep_before, shape, sep_after),
        (get_feature_at(-1, encode_shape), sep_before, shape),
        (shape, sep_after, get_feature_at(1, encode_shape)),
    ]
    features = np.empty((len(templates), len(word_idx)), np.uint64)
    for i, parts in enumerate(templates):
        features[i] = i
        for part in parts:
            features[i] = mix64(features[i] * GOLDEN_RATIO_64 + part.astype(np.uint64))
    return features
