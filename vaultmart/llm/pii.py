"""Detect and redact PII, using regexes for fixed formats and a skip-chain CRF for the rest.

Regexes match email addresses, IP addresses, card numbers and international phone numbers. The
CRF tagger adds names, street addresses and personal numbers. Its skip edges propagate a name label
from the mention that introduces it to mentions that lack context.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from vaultmart.llm.jobs import bounded_sample, make_text_udf, sanitize_text
from vaultmart.llm.pii_templates import generate_annotated_example
from vaultmart.llm.skip_chain import (
    SkipChainCRF,
    Graph,
    are_adjacent,
    fit_crf,
    fit_lowercase_words,
    find_repeated_mentions,
    split_words,
)
from vaultmart.llm.spans import (
    SPANS_TYPE,
    Pattern,
    Span,
    spans_to_arrow,
    masked,
    match_patterns,
    with_additions,
)

LABELS = ("other", "name", "address", "number")


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip(match: regex.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: regex.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: regex.Match) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# The lookbehinds do not affect the matches; they keep the search linear on long alphanumeric runs.
PII_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]+\.[0-9]", _is_ip),
    Pattern(
        "card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", _is_card
    ),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
)


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> SkipChainCRF:
    """Train the tagger on (text, entity spans) pairs. Span kinds must be in `LABELS`."""
    words, hashes = split_words(pa.array([text for text, _ in examples], pa.string()))
    word_idx = np.arange(len(hashes))
    labels = [
        next(
            (
                LABELS.index(kind)
                for start, end, kind in spans
                if start <= word["start"] < end
            ),
            0,
        )
        for (_, spans), doc_words in zip(
            examples, words.spans(word_idx, word_idx).to_pylist()
        )
        for word in doc_words
    ]
    labels = np.array(labels, np.int64)
    lowercase_words = fit_lowercase_words(words, hashes, labels)
    graph = Graph.of(words, hashes, lowercase_words)
    return fit_crf(graph, labels[graph.words], len(LABELS), lowercase_words)


def bootstrap_tagger(
    docs: DataFrame, examples: int = 2000, snippet_chars: int = 400
) -> SkipChainCRF:
    """Train the tagger without labeled data by inserting synthetic entities into corpus text.

    Samples at most `examples` documents and takes a snippet of `snippet_chars` characters from
    each, at an offset chosen by hash. Also works on an empty corpus.
    """
    length = F.length("text")
    # Clamp out-of-bounds snippets so that the start and end of a text are not undersampled.
    end = pmod(xxhash64("doc_id", "text"), length + snippet_chars + 1)
    start = greatest(least(end, length) - snippet_chars, lit(0)).cast("int")
    snippet = substring("text", start + 1, snippet_chars).alias("text")
    texts = docs.select("doc_id", sanitize_text()).select("doc_id", snippet)
    sample = bounded_sample(texts, struct("doc_id", "text"), examples)
    snippets = sorted(row.text for row in sample.collect()) or [""]
    return fit_tagger(
        [
            generate_annotated_example(snippets[i % len(snippets)], i)
            for i in range(examples)
        ]
    )


def find_personal_data(docs: DataFrame, tagger: SkipChainCRF) -> DataFrame:
    """Return `doc_id` and the PII `spans`, sorted by start offset, for every row of `docs`.

    Span kinds come from `PII_PATTERNS`, or from `LABELS` for entities the patterns do not cover.
    Null and empty texts have no spans, and a long text is tagged as a single graph. Rows are
    tagged independently, regardless of id. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    find_spans = partial(
        _find_pii_spans, tagger=docs.sparkSession.sparkContext.broadcast(tagger)
    )
    spans_udf = make_text_udf(
        docs.sparkSession, lambda texts: spans_to_arrow(find_spans(texts)), SPANS_TYPE
    )
    return docs.select("doc_id", spans_udf(sanitize_text()).alias("spans"))


def redact_personal_data(docs: DataFrame, tagger: SkipChainCRF) -> DataFrame:
    """Replace the PII that `find_personal_data` detects in `text` with placeholders like `[EMAIL]`.

    All rows are kept. Other columns and null texts are unchanged.
    """
    find_spans = partial(
        _find_pii_spans, tagger=docs.sparkSession.sparkContext.broadcast(tagger)
    )
    redact_udf = make_text_udf(
        docs.sparkSession, lambda texts: masked(texts, find_spans(texts)), "string"
    )
    return docs.withColumn("text", coalesce(redact_udf(sanitize_text()), "text"))


def _find_pii_spans(texts: pa.Array, tagger: Broadcast) -> list[list[Span]]:
    return list(
        map(
            with_additions,
            match_patterns(texts, PII_PATTERNS),
            tag(texts, tagger.value),
        )
    )


def tag(texts: pa.Array, tagger: SkipChainCRF) -> list[list[Span]]:
    """Return each text's entity spans: adjacent words that share a label with probability > 0.5."""
    words, hashes = split_words(texts)
    graph = Graph.of(words, hashes, tagger.small_words)
    predictions = (tagger.marginals(graph) > 0.5).argmax(axis=0)
    labels = np.zeros(len(hashes), np.int8)
    name_label = LABELS.index("name")
    labels[
        find_repeated_mentions(
            graph.words[predictions == name_label], words, hashes, tagger.small_words
        )
    ] = name_label
    labels[graph.words] = predictions
    word_idx = np.flatnonzero(labels[:-1])
    word_idx = word_idx[are_adjacent(words, word_idx)]
    next_idx = word_idx + 1
    same_label = labels[word_idx] == labels[next_idx]
    is_span_start = labels > 0
    is_span_end = labels > 0
    is_span_start[next_idx[same_label]] = is_span_end[word_idx[same_label]] = False
    kinds = pa.array(LABELS).take(labels[is_span_start])
    spans = words.spans(
        np.flatnonzero(is_span_start), np.flatnonzero(is_span_end), kind=kinds
    )
    return [[Span(**span) for span in doc_spans] for doc_spans in spans.to_pylist()]
