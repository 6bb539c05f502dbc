"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import sort_rows, collect_sorted_rows
from vaultmart.llm.pii import (
    PII_PATTERNS,
    bootstrap_tagger,
    find_personal_data,
    redact_personal_data,
    tag,
)
from vaultmart.llm.pii_templates import generate_annotated_example
from vaultmart.llm.skip_chain import SKIP, run_belief_propagation
from vaultmart.llm.spans import match_patterns

FRAGMENTS = [
    *"a@.-_ +(1",
    "255",
    "256",
    "007",
    "1.2.3",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1555010",
]


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def reference_pii_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 14 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def generate_sentences(text_gen: TextGenerator, count: int) -> str:
    return " ".join(
        f"Da{text_gen.text(text_gen.randint(3, 12))}." for _ in range(count)
    )


def extract_entities(text: str, tagger) -> list[tuple]:
    return [
        (text[start:end], kind) for start, end, kind in tag(pa.array([text]), tagger)[0]
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    text_gen = TextGenerator(10)
    return bootstrap_tagger(
        documents(spark, [(n, generate_sentences(text_gen, 12)) for n in range(300)])
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pii_patterns_match_reference_regexes(text):
    assert match_patterns(pa.array([text]), PII_PATTERNS) == [reference_pii_spans(text)]


def test_belief_propagation_matches_exact_marginals_on_tree():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 4))
    potentials = rng.normal(size=(3, 3, 3))
    edges = np.array([[0], [1]]), np.array([[1], [2]]), np.array([[0], [3]])
    exact = np.zeros((3, 4))
    exact_pairs = np.zeros((3, 3, 3))
    for labels in map(np.array, product(range(3), repeat=4)):
        pairs = (range(3), *labels[np.concatenate(edges, axis=1)])
        weight = np.exp(scores[labels, range(4)].sum() + potentials[pairs].sum())
        exact[labels, range(4)] += weight
        exact_pairs[pairs] += weight
    beliefs, pairs = run_belief_propagation(scores, edges, potentials)
    assert np.allclose(beliefs, exact / exact.sum(axis=0), atol=0.01)
    assert np.allclose(pairs, exact_pairs / exact[:, 0].sum(), atol=0.01)


def test_detects_entities_in_held_out_examples(tagger):
    examples = [
        generate_annotated_example(generate_sentences(TextGenerator(n), 10), n)
        for n in range(5000, 5400)
    ]
    predicted = tag(pa.array([text for text, _ in examples]), tagger)
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    predicted = {(n, span) for n, spans in enumerate(predicted) for span in spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    filler = generate_sentences(TextGenerator(11), 300)
    text = f"We met Dr. Quillfeather at noon. {filler} Quillfeather left. {filler} Bramblewick won."
    assert extract_entities(text, tagger) == [("Quillfeather", "name")] * 2
    linear_tagger = replace(
        tagger, potentials=tagger.potentials * (np.arange(3) != SKIP)[:, None, None]
    )
    assert len(extract_entities(text, linear_tagger)) < 2


@pytest.mark.parametrize(("before", "after"), [(0, 100), (300, 300), (5000, 0)])
@pytest.mark.parametrize("mention", ["{} Okonkwo {}.", "{} {} Okonkwo."])
def test_single_context_cue_propagates_to_all_mentions(tagger, before, after, mention):
    text_gen = TextGenerator(14)
    uncued = [
        "Da" + mention.format(text_gen.text(4), text_gen.text(3))
        for _ in range(before + after)
    ]
    text = " ".join([*uncued[:before], "We met Dr. Okonkwo at noon.", *uncued[before:]])
    assert extract_entities(text, tagger) == [("Okonkwo", "name")] * (len(uncued) + 1)
    assert extract_entities(" ".join(uncued), tagger) == []


def test_belief_propagation_reaches_end_of_long_chain():
    scores = np.zeros((2, 300))
    no_edges = np.zeros((2, 0), int)
    scores[1, 0] = 5
    chain = np.stack([np.arange(299), np.arange(1, 300)])
    beliefs, _ = run_belief_propagation(
        scores, (chain, no_edges, no_edges), np.stack([20 * (np.eye(2) - 1)] * 3)
    )
    assert beliefs[1].min() > 0.99


def test_infers_names_from_email_address_case_insensitively(tagger):
    text = "Ask Odette about it. Her address is odette.varnish@example.com. Then VARNISH signs."
    assert [word for word, _ in extract_entities(text, tagger)] == [
        "Odette",
        "odette.varnish",
        "VARNISH",
    ]


def test_no_false_positives_on_text_without_pii(tagger):
    text = (
        generate_sentences(TextGenerator(12), 3000)
        + " The sun rose in March 2020." * 500
    )
    assert extract_entities(text, tagger) == []


def test_spans_of_mixed_entity_types_are_sorted_by_offset(spark, tagger):
    text = "😀 Mrs. Odette Varnish lives at 12 Alder Road, see o.v@example.org"
    text += " or 10.0.0.1, SSN 000-12-3456"
    (row,) = find_personal_data(documents(spark, [(1, text)]), tagger).collect()
    assert [(text[span.start : span.end], span.kind) for span in row.spans] == [
        ("Odette Varnish", "name"),
        ("12 Alder Road", "address"),
        ("o.v@example.org", "email"),
        ("10.0.0.1", "ip"),
        ("000-12-3456", "number"),
    ]


def test_redaction_modifies_only_pii_spans(spark, tagger):
    long_prefix = "a" * 300_000 + " " + "7" * 300_000 + " and "
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, long_prefix + "+15550100999@example.org, 4111-1111-1111-1111"),
        ],
    )
    redacted_df = redact_personal_data(docs, tagger)
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, (1, long_prefix + "[EMAIL], [CARD]")]
    )


def test_learns_non_pii_number_formats_from_document_footers(spark):
    text_gen = TextGenerator(15)

    def generate_footer() -> str:
        return "part " + "-".join(
            str(text_gen.randrange(10**n, 10 ** (n + 1))) for n in (2, 1, 3)
        )

    rows = [
        (n, f"{generate_sentences(text_gen, 16)}\n{generate_footer()} in stock")
        for n in range(300)
    ]
    tagger = bootstrap_tagger(documents(spark, rows))
    text = f"SSN 000-12-3456. {generate_sentences(text_gen, 16)}\n{generate_footer()} in stock"
    assert extract_entities(text, tagger) == [("000-12-3456", "number")]


def test_empty_input_trains_tagger_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_personal_data(empty_df, bootstrap_tagger(empty_df, examples=50)).collect()
        == []
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            "Yesterday Dr. Maria Okonkwo opened the clinic. Okonkwo said that it will grow.",
            ["Maria Okonkwo", "Okonkwo"],
        ),
        (
            "My name is John Smith and I was late, so they wrote to Smith.",
            ["John Smith", "Smith"],
        ),
        (
            "Dear Ms. Tanaka, thanks. Kind regards,\nPeter Lund",
            ["Tanaka", "Peter Lund"],
        ),
        ("The order of 2020-11-05 has 12 items for New York.", []),
    ],
    ids=["report", "introduction", "letter", "no names"],
)
def test_detects_full_names_in_english_text(tagger, text, names):
    (spans,) = tag(pa.array([text]), tagger)
    assert [text[start:end] for start, end, _ in spans] == names


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("my name is john smith", ["john smith"]),
        ("my name is john and i like cats and dogs", ["john"]),
        ("We met Dr. Łukasz Šimek, but ŠIMEK left.", ["Łukasz Šimek", "ŠIMEK"]),
        ("We met Dr. Νίκος Παππάς, but ΠΑΠΠΆΣ left.", ["Νίκος Παππάς", "ΠΑΠΠΆΣ"]),
        ("We met Dr. محمد, who left.", ["محمد"]),
        ("my name is 李明。", ["李明"]),
        ("They said “Dr.\u00a0Okonkwo” and “Okonkwo’s hat”.", ["Okonkwo", "Okonkwo"]),
        ("We met Dr. Okonkwo at noon, and then okonkwo left.", ["Okonkwo", "okonkwo"]),
        ("please contact support, as it was written by hand in 5 ms or so", []),
    ],
    ids=range(9),
)
def test_detects_names_after_context_cue_in_any_case_and_script(tagger, text, names):
    assert extract_entities(text, tagger) == [(name, "name") for name in names]


def test_name_label_does_not_propagate_to_common_words(tagger):
    text = "We met Dr. Mo today, mo ka mo. Then Mo left."
    assert extract_entities(text, tagger) == [("Mo", "name")] * 2
    assert extract_entities("my name is john ka le ka", tagger) == [("john", "name")]


def test_batch_tagging_matches_individual_tagging(tagger):
    texts = [
        "my name is",
        "john",
        "",
        "my name is john",
        "smith",
        "Dr. Okonkwo",
        "okonkwo",
        "“”",
    ]
    assert tag(pa.array(texts), tagger) == [
        tag(pa.array([text]), tagger)[0] for text in texts
    ]
