"""Weak supervision for the PII tagger on unannotated corpora.

Synthetic entities and their typical cue phrases are inserted between chunks of real corpus text,
so the tagger learns cues from the templates and negative examples from the corpus. Names are
random syllables, so they can only be recognised by context and repetition.
"""

import random
import re
from collections.abc import Sequence

from vaultmart.llm.spans import Span

# Placeholders in braces are entities. `#` is a random digit; `thing` is a capitalised non-name.
NAME_PHRASES = (
    "my name is {full}",
    "My name is {given}",
    "Name: {full}",
    "Dear {given},",
    "Dear {full},",
    "Dear Mr. {full},",
    "Dear Ms. {full},",
    "Mr. {full}",
    "Mr {full}",
    "Mrs. {full}",
    "Mrs {full}",
    "Ms. {full}",
    "Ms {full}",
    "Dr. {full}",
    "Dr. {family}",
    "Prof. {full}",
    "please contact {full}",
    "written by {full}",
    "signed by {full}",
    "the patient {full}",
    "our customer {full}",
    "Kind regards,\n{full}",
    "Sincerely, {full}",
    "{full} was born",
    "{given_lower}.{family_lower}@{lower}.example",
    "write to {given_lower}_{family_lower}@{lower}.example",
    "{full} lives at {address}",
    "Herr {full}",
    "Frau {full}",
    "mein Name ist {full}",
    "Monsieur {full}",
    "Madame {full}",
    "je m'appelle {full}",
    "Señor {full}",
    "Señora {full}",
    "me llamo {full}",
)
# Cues that are reliable even for lowercase names, unlike "written by" or "ms".
LOWERCASE_NAME_PHRASES = (
    "my name is {full_lower}",
    "My name is {full_lower}",
    "my name is {given_lower} and",
    "mein Name ist {full_lower}",
    "je m'appelle {full_lower}",
    "me llamo {full_lower}",
    "Mr. {family_lower}",
    "Mrs. {family_lower}",
    "Dr. {family_lower}",
    "Prof. {family_lower}",
    "mr {family_lower}",
    "mrs {family_lower}",
)
OTHER_PHRASES = (
    "Address: {address}",
    "send it to {address}",
    "{address}",
    "SSN {###-##-####}",
    "SSN: {###-##-####}",
    "social security number is {###-##-####}",
    "{###-##-####}",
    "call {###-###-####}",
    "phone: {###-###-####}",
    "tel. {#### ######}",
    "passport number {X########}",
    "account number {##########}",
    "IBAN {DE####################}",
    "born on {##/##/19##}",
    "date of birth: {19##-##-##}",
)
NON_PII_PHRASES = (
    "the {thing} project",
    "in {thing}",
    "{upper}",
    "the {upper} standard",
    "{thing} {other}",
    "made by {thing} {other} Inc.",
    "The weather is fine. It was late. We left. This is all. Then I went home.",
    "on Monday, 1# March 20##",
    "released on 20##-##-##",
    "see Chapter # and Table ##",
    "under the {thing} License, Version #.#",
    "It costs ### dollars",
    "from 19## to 20##",
    "pages ###-###",
    "order ########",
    "1##.##.#.##",
    "+# (###) ###-####",
    "################",
    "{lower}.##@{lower}.example",
    "{lower}@{lower}.example",
)
_STREET_SUFFIXES = (
    "Street",
    "Road",
    "Avenue",
    "Lane",
    "Drive",
    "Boulevard",
    "St",
    "Rd",
    "Ave",
)
_NAME_FIELDS = (
    "full given family full_lower given_lower family_lower family_upper".split()
)
_ENTITY_KIND_BY_FIELD = {**dict.fromkeys(_NAME_FIELDS, "name"), "address": "address"}


def generate_annotated_example(source_text: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic phrases into `source_text` and return the new text and its entity spans."""
    rng = random.Random(seed)
    given, family, non_name, other_non_name, street = (
        _generate_word(rng) for _ in range(5)
    )
    house_number = rng.randint(1, 10 ** rng.randint(1, 4))
    field_values = {
        "given": given,
        "family": family,
        "full": f"{given} {family}",
        "full_lower": f"{given} {family}".lower(),
        "given_lower": given.lower(),
        "family_lower": family.lower(),
        "family_upper": family.upper(),
        "address": f"{house_number} {street} {rng.choice(_STREET_SUFFIXES)}",
        "thing": non_name,
        "other": other_non_name,
        "lower": other_non_name.lower(),
        "upper": other_non_name.upper(),
    }
    phrases = rng.sample(NON_PII_PHRASES, 2) + ["{thing}"] * rng.choice([0, 1, 3, 6])
    # Add negative examples for house numbers, since the corpus may contain few other numbers.
    phrases += ["#" * rng.randint(1, 4)] * rng.randint(0, 1)
    if rng.random() < 0.6:
        name_format = rng.choice(["{full}", "{family}"])
        phrases.append(rng.choice(NAME_PHRASES).replace("{full}", name_format))
        used_fields = [
            field for field in ("{given}", "{family}") if field in phrases[-1]
        ]
        name_formats = used_fields or [
            "{given}",
            "{family}",
            "{full}",
            "{family_upper}",
        ]
        phrases += rng.choices(name_formats, k=rng.choice([0, 1, 2, 3, 4, 9]))
    elif rng.random() < 0.5:
        phrases.append(rng.choice(LOWERCASE_NAME_PHRASES))
        name_format = (
            "{given_lower}" if "{given_lower}" in phrases[-1] else "{family_lower}"
        )
        phrases += [name_format] * rng.choice([0, 0, 1, 3])
    if rng.random() < 0.4:
        phrases.append(rng.choice(OTHER_PHRASES))
    rng.shuffle(phrases)

    text, spans = "", []
    chunks = _split_into_chunks(source_text, len(phrases) + 1, rng)
    # Sometimes start or end with a phrase, like the greeting or sign-off of a letter.
    for chunk_idx in (0, -1):
        chunks[chunk_idx] = "" if rng.random() < 0.2 else chunks[chunk_idx]
    for chunk, phrase, next_chunk in zip(chunks, phrases, chunks[1:]):
        text += chunk
        for part_idx, part in enumerate(re.split("[{}]", phrase)):
            is_field = part_idx % 2
            kind = (
                _ENTITY_KIND_BY_FIELD.get(part, "number" if "#" in part else None)
                if is_field
                else None
            )
            part = field_values.get(part, part) if is_field else part
            part = re.sub("#", lambda _: str(rng.randrange(10)), part)
            if kind:
                spans.append(Span(len(text), len(text) + len(part), kind))
            text += part
        text += rng.choice(_get_allowed_separators(text, next_chunk))
    return text + chunks[-1], spans


def _get_allowed_separators(text: str, next_chunk: str) -> Sequence[str]:
    """Return the separators that may follow a phrase.

    A capitalised word separated only by a space would look like a continuation of the name.
    """
    if not text[-1].isalnum():
        return " ", "\n"
    return (
        (", ", ". ", ".\n", "\n")
        if next_chunk[:1].isupper()
        else (" ", " ", " ", ", ", ". ")
    )


def _generate_word(rng: random.Random) -> str:
    alphabets = ("bcdfghklmnprstvz", "aeiou") * rng.randint(3, 4)
    return "".join(map(rng.choice, alphabets)).capitalize()


def _split_into_chunks(text: str, n_chunks: int, rng: random.Random) -> list[str]:
    """Randomly split `text` after whitespace into `n_chunks` non-empty chunks, padding if short."""
    words = re.findall(r"\S+\s+", text + " ")
    words += [
        _generate_word(rng).lower() + " " for _ in range(2 * n_chunks - len(words))
    ]
    offsets = [0, *sorted(rng.sample(range(1, len(words)), n_chunks - 1)), len(words)]
    return ["".join(words[start:end]) for start, end in zip(offsets, offsets[1:])]
