"""Secret detection using regexes for known formats and token efficiency for other random strings.

Tokenizers compress human-written text into long tokens but cannot do so for random data, so a
string that needs nearly one token per character is treated as random. Digests and identifiers can
look random but are not secret, so they are excluded first.
"""

import base64
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vaultmart.llm.jobs import make_text_udf, sanitize_text
from vaultmart.llm.spans import (
    SPANS_TYPE,
    Pattern,
    spans_to_arrow,
    match_patterns,
    with_additions,
)

# Limit the vocabulary size because it is broadcast.
MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_KEYWORD_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = (
    Pattern(
        "assign",
        _KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hint=_KEYWORD_PATTERN,
        accept=lambda match: len(match[2]) >= 6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Pattern("hex", r"[0-9a-f]{24,}", hint=r"[0-9a-f]{24}"),
)

# Candidate secrets: 16 or more base64 or base64url characters, not all lowercase letters.
_CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
_CANDIDATE_HINT = "|".join(
    rf"[A-Za-z0-9+/_-]{{{n_before}}}[A-Z0-9+/_-][A-Za-z0-9+/_-]{{{15 - n_before}}}"
    for n_before in range(1, 16)
)
# Hexadecimal digests from MD5 to SHA-512, UUIDs, and subresource integrity values.
_DIGEST = regex.compile(
    r"(?i)(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(md5|sha[0-9]+)-.*"
)
_DIGEST_LABEL = regex.compile(
    r"(?i)(md5|sha-?[0-9]+|checksum|digest|etag|commit|base64)\W{1,4}$"
)
# Code identifiers: words and numbers in camel case or joined by `_`, `-` and `/`.
_IDENTIFIER = regex.compile(
    r"(?:[_/+-]*+(?>(?:[A-Z]*+[a-z]{2,}+[0-9]{0,4}+)++[A-Z]*+|[A-Z]++|[a-z]|(?=[0-9]))[0-9]*+"
    r"(?=[_/+-]|$))++[_/+-]*+"
    r"|[+-]?[0-9_]++[eE][+-]?[0-9]++"
)
# Single-case letters mixed with digits, with no separators or case changes to mark word boundaries.
_SINGLE_CASE_ALNUM = regex.compile(r"(?=.*[0-9])(?:[a-z0-9]++|[A-Z0-9]++)")
_WORD = regex.compile(r"[A-Z]{2,}|[A-Z]?[a-z]{2,}")
# Maximum length of a part such as `TLSv1` or `blake2b` in an identifier that is mostly words.
_MAX_ABBREVIATION = 7


def find_secrets(
    docs: DataFrame, vocabulary_file: str, max_chars_per_token: float = 2.0
) -> DataFrame:
    """Return `doc_id` and the secret `spans`, sorted by start offset, for every row of `docs`.

    Span kinds come from `SECRET_PATTERNS`. Strings those patterns do not cover get the kind
    `random` if they average fewer than `max_chars_per_token` characters per token when encoded
    with the tiktoken ranks in `vocabulary_file`.

    Null or empty text has no spans, and long text is not truncated. Rows are scanned independently,
    regardless of ID. Other columns are ignored. Empty input returns no rows.
    """
    if Path(vocabulary_file).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"the vocabulary has more than {MAX_VOCABULARY_BYTES} bytes")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary_file).read_bytes()
    )
    scan = partial(_scan, vocabulary=vocabulary, limit=max_chars_per_token)
    spans = make_text_udf(docs.sparkSession, scan, SPANS_TYPE)(sanitize_text())
    return docs.select("doc_id", spans.alias("spans"))


def _scan(texts: pa.Array, vocabulary: Broadcast, limit: float) -> pa.Array:
    is_random = partial(
        _is_random, encoding=_build_encoding(vocabulary.value), limit=limit
    )
    random_spans = match_patterns(
        texts, [Pattern("random", _CANDIDATE, _CANDIDATE_HINT, is_random)]
    )
    return spans_to_arrow(
        list(map(with_additions, match_patterns(texts, SECRET_PATTERNS), random_spans))
    )


def _is_random(match: regex.Match, encoding: tiktoken.Encoding, limit: float) -> bool:
    candidate = match[0].rstrip("=")
    last_segment = candidate.rpartition("/")[2]
    if _DIGEST.fullmatch(last_segment) or _is_identifier(candidate, encoding, limit):
        return False
    left_context = match.string[max(0, match.start() - 16) : match.start()]
    if _DIGEST.fullmatch(candidate) or _DIGEST_LABEL.search(left_context):
        return False
    return not _tokenizes_efficiently([candidate], encoding, limit)


def _tokenizes_efficiently(
    strings: list[str], encoding: tiktoken.Encoding, limit: float
) -> bool:
    """Return whether `strings` together average at least `limit` characters per token."""
    # BPE merging takes quadratic time, so tokenize long strings in chunks.
    chunks = (
        s[start : start + 1024] for s in strings for start in range(0, len(s), 1024)
    )
    n_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
    return sum(map(len, strings)) >= limit * n_tokens


def _is_identifier(candidate: str, encoding: tiktoken.Encoding, limit: float) -> bool:
    if _SINGLE_CASE_ALNUM.fullmatch(candidate) and _IDENTIFIER.fullmatch(candidate):
        return _tokenizes_efficiently(
            regex.findall("[a-z]+", candidate.lower()), encoding, limit
        )
    parts = regex.split("[_/-]", candidate)
    nonword_lengths = [len(part) for part in parts if not _WORD.fullmatch(part)]
    if (
        2 * sum(nonword_lengths) < sum(map(len, parts))
        and max(nonword_lengths, default=0) <= _MAX_ABBREVIATION
    ):
        return True
    return bool(_IDENTIFIER.fullmatch(candidate))


@lru_cache(maxsize=1)
def _build_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
