"""Represent a SentencePiece model as a lookup table that can be joined to build a lattice.

In a unigram model, the best path has the highest total score. BPE scores only encode merge order,
so for BPE the table records which pieces may follow each other. A piece merged from `left` and
`right` is valid at the end of a text if the prefix before `right` ends in `left` when the merge is
applied. This holds if the prefix's last piece is `left`, or extends it leftward through later
merges only. Pieces are numbered so that these form a contiguous range of `node` ids.
The longest valid piece is then the last piece of the encoding.
"""

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from vaultmart.llm.arrays import to_binary_array, is_continuation_byte, get_utf8_buffers

# Limit the table size because it is broadcast.
MAX_PIECES = 1 << 20
# SentencePiece's space marker, and the penalty for unknown characters relative to the rarest piece.
_SPACE_MARK, _UNKNOWN_PENALTY = "▁", 10
# Used to detect normalization: any of the common rules would change this text.
_PROBE_TEXT = "A  ﬁ\t\n "


class Piece(NamedTuple):
    """A vocabulary piece and its BPE merge condition.

    The piece ending `right` characters earlier must have a `node` between `low` and `high`.
    A `right` of 0 means no condition. `id` is None for characters that only occur in longer pieces.
    """

    id: int | None
    score: float
    node: int = -1
    right: int = 0
    low: int = 0
    high: int = 0


@dataclass(frozen=True)
class PieceTable:
    """A model's pieces, keyed by their text with plain spaces, and its tokenization settings."""

    pieces: dict[str, Piece]
    merges: bool
    unknown: Piece
    unknown_id: int
    first_byte_id: int | None
    surfaces: pa.BinaryArray
    prefix: str
    normalizer: SentencePieceProcessor | None
    joined_pairs: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "PieceTable":
        """Load a unigram or BPE model. User-defined symbols are not supported."""
        model = SentencePieceProcessor(model_file=model_file)
        if len(model) > MAX_PIECES:
            raise ValueError(f"the model has more than {MAX_PIECES} pieces")
        pieces, surfaces = {}, []
        for piece_id in range(len(model)):
            text = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(text[3:5]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(text.encode())
                if not model.is_unused(piece_id):
                    pieces[text] = Piece(piece_id, model.get_score(piece_id))
        unknown = Piece(
            None, min(piece.score for piece in pieces.values()) - _UNKNOWN_PENALTY
        )
        is_bpe = _is_bpe(model)
        first_byte_id = model.piece_to_id("<0x00>")
        prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
        preserves_text = (
            model.normalize(_PROBE_TEXT).replace(_SPACE_MARK, " ")
            == prefix + _PROBE_TEXT
        )
        return cls(
            pieces=_with_merge_conditions(pieces, unknown) if is_bpe else pieces,
            merges=is_bpe,
            unknown=unknown,
            unknown_id=model.unk_id(),
            first_byte_id=first_byte_id if model.is_byte(first_byte_id) else None,
            surfaces=pa.array(surfaces, pa.binary()),
            prefix=prefix,
            normalizer=None if preserves_text else model,
            joined_pairs=_build_byte_pair_mask(pieces),
        )

    @property
    def longest(self) -> int:
        """The length of the longest piece, in characters."""
        return max(map(len, self.pieces))

    def words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the words and per-text offsets."""
        texts = texts.cast(pa.string())
        if self.normalizer is not None:
            normalized = pa.array(
                self.normalizer.normalize(texts.to_pylist()), pa.string()
            )
            texts = pc.replace_substring(normalized, _SPACE_MARK, " ")
        else:
            prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = get_utf8_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(boundaries, data).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        return not model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


def _build_byte_pair_mask(pieces: dict[str, Piece]) -> np.ndarray:
    """Return a mask of the byte pairs that can occur within a piece or a UTF-8 character."""
    mask = np.tile(is_continuation_byte(np.arange(256)), 256)
    encoded = map(str.encode, pieces)
    mask[[a << 8 | b for data in encoded for a, b in zip(data, data[1:])]] = True
    return mask


def _find_last_merge(
    text: str, pieces: dict[str, Piece]
) -> tuple[str, str, float] | None:
    """Return a piece's final BPE merge pair and lowest merge score, or None if it has no merge."""
    symbols, min_score = list(text), np.inf
    while len(symbols) > 1:
        pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
        candidates = [
            (-pieces[pair].score, pos) for pos, pair in pairs if pair in pieces
        ]
        if not candidates:
            break
        cost, pos = min(candidates)
        min_score = min(min_score, -cost)
        if len(symbols) == 2:
            return *symbols, min_score
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return None


def _with_merge_conditions(
    pieces: dict[str, Piece], unknown: Piece
) -> dict[str, Piece]:
    """Add BPE merge conditions by numbering the merge forest in preorder.

    Each piece is a child of its right half, and later merges are visited first.
    """
    last_merges = {
        text: merge for text in pieces if (merge := _find_last_merge(text, pieces))
    }
    children = defaultdict(list)
    for text, (_, right, score) in last_merges.items():
        children[right].append((score, text))
    node_ids, child_scores, subtree_ends = {}, {}, {}

    def assign_node_ids(text: str) -> None:
        node_ids[text] = len(node_ids)
        child_scores[text], subtree_ends[text] = [], [node_ids[text]]
        for score, child in sorted(children[text]):
            assign_node_ids(child)
            child_scores[text].append(score)
            subtree_ends[text].append(len(node_ids) - 1)

    table = {}
    for character in sorted(set("".join(pieces))):
        assign_node_ids(character)
        table[character] = pieces.get(character, unknown)._replace(
            node=node_ids[character]
        )
    for text, (left, right, score) in last_merges.items():
        high = subtree_ends[left][bisect_left(child_scores[left], score)]
        table[text] = Piece(
            *pieces[text][:2], node_ids[text], len(right), node_ids[left], high
        )
    return table
