"""NumPy helpers for Arrow string arrays: byte views, tokenization, and word and n-gram hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(is_separator) -> bytes:
    """Build a translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        SPACE if is_separator(bytes([byte])) else byte for byte in range(256)
    ).lower()


NOT_WHITE_SPACE = _build_translation_table(bytes.isspace)
# All non-ASCII characters are treated as letters.
LETTERS_AND_DIGITS = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's list index and its position within that list."""
    list_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        list_indices,
        np.arange(len(list_indices)) - counts_to_offsets(counts)[list_indices],
    )


def find_list_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the sorted `keys`, or `len(keys)` if it is not found."""
    indices = np.searchsorted(keys, values)
    if len(keys):
        indices[keys.take(indices, mode="clip") != values] = len(keys)
    return indices


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_utf8_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges in a buffer of space-terminated texts."""

    raw: np.ndarray
    folded: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = LETTERS_AND_DIGITS,
    ) -> "Words":
        """Tokenize texts. The words of text `i` are at indices `first[i]:first[i + 1]`."""
        raw, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        folded = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(raw, folded, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def strings(self) -> pa.BinaryArray:
        """Return the words as byte strings, with A-Z lowercased."""
        return to_binary_array(
            counts_to_offsets(self.ends - self.starts),
            self.folded[self.folded != SPACE],
        )

    def heads(self, length: int) -> np.ndarray:
        """Return each word's prefix of `length` bytes (at most eight), packed into a uint64."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(8) + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        long_word_indices = np.flatnonzero(lengths > 8)
        list_indices, chunk_indices = ragged_indices(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[list_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        chunks = self._load(
            self.starts[word_indices] + byte_offsets,
            np.minimum(lengths[word_indices] - byte_offsets, 8),
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks - byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams and each text's offset into them.

        A text with at least one but fewer than `n` words yields a single n-gram.
        """
        text_indices = np.repeat(np.arange(len(self.counts)), self.counts)
        padded_hashes = np.zeros(
            len(text_indices) + (n - 1) * (len(self.counts) + 1), np.uint64
        )
        padded_hashes[np.arange(len(text_indices)) + (n - 1) * text_indices] = (
            self.hashes()
        )
        ngram_hashes = np.zeros(len(padded_hashes) - n + 1, np.uint64)
        for shift in range(n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += padded_hashes[shift : shift + len(ngram_hashes)]
        ngram_counts = np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        text_indices, positions = ragged_indices(ngram_counts)
        return mix64(
            ngram_hashes[self.first[text_indices] + (n - 1) * text_indices + positions]
        ), counts_to_offsets(ngram_counts)

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray, **fields
    ) -> pa.ListArray:
        """Group ascending word ranges by text, with `start` and `end` as code point offsets."""
        text_starts = self.text_offsets[find_list_indices(self.first, first_words)]
        continuation_offsets = np.flatnonzero(is_continuation_byte(self.raw))
        base, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                text_starts,
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        ranges = pa.record_batch({"start": start - base, "end": end - base, **fields})
        return to_list_array(
            np.searchsorted(first_words, self.first), ranges.to_struct_array()
        )

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[lengths]
