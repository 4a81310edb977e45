"""Vectorized text processing on flat numpy arrays, so tasks avoid Python loops over characters or words."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of about this size to bound task memory and improve CPU cache locality.
CHUNK_BYTES = 1 << 20

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))

# Thai, Lao, kana and Han are written without spaces, so each of their letters counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

SPACE, WORD, PUNCTUATION, IDEOGRAPH = range(4)


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens for a batch of texts. The tokens of text ``i`` are at ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are positions in the concatenated texts, where text ``i`` begins at ``origins[i]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in order, in chunks of about ``CHUNK_BYTES``. Texts must not be null."""
    chunk, chunk_size = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append(value.as_py())
        chunk_size += len(chunk[-1]) + 1
        if chunk_size >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each contiguous segment of ``values`` with ``ufunc``. Empty segments reduce to zero."""
    is_nonempty = np.diff(offsets) > 0
    result = np.zeros((len(is_nonempty), *values.shape[1:]), dtype or values.dtype)
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return result


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the well-mixed hash of its next element. The result is order-sensitive."""
    return hashes * _HASH_MULTIPLIERS[0] + following


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``. Spans are hashed in full, in 8-byte blocks."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, num_extra_blocks)
    byte_offsets = concat_ranges(1, num_extra_blocks) << 3
    blocks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += reduce_segments(
        np.add,
        mix64(blocks + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA),
        lengths_to_offsets(num_extra_blocks),
    )
    return hashes


def tokenize_whitespace(texts: Sequence[bytes]) -> Tokens:
    """Split texts on ASCII whitespace, lowercasing A-Z. Positions are byte offsets."""
    joined = b" ".join([b"", *texts, b""]).lower()
    in_word = np.frombuffer(joined.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    hashes = hash_spans(np.frombuffer(joined, np.uint8, offset=1), starts, ends)
    return Tokens(
        hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


def decode_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and the start offset of each text."""
    decoded = [text.decode() for text in texts]
    code_points = np.frombuffer(" ".join([*decoded, ""]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) + 1 for text in decoded])


def all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping each code point to a single case-folded code point."""
    characters = all_characters()
    table = np.arange(len(characters), dtype=np.uint32)
    for code_point in np.flatnonzero(
        np.strings.isupper(characters) | np.strings.islower(characters)
    ):
        folded = chr(code_point).casefold()
        table[code_point] = ord(
            folded if len(folded) == 1 else chr(code_point).lower()[0]
        )
    return table


class UnicodeTokenizer:
    """Splits texts into case-folded alphanumeric tokens. Create once per task, as it builds two lookup tables."""

    def __init__(self, keep_punctuation: bool) -> None:
        """If ``keep_punctuation`` is set, each run of other non-whitespace characters is also a token."""
        characters = all_characters()
        self._folded = build_case_fold_table()
        self._kinds = np.full(
            len(characters), PUNCTUATION if keep_punctuation else SPACE, np.uint8
        )
        self._kinds[np.strings.isspace(characters)] = SPACE
        self._kinds[np.strings.isalnum(characters)] = WORD
        for first, last in _UNSPACED_SCRIPT_RANGES:
            block = self._kinds[first : last + 1]
            block[block == WORD] = IDEOGRAPH

    def split(self, texts: Sequence[bytes]) -> Tokens:
        """Tokenize UTF-8 texts. Positions are code point offsets."""
        code_points, text_offsets = decode_code_points(texts)
        char_classes = self._kinds.take(code_points)
        boundaries = np.flatnonzero(
            mark_run_starts(char_classes) | (char_classes == IDEOGRAPH)
        )
        token_runs = np.flatnonzero(char_classes[boundaries])
        starts = boundaries[token_runs]
        ends = boundaries[token_runs + 1]
        hashes = hash_spans(self._folded.take(code_points), starts, ends)
        return Tokens(
            hashes, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )
