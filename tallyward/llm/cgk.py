"""Approximate matching of short items in long texts: the part of decontamination that runs inside a task.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký ("Streaming algorithms for embedding and computing edit
distance in the low distance regime", 2016), with words as symbols. At each step, a random walk emits the word at
its pointer, and a random bit derived from the step and that word decides whether the pointer advances. Walks over
two sequences misaligned by an edit quickly resynchronize, so a small edit distance gives a small Hamming distance.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyward.llm.arrays import Tokens, chain, concat_ranges, mark_run_starts, mix64

# Items of similar length share a window size. The embedding's distortion grows with the number of edits, so an
# item longer than the largest size is split across multiple windows.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 19, 24, 30, 38, 48, 60)

_PADDING_HASH = mix64(np.zeros(1))[0]
_SAMPLINGS_PER_WALK = 4
_WALK_COUNTS = (1, 2, 4, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_CALIBRATION_COPIES = 1000
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. A passage matches if its word edit distance is at most ``edit_share`` of the item's length.

    Matches at that threshold are found with probability ``target_recall``, closer matches more often, and exact
    matches always. More ``sampled_words`` per hash key means fewer false positives but more walks. Items shorter
    than ``min_words`` words are skipped because they would match by chance.
    """

    edit_share: float = 0.2
    target_recall: float = 0.98
    sampled_words: int = 3
    min_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        are_ratios_valid = 0 <= self.edit_share < 0.5 and 0 < self.target_recall < 1
        if not are_ratios_valid or min(self.sampled_words, self.min_words) < 1:
            raise ValueError(
                "edit_share must lie in [0, 0.5), target_recall in (0, 1), and the counts be positive"
            )

    def max_edits(self, num_words: int) -> int:
        return int(self.edit_share * num_words + 1e-9)


class CGKEmbedding:
    """Independent random walks over windows of ``size`` words, each sampled at several sets of steps."""

    def __init__(
        self, size: int, num_walks: int, sampled_words: int, rng: np.random.Generator
    ) -> None:
        stride = -(-2 * size // sampled_words)
        self._coins = (
            rng.integers(
                1 << 63, size=(stride * sampled_words, num_walks, 1), dtype=np.uint64
            )
            * 2
            + 1
        )
        self._walk = np.repeat(np.arange(num_walks), _SAMPLINGS_PER_WALK)
        self._steps = rng.integers(stride, size=(sampled_words, len(self._walk)))
        self._steps += stride * np.arange(sampled_words)[:, None]

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return emitted words indexed by (step, walk, window). Past a window's end, a walk stops and emits 0."""
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        embeddings = np.empty((*self._coins.shape[:2], len(windows)), np.uint64)
        pointers = np.tile(
            np.arange(0, len(words), windows.shape[1] + 1), (embeddings.shape[1], 1)
        )
        for output, multipliers in zip(embeddings, self._coins):
            words.take(pointers, out=output, mode="clip")
            pointers += (output * multipliers).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return locality-sensitive hash (LSH) keys indexed by (sampling, window)."""
        embeddings = self.embed(windows)
        keys = mix64(np.arange(len(self._walk)))[:, None]
        for steps in self._steps:
            keys = chain(keys, embeddings[steps, self._walk])
        return keys


class _BitmapFilter:
    """A bitmap membership filter for hashes. It may return false positives but never false negatives."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._shift = 64 - (max(len(hashes), 1) * 16).bit_length()
        self._table = np.zeros(1 << 64 - self._shift, bool)
        self._table[hashes >> self._shift] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return self._table.take((hashes >> self._shift).view(np.int64))


class _WindowIndex:
    """An LSH index of all item windows of one size. ``entries`` holds (item index, offset, max edits) per window."""

    def __init__(
        self, windows: np.ndarray, entries: np.ndarray, config: SearchConfig
    ) -> None:
        self.size = windows.shape[1]
        self.max_edits = entries[:, 2].max()
        self._entries = entries
        self._embedding = _calibrate_embedding(windows, entries[:, 2], config)
        keys = np.hstack(
            [self._embedding.keys(batch) for batch in _iter_window_batches(windows)]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._windows = (order % len(windows)).astype(np.int32)
        self._screen = _BitmapFilter(keys)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, item index, item offset) for each window at ``starts`` that shares a key with an item window.

        Identical windows are deduplicated before embedding, which keeps repetitive texts cheap.
        """
        hashes = reduce(chain, (words[starts + i] for i in range(self.size)))
        order = np.argsort(hashes)
        starts, group_offsets = starts[order], np.append(
            np.flatnonzero(mark_run_starts(hashes[order])), len(starts)
        )
        for batch in _iter_window_batches(np.arange(len(group_offsets) - 1)):
            keys = self._embedding.keys(
                sliding_window_view(words, self.size)[starts[group_offsets[batch]]]
            ).ravel()
            candidates = np.flatnonzero(self._screen.has(keys))
            left, right = (
                self._keys.searchsorted(keys[candidates], side)
                for side in ("left", "right")
            )
            group_ids = np.repeat(batch[candidates % len(batch)], right - left)
            pairs = np.unique(
                group_ids * len(self._entries)
                + self._windows[concat_ranges(left, right - left)]
            )
            group_ids, window_ids = np.divmod(pairs, len(self._entries))
            group_sizes = group_offsets[group_ids + 1] - group_offsets[group_ids]
            entries = self._entries[np.repeat(window_ids, group_sizes), :2]
            yield from zip(
                starts[concat_ranges(group_offsets[group_ids], group_sizes)].tolist(),
                *entries.T.tolist(),
            )


def _iter_window_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _WINDOW_BATCH_SIZE]
        for start in range(0, len(rows), _WINDOW_BATCH_SIZE)
    )


def _calibrate_embedding(
    windows: np.ndarray, max_edits: np.ndarray, config: SearchConfig
) -> CGKEmbedding:
    """Return the embedding with the fewest walks that meets the target recall on maximally edited sample windows."""
    size = windows.shape[1]
    rng = np.random.default_rng([config.seed, size])
    sample_ids = rng.integers(len(windows), size=_CALIBRATION_COPIES)
    originals = windows[sample_ids]
    edited = _apply_random_edits(windows[sample_ids], max_edits[sample_ids], rng)
    for num_walks in _WALK_COUNTS:
        embedding = CGKEmbedding(size, num_walks, config.sampled_words, rng)
        pairs = zip(_iter_window_batches(originals), _iter_window_batches(edited))
        num_hits = sum(
            (embedding.keys(left) == embedding.keys(right)).any(axis=0).sum()
            for left, right in pairs
        )
        if num_hits >= config.target_recall * _CALIBRATION_COPIES:
            return embedding
    raise ValueError(
        f"{_WALK_COUNTS[-1]} walks miss the target recall; allow fewer edits or sample fewer words"
    )


def _apply_random_edits(
    windows: np.ndarray, edit_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, keeping the window size as if cut from a longer text."""
    num_windows, size = windows.shape
    positions = np.arange(size)
    for step in range(edit_counts.max()):
        edit_pos = rng.integers(size, size=(num_windows, 1))
        shift = rng.integers(-1, 2, size=(num_windows, 1))
        source_idx = np.where(
            (positions == edit_pos) & (shift <= 0),
            size,
            np.where(positions < edit_pos, positions, positions + shift),
        )
        extended = np.hstack(
            [windows, rng.integers(1 << 64, size=(num_windows, 1), dtype=np.uint64)]
        )
        windows = np.where(
            edit_counts[:, None] > step,
            np.take_along_axis(extended, source_idx, axis=1),
            windows,
        )
    return windows


class ItemIndex:
    """An index for approximate item search. Items are identified by their position in ``items``."""

    def __init__(self, items: Tokens, config: SearchConfig) -> None:
        self._search = config
        self._items = np.split(mix64(items.hashes), items.offsets[1:-1])
        self._word_pairs = _BitmapFilter(
            np.concatenate([chain(words[:-1], words[1:]) for words in self._items])
        )
        entries_by_size = defaultdict(list)
        for item_idx, length in enumerate(map(len, self._items)):
            if length >= config.min_words:
                num_parts = -(-length // WINDOW_SIZES[-1])
                size = max(size for size in WINDOW_SIZES if size <= length // num_parts)
                offsets = {
                    *(part * (length // num_parts) for part in range(num_parts)),
                    length - size,
                }
                entries_by_size[size] += [
                    (item_idx, offset, config.max_edits(length) // num_parts)
                    for offset in sorted(offsets)
                ]
        self._tables = [
            _WindowIndex(
                np.array(
                    [
                        self._items[item_idx][start : start + size]
                        for item_idx, start, _ in entries
                    ]
                ),
                np.array(entries),
                config,
            )
            for size, entries in entries_by_size.items()
        ]

    def matches(self, texts: Tokens) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, edits, start, end) for the earliest best match per text and item."""
        words = mix64(texts.hashes)
        for (text_idx, item_idx), spans in self._candidates(
            words, texts.offsets
        ).items():
            passages = (
                find_closest_passage(self._items[item_idx], words, *span)
                for span in _merge_intervals(spans)
            )
            distance, start, end = min(passages)
            if distance <= self._search.max_edits(len(self._items[item_idx])):
                text_offset = texts.origins[text_idx]
                yield text_idx, item_idx, distance, int(
                    texts.starts[start] - text_offset
                ), int(texts.ends[end - 1] - text_offset)

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return candidate word spans around the LSH collisions, keyed by (text index, item index).

        Each edit introduces at most two bigrams that occur in no item. A window with more unseen bigrams than its
        edit budget allows cannot match, so it is pruned before embedding. This saves time without losing recall.
        """
        # A match with deletions is shorter than its window, so the window may extend past the first or last text.
        padding = WINDOW_SIZES[-1]
        words = np.pad(words, padding, constant_values=_PADDING_HASH)
        unseen_cumsum = np.zeros(len(words), np.int32)
        np.cumsum(
            ~self._word_pairs.has(chain(words[:-1], words[1:])), out=unseen_cumsum[1:]
        )
        spans = defaultdict(list)
        boundaries = offsets.tolist()
        for index in self._tables:
            unseen_counts = (
                unseen_cumsum[index.size - 1 :]
                - unseen_cumsum[: len(words) - index.size + 1]
            )
            for start, item_idx, offset in index.collisions(
                words, np.flatnonzero(unseen_counts <= 2 * index.max_edits)
            ):
                item_start = start - padding - offset
                midpoint = start - padding + index.size // 2
                if 0 <= midpoint < boundaries[-1]:
                    text_idx = bisect_right(boundaries, midpoint) - 1
                    length = len(self._items[item_idx])
                    span = max(item_start - length, boundaries[text_idx]), min(
                        item_start + 2 * length, boundaries[text_idx + 1]
                    )
                    spans[text_idx, item_idx].append(span)
        return spans


def _merge_intervals(intervals: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    (merged_start, merged_end), *remaining = sorted(intervals)
    for start, end in remaining:
        if start > merged_end:
            yield merged_start, merged_end
            merged_start = start
        merged_end = max(merged_end, end)
    yield merged_start, merged_end


def find_closest_passage(
    item: np.ndarray, words: np.ndarray, start: int, end: int
) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the passage of ``words[start:end]`` closest to ``item``."""
    pattern = item.tolist()
    text = words[start:end].tolist()
    distance, match_end = _find_best_match_end(pattern, text)
    _, match_length = _find_best_match_end(pattern[::-1], text[:match_end][::-1])
    return distance, start + match_end - match_length, start + match_end


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match, using Myers' bit-vector algorithm (1999).

    Each column of the edit distance matrix is encoded as bitmasks of its positive and negative vertical deltas.
    """
    pattern_masks: dict[int, int] = {}
    for row, word in enumerate(pattern):
        pattern_masks[word] = pattern_masks.get(word, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_or_neg = pattern_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best
