"""Shingle sets and parity sketches for the task-local part of the similarity join.

A sketch is an array of blocks. Each shingle is hashed to one block and XORed into it, so two sketches differ only
in blocks where their sets differ. Blocks have two representations: the XOR of the full hashes identifies the block's
contents and serves as the join key, while the XOR of one bit per shingle gives a Hamming distance that is a lower
bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallyward.llm.arrays import (
    chain,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    mark_run_starts,
    mix64,
    tokenize_whitespace,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``shingle_words``) and minimum Jaccard similarity (``percent``) for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage lies between 1 and 100"
            )

    def max_difference(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between matching sets, given the size of the smaller one."""
        return smaller_size * (100 - self.percent) // self.percent

    def blocks(self, band: np.ndarray) -> np.ndarray:
        """Return the number of sketch blocks for a size band: the pigeonhole bound plus a margin of 25% and 3 blocks."""
        return self.max_difference(1 << band) * 5 // 4 + 3


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set ``i`` is the sorted, distinct 64-bit hashes ``shingles[offsets[i]:offsets[i + 1]]``."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> ShingleSets:
        """Build the set of ``width``-word shingles for each text.

        A text with fewer than ``width`` words becomes a single shingle. A text with no words gives an empty set.
        """
        words = tokenize_whitespace(texts)
        word_counts = np.diff(words.offsets)
        padded_offsets = words.offsets + np.arange(len(words.offsets)) * (width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
        hashes = padded[: padded_offsets[-1]]
        for shift in range(1, width):
            hashes = chain(hashes, padded[shift : padded_offsets[-1] + shift])
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        shingles = mix64(hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = mark_run_starts(shingles)
        distinct_mask[offsets[:-1][shingle_counts > 0]] = True
        return cls(
            shingles[distinct_mask],
            lengths_to_offsets(
                reduce_segments(np.add, distinct_mask, offsets, np.int64)
            ),
        )

    @classmethod
    def joined(cls, parts: Sequence[ShingleSets]) -> ShingleSets:
        shingles, sizes = zip(*((part.shingles, part.sizes) for part in parts))
        return cls(np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.shingles[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        return ShingleSets(
            self.shingles[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
        sums = [
            reduce_segments(np.add, hashes, self.offsets)
            for hashes in (self.shingles, mix64(self.shingles))
        ]
        return [pair.tobytes() for pair in np.column_stack(sums)]

    def block_keys(self, bands: np.ndarray, block_counts: np.ndarray) -> np.ndarray:
        """Return the join key for every block of every set, in order. Keys also hash in the block's band and position."""
        position_hashes = mix64(concat_ranges(bands << 40, block_counts))
        return (self._xor_by_block(self.shingles, block_counts) ^ position_hashes).view(
            np.int64
        )

    def bit_sketches(self, num_blocks: int) -> np.ndarray:
        """Return one row of ``num_blocks`` 64-bit words per set, with one bit flipped for each shingle."""
        bits = np.uint64(1) << (self.shingles & np.uint64(63))
        return self._xor_by_block(bits, np.full(len(self.sizes), num_blocks)).reshape(
            -1, num_blocks
        )

    def _xor_by_block(self, values: np.ndarray, block_counts: np.ndarray) -> np.ndarray:
        # Shingles are sorted and assigned to blocks by their high bits, so each block's shingles are contiguous.
        set_ids = offsets_to_segment_ids(self.offsets)
        block_offsets = lengths_to_offsets(block_counts)
        block_ids = block_offsets[set_ids] + (
            (self.shingles >> 33).view(np.int64) * block_counts[set_ids] >> 31
        )
        run_starts = np.flatnonzero(mark_run_starts(block_ids))
        result = np.zeros(block_offsets[-1], np.uint64)
        result[block_ids[run_starts]] = np.bitwise_xor.reduceat(values, run_starts)
        return result


def get_size_band(size: np.ndarray) -> np.ndarray:
    """Return the band ``b`` for each size, such that ``2 ** (b - 1) < size <= 2 ** b``."""
    return np.frexp(np.maximum(size - 1, 0))[1].astype(np.int64)


def sketch_texts(
    texts: Sequence[bytes], similarity: SimilarityConfig
) -> dict[str, np.ndarray | list[bytes]]:
    """Sketch each text once per size band in which it could match a set of equal or smaller size.

    ``text`` is the index of the input text, and ``is_home`` marks its own band. The ``keys`` of entry ``i`` start at
    ``key_offsets[i]``. Any matching set shares more than ``spare`` of those keys.
    """
    sets = ShingleSets.of(texts, similarity.shingle_words)
    home_bands = get_size_band(sets.sizes)
    min_bands = get_size_band(-(-sets.sizes * similarity.percent // 100))
    text_indices = offsets_to_segment_ids(
        lengths_to_offsets(home_bands - min_bands + 1)
    )
    bands = concat_ranges(min_bands, home_bands - min_bands + 1)
    sizes = sets.sizes[text_indices]
    fingerprints = sets.fingerprints()
    block_counts = np.where(sizes > 0, similarity.blocks(bands), 0)
    return {
        "text": text_indices,
        "n_shingles": sizes,
        "fingerprint": [fingerprints[index] for index in text_indices],
        "band": bands,
        "is_home": bands == home_bands[text_indices],
        "spare": block_counts
        - similarity.max_difference(np.minimum(sizes, 1 << bands))
        - 1,
        "keys": sets.take(text_indices).block_keys(bands, block_counts),
        "key_offsets": lengths_to_offsets(block_counts),
    }


def iter_verified_pairs(
    sets: ShingleSets,
    component_ids: np.ndarray,
    is_left: np.ndarray,
    similarity: SimilarityConfig,
    *,
    forest_only: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the matching pairs of sets with different ``component_ids``, along with their Jaccard similarity.

    If ``is_left`` is false for any set, only left-right pairs are compared. With ``forest_only``, each match merges
    two components, whose sets are not compared again. The result is then a spanning forest with the same connectivity
    as the full set of matches, and a cluster of near-duplicates needs only one comparison per member.
    """
    sizes = sets.sizes
    component_ids = component_ids.copy()
    sketches = sets.bit_sketches(int(similarity.max_difference(int(sizes.mean()))) + 4)
    right_indices = np.flatnonzero(~is_left)
    for left in np.flatnonzero(is_left):
        candidates = (
            right_indices if len(right_indices) else np.arange(left + 1, len(sizes))
        )
        candidates = candidates[component_ids[candidates] != component_ids[left]]
        max_distances = (
            (sizes[candidates] + sizes[left])
            * (100 - similarity.percent)
            // (100 + similarity.percent)
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        for right in candidates[distances <= max_distances]:
            if component_ids[right] == component_ids[left]:
                continue
            intersection_size = _overlap(sets[left], sets[right])
            union_size = sizes[left] + sizes[right] - intersection_size
            if (
                intersection_size
                and 100 * intersection_size >= similarity.percent * union_size
            ):
                yield left, right, intersection_size / union_size
                if forest_only:
                    component_ids[component_ids == component_ids[right]] = (
                        component_ids[left]
                    )


def _overlap(first: np.ndarray, second: np.ndarray) -> int:
    return len(np.intersect1d(first, second, assume_unique=True))
