"""Language identification for texts that may mix languages.

A word is a run of letters in a single script. The script limits the candidates to the languages that use it, and
each candidate scores the word by its character n-gram frequencies. The Viterbi algorithm then finds the label
sequence with the highest total score, subject to a penalty for each language switch.

Training counts the n-grams of labelled texts per task and aggregates them in Spark. Prediction needs no shuffle.

Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model is empty. Training
ignores rows with a null language and does not deduplicate rows. If no language uses a script, all languages are
candidates for it. Ties go to the language that sorts first. Texts are never truncated. Other columns are preserved
unless they share a name with a result column, and empty input produces an empty result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tallyward.llm.arrays import (
    all_characters,
    build_case_fold_table,
    decode_code_points,
    iter_text_chunks,
    reduce_segments,
    mark_run_starts,
)
from tallyward.llm.frames import pack_rows, unpack_rows, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Inclusive code point ranges of each script's Unicode blocks. All other letters are treated as one extra script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_GRAM_BITS, _ORDERS = 16, 3
_NUM_NGRAM_BUCKETS = 1 << _GRAM_BITS

# Scores are fixed-point integers with this many units per nat, so path comparisons are exact.
_LOG_PROB_SCALE = 64
_EXCLUDED_SCORE = -(1 << 40)
_LANE_WORDS = 128

_SPAN_ARROW_TYPE = pa.struct(
    [("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_PREDICTION_ARROW_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(_SPAN_ARROW_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[language, ngram]`` holds scaled log-probabilities; ``writes[script, language]`` is the candidate mask."""

    languages: Sequence[str]
    weights: np.ndarray
    writes: np.ndarray


def train_language_model(
    docs: DataFrame, min_script_share: float = 0.05
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.

    A language is a candidate for each script that accounts for at least ``min_script_share`` of its letters.
    """
    labelled = docs.filter(col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    language_ids = {language: index for index, language in enumerate(languages)}
    num_features = _NUM_NGRAM_BUCKETS + _NUM_SCRIPTS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _NgramExtractor()
        counts = np.zeros(len(language_ids) * num_features, np.int64)
        for batch in batches:
            labels = iter(batch["lang"].to_pylist())
            for chunk in iter_text_chunks(batch["text"]):
                letters = extractor.read(chunk)
                row_offsets = np.repeat(
                    [language_ids[next(labels)] * num_features for _ in chunk],
                    np.diff(letters.offsets),
                )
                for feature_ids in (
                    *letters.grams,
                    letters.scripts.astype(np.int64) + _NUM_NGRAM_BUCKETS,
                ):
                    np.add.at(counts, row_offsets + feature_ids, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = labelled.select("lang", sanitize_text().alias("text")).mapInArrow(
        count_features, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), num_features))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    ngram_counts = counts[:, :_NUM_NGRAM_BUCKETS]
    script_counts = counts[:, _NUM_NGRAM_BUCKETS:]
    ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    # Smooth with the mean distribution over all languages so that one unseen n-gram cannot rule a language out.
    smoothed = (
        0.99 * ngram_probs
        + 0.01 * ngram_probs.sum(axis=0) / max(len(languages), 1)
        + 0.01 / _NUM_NGRAM_BUCKETS
    )
    candidate_mask = (
        script_counts
        >= np.maximum(min_script_share * script_counts.sum(axis=1, keepdims=True), 1)
    ).T
    candidate_mask[~candidate_mask.any(axis=1)] = True
    return LanguageModel(
        languages,
        np.round(np.log(smoothed) * _LOG_PROB_SCALE / _ORDERS).astype(np.int16),
        candidate_mask,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or replace the columns lang_pred, score and ``spans`` (lang, start and end in code points, end exclusive).

    ``lang_pred`` is the language whose spans contain the most letters. ``score`` is its fraction of the letters times
    its posterior probability on those spans. ``switch_penalty`` is the cost of a language switch, in nats.
    """

    @arrow_udf(
        "lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>"
    )
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = _NgramExtractor()
        penalty = round(switch_penalty * _LOG_PROB_SCALE)
        for texts in batches:
            predictions = (
                _predict(extractor.read(chunk), model, penalty)
                for chunk in iter_text_chunks(texts)
            )
            yield pa.array(
                [prediction for chunk in predictions for prediction in chunk],
                _PREDICTION_ARROW_TYPE,
            )

    packed = pack_rows(docs).withColumn(
        "found", predict_batches(sanitize_text("row.text"))
    )
    return unpack_rows(packed.select("row", "found.*"), *_PREDICTION_ARROW_TYPE.names)


@dataclass(frozen=True)
class _LetterBatch:
    """Letters and combining marks for a batch of texts. Text ``i`` occupies ``offsets[i]:offsets[i + 1]``."""

    positions: np.ndarray
    is_letter: np.ndarray
    scripts: np.ndarray
    grams: Sequence[np.ndarray]
    offsets: np.ndarray
    origins: np.ndarray


class _NgramExtractor:
    def __init__(self) -> None:
        self._is_letter = np.strings.isalpha(all_characters())
        is_word_char = self._is_letter.copy()
        is_word_char[
            [
                code_point
                for code_point in range(0x3100)
                if unicodedata.category(chr(code_point))[0] == "M"
            ]
        ] = True
        self._scripts = np.full(len(is_word_char), _NUM_SCRIPTS - 1, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                self._scripts[first : last + 1] = script_id
        self._folded = build_case_fold_table() * is_word_char

    def read(self, texts: Sequence[bytes]) -> _LetterBatch:
        """Extract three hashed n-grams per letter: its unigram, the bigram ending at it and the trigram around it."""
        code_points, text_offsets = decode_code_points(texts)
        case_folded = self._folded.take(code_points)
        positions = np.flatnonzero(case_folded > 0)
        hashes = np.zeros(len(positions), np.uint32)
        ngrams = []
        for shift in (0, -1, 1):
            hashes = (
                (hashes >> 7) + case_folded.take(positions + shift) + 1
            ) * np.uint32(0x9E3779B1)
            ngrams.append((hashes >> 32 - _GRAM_BITS).astype(np.int64))
        code_points = code_points.take(positions)
        offsets = positions.searchsorted(text_offsets)
        return _LetterBatch(
            positions,
            self._is_letter.take(code_points),
            self._scripts.take(code_points),
            ngrams,
            offsets,
            text_offsets,
        )


def _predict(
    letters: _LetterBatch, model: LanguageModel, penalty: int
) -> Iterator[tuple[str, float, list[tuple]]]:
    if not model.languages or not len(letters.positions):
        yield from [(UNDETERMINED, 0.0, [])] * (len(letters.offsets) - 1)
        return
    is_word_start = mark_run_starts(
        letters.positions - np.arange(len(letters.positions))
    ) | mark_run_starts(letters.scripts)
    word_offsets = np.append(np.flatnonzero(is_word_start), len(is_word_start))
    text_word_offsets = word_offsets.searchsorted(letters.offsets)
    scores = _score_words(letters, word_offsets[:-1], model)
    labels = viterbi_decode(scores, text_word_offsets, penalty)

    span_offsets = np.union1d(
        np.flatnonzero(mark_run_starts(labels)), text_word_offsets
    )
    span_labels = labels[span_offsets[:-1]]
    span_scores = np.add.reduceat(scores, span_offsets[:-1], dtype=np.float64)
    span_letter_counts = reduce_segments(
        np.add, letters.is_letter, word_offsets[span_offsets], np.int64
    )
    starts = letters.positions[word_offsets[span_offsets[:-1]]]
    ends = letters.positions[word_offsets[span_offsets[1:]] - 1] + 1
    text_span_offsets = span_offsets.searchsorted(text_word_offsets)
    for text_start, span_slice in zip(
        letters.origins, map(slice, text_span_offsets[:-1], text_span_offsets[1:])
    ):
        letter_counts = np.bincount(
            span_labels[span_slice], span_letter_counts[span_slice]
        )
        if not letter_counts.any():
            yield UNDETERMINED, 0.0, []
            continue
        top_label = letter_counts.argmax()
        log_likelihoods = (
            span_scores[span_slice][span_labels[span_slice] == top_label].sum(axis=0)
            / _LOG_PROB_SCALE
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
        span_languages = [model.languages[label] for label in span_labels[span_slice]]
        spans = list(
            zip(
                span_languages,
                (starts[span_slice] - text_start).tolist(),
                (ends[span_slice] - text_start).tolist(),
            )
        )
        yield model.languages[top_label], letter_counts[
            top_label
        ] / letter_counts.sum() * likelihoods[top_label] / likelihoods.sum(), spans


def _score_words(
    letters: _LetterBatch, word_starts: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Score each word in each language. ``word_starts`` holds the index of each word's first letter."""
    letter_scores = (
        sum(weights.take(ngrams) for ngrams in letters.grams)
        for weights in model.weights
    )
    scores = np.column_stack(
        [
            np.add.reduceat(lang_scores, word_starts, dtype=np.int64)
            for lang_scores in letter_scores
        ]
    )
    return np.where(
        model.writes.take(letters.scripts[word_starts], axis=0), scores, _EXCLUDED_SCORE
    )


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Label concatenated sequences to maximize the total ``scores[word, label]`` minus ``penalty`` per switch."""
    num_words, num_labels = scores.shape
    gaps = _compute_path_score_gaps(
        scores, offsets[:-1][offsets[:-1] < num_words], penalty
    )
    # A path switches to a label if, at the previous word, that label trailed the best path by more than the penalty.
    switch_points = np.flatnonzero(
        np.hstack([np.ones((num_labels, 1), bool), gaps[:, :-1] < -penalty])
    )
    start_labels = np.full(num_words, -1)
    start = offsets[:-1]
    end = offsets[1:]
    while (unfinished := end > start).any():
        start, end = start[unfinished], end[unfinished]
        label = gaps[:, end - 1].argmax(axis=0)
        end = np.maximum(
            switch_points[switch_points.searchsorted(label * num_words + end) - 1]
            - label * num_words,
            start,
        )
        start_labels[end] = label
    span_starts = np.flatnonzero(start_labels >= 0)
    return np.repeat(start_labels[span_starts], np.diff(span_starts, append=num_words))


def _compute_path_score_gaps(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """For each label and word, return the score of the best path ending there relative to the best over all labels.

    Words are split into lanes for vectorized processing. Each lane starts from an estimated state and is recomputed
    until that state matches the end of the previous lane. Gaps quickly become independent of the initial state, so
    this usually converges in two passes, and the result is exact.
    """
    num_words, num_labels = scores.shape
    num_lanes = -(-num_words // _LANE_WORDS)
    emissions = np.zeros((num_labels, num_lanes * _LANE_WORDS), np.int64)
    floors = np.full(num_lanes * _LANE_WORDS, -penalty)
    emissions[:, :num_words], floors[sequence_starts] = scores.T, 0
    emissions = emissions.reshape(num_labels, num_lanes, -1).transpose(2, 0, 1)
    floors = floors.reshape(num_lanes, -1).T
    gaps = np.empty(emissions.shape, np.int64)
    initial_gaps = np.zeros((num_labels, num_lanes), np.int64)
    pending = np.arange(num_lanes)
    while len(pending):
        prev_gaps = initial_gaps[:, pending]
        lane_scores = emissions.take(pending, axis=2)
        for step_scores, floor in zip(lane_scores, floors.take(pending, axis=1)):
            step_scores += np.maximum(prev_gaps, floor)
            step_scores -= step_scores.max(axis=0)
            prev_gaps = step_scores
        gaps[:, :, pending] = lane_scores
        boundary_gaps = np.maximum(gaps[-1, :, :-1], -penalty)
        pending = np.flatnonzero((boundary_gaps != initial_gaps[:, 1:]).any(axis=0)) + 1
        initial_gaps[:, 1:] = boundary_gaps
    return gaps.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
