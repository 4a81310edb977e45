"""Document quality classifier: a factorisation machine (Rendle, 2010) over words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot product of two latent
vectors. This lets a feature such as the symbol ratio have different effects in short and long texts. The sum over
all pairs is computed as (square of the sum - sum of the squares) / 2, so scoring runs in linear time.

The model is trained on a bounded sample of the labelled rows. Scoring reads each text in full and needs no shuffle.

Null text is scored as an empty string, and null metadata is a separate category. Labels with a null id or quality
are skipped, and multiple labels for a document are averaged. With no labels, every score is 0.5. Duplicate rows get
the same score, and there is no limit on text length. Other columns are preserved unless an output column has the same
name, and empty input produces empty output.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

from tallyward.llm.arrays import (
    chain,
    iter_text_chunks,
    mark_run_starts,
    tokenize_whitespace,
)
from tallyward.llm.frames import sanitize_text
from tallyward.operators.relational import get_top_n_per_key, semi_join
from tallyward.scratch import materialize

MAX_TRAINING_ROWS = 20_000

_WORD_BITS, _METADATA_SLOTS = 15, 1 << 10

# Byte classes: lowercase, uppercase, digits, sentence punctuation, other symbols, spaces/tabs, newlines and non-ASCII.
_SENTENCE_MARKS = ".,;:'\"()?-"
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_MARKS.encode(),
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))).encode(),
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_CLASS_OF_BYTE = np.array(
    [[value in members for members in _BYTE_CLASSES] for value in range(256)],
    np.float64,
)

# Each statistic is interpolated between its two nearest knots, so the model can learn a piecewise linear effect.
_STATISTICS, _KNOTS = len(_BYTE_CLASSES) + 8, 11
_STATISTICS_OFFSET = 1 << _WORD_BITS
_METADATA_OFFSET = _STATISTICS_OFFSET + _STATISTICS * _KNOTS
_NUM_FEATURES = _METADATA_OFFSET + _METADATA_SLOTS

# Sparse feature vector for one document, as (indices, values).
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier. Row ``i`` of ``parameters`` holds feature ``i``'s linear weight, then its latent vector."""

    parameters: np.ndarray

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        return _predict(self.parameters.take(indices, axis=0), values)[0]

    @classmethod
    def fit(
        cls,
        examples: Sequence[Features],
        targets: Sequence[float],
        num_features: int = _NUM_FEATURES,
        rank: int = 8,
        epochs: int = 3,
        min_steps: int = 5_000,
        learning_rate: float = 0.15,
        weight_decay: float = 2e-4,
        seed: int = 0,
    ) -> FactorisationMachine:
        """Minimise logistic loss with AdaGrad for ``epochs`` passes, or more if needed to reach ``min_steps``."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros((num_features, 1 + rank), np.float32)
        if not examples:
            return cls(parameters)
        parameters[:, 1:] = rng.normal(0, 0.02, (num_features, rank))
        squared_grad_sums = np.full(num_features, 0.1, np.float32)
        for _ in range(max(epochs, -(-min_steps // len(examples)))):
            for example_index in rng.permutation(len(examples)):
                indices, values = examples[example_index]
                active_params = parameters.take(indices, axis=0)
                probability, terms, sums = _predict(active_params, values)
                grad_factors = sums - terms
                grad_factors[:, 0] = 1
                linear_grads = (probability - targets[example_index]) * values
                squared_grad_sums[indices] = updated_sums = (
                    squared_grad_sums.take(indices) + linear_grads * linear_grads
                )
                step_sizes = learning_rate / np.sqrt(updated_sums)
                parameters[indices] = (
                    active_params * (1 - weight_decay * step_sizes)[:, None]
                    - grad_factors * (linear_grads * step_sizes)[:, None]
                )
        return cls(parameters)


def _predict(
    active_params: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    terms = active_params * values[:, None]
    sums = values @ active_params
    interactions = (
        sums[1:] @ sums[1:] - np.vdot(terms, terms) + terms[:, 0] @ terms[:, 0]
    ) / 2
    return float(0.5 + 0.5 * np.tanh(float(sums[0] + interactions) / 2)), terms, sums


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the categorical ``metadata`` expressions used to train it."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is high quality."""
        classifier = self.machine

        @arrow_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                [
                    classifier.probability(*features)
                    for features in _featurize(texts, metadata)
                ],
                pa.float64(),
            )

        return quality_score(sanitize_text(), _hash_metadata(self.metadata))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train on ``labels.quality`` (0 or 1) using at most ``max_training_rows`` documents, sampled by id hash."""
    valid_labels = semi_join(labels.filter(col("quality").isNotNull()), docs, "doc_id")
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
    sample = materialize(
        targets.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    )
    inputs = docs.select(
        "doc_id", sanitize_text().alias("text"), _hash_metadata(metadata).alias("slots")
    )

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values = zip(*_featurize(batch["text"], batch["slots"]))
            serialized = {
                "indices": [
                    doc_indices.astype(np.uint16).tobytes() for doc_indices in indices
                ],
                "values": [doc_values.tobytes() for doc_values in values],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "target": batch["target"],
                    **serialized,
                }
            )

    training_docs = inputs.join(broadcast(sample), "doc_id")
    featurized = training_docs.mapInArrow(
        featurize_partition, "doc_id long, target double, indices binary, values binary"
    )
    rows = sorted(
        get_top_n_per_key(
            featurized, ["doc_id"], ["indices", "values"], 1, "version"
        ).collect()
    )
    examples = [
        (
            np.frombuffer(row["indices"], np.uint16),
            np.frombuffer(row["values"], np.float32),
        )
        for row in rows
    ]
    return QualityModel(
        FactorisationMachine.fit(examples, [row["target"] for row in rows]), metadata
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, a quality score between 0 and 1."""
    return docs.withColumn("score", model.score())


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with the schema unchanged."""
    return docs.filter(model.score() >= threshold)


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(index), column.cast("string"))
        for index, column in enumerate(metadata)
    )
    return array_distinct(
        array(*(pmod(hash_col, lit(_METADATA_SLOTS)) for hash_col in hashes)).cast(
            "array<int>"
        )
    )


def _featurize(texts: pa.Array, metadata: pa.Array) -> Iterator[Features]:
    metadata_slots = iter(metadata.to_pylist())
    for chunk in iter_text_chunks(texts):
        words = tokenize_whitespace(chunk)
        word_lengths = words.ends - words.starts
        for text, start, end in zip(
            chunk, words.offsets[:-1].tolist(), words.offsets[1:].tolist()
        ):
            yield _extract_features(
                text,
                words.hashes[start:end],
                word_lengths[start:end],
                next(metadata_slots),
            )


def _extract_features(
    text: bytes,
    word_hashes: np.ndarray,
    word_lengths: np.ndarray,
    metadata_slots: list[int],
) -> Features:
    buckets, bucket_counts = np.unique(
        (word_hashes >> 64 - _WORD_BITS).astype(np.int32), return_counts=True
    )
    knots, fractions = np.divmod(
        np.sqrt(
            _compute_text_statistics(
                text, word_hashes, word_lengths, bucket_counts
            ).clip(0, 0.999)
        )
        * (_KNOTS - 1),
        1,
    )
    knots = knots.astype(np.int64) + np.arange(
        _STATISTICS_OFFSET, _METADATA_OFFSET, _KNOTS
    )
    indices = np.concatenate(
        [
            buckets,
            knots,
            knots + 1,
            np.array(metadata_slots, np.int64) + _METADATA_OFFSET,
        ]
    )
    values = np.concatenate(
        [
            np.sqrt(bucket_counts / max(len(word_hashes), 1)),
            1 - fractions,
            fractions,
            np.ones(len(metadata_slots)),
        ]
    )
    return indices, values.astype(np.float32)


def _compute_text_statistics(
    text: bytes,
    word_hashes: np.ndarray,
    word_lengths: np.ndarray,
    bucket_counts: np.ndarray,
) -> np.ndarray:
    """Return byte class ratios, then length and line statistics, then repetition ratios, each scaled to roughly [0, 1]."""
    num_words = max(len(word_hashes), 1)
    lines = [line for line in text.split(b"\n") if line]
    trigrams = np.sort(
        chain(chain(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:])
    )
    byte_class_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CLASS_OF_BYTE
        / max(len(text), 1)
    )
    return np.array(
        [
            *byte_class_ratios,
            (np.log2(1 + len(word_hashes)) / 16) ** 2,
            (word_lengths.sum() / num_words / 16) ** 2,
            np.count_nonzero(word_lengths <= 3) / num_words,
            sum(not line.endswith((b".", b"?", b"!", b'"')) for line in lines)
            / (len(lines) + 1),
            (bucket_counts.max(initial=1) - 1) / num_words,
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / num_words,
            np.count_nonzero(~mark_run_starts(trigrams)) / num_words,
            (len(lines) - len(set(lines))) / max(len(lines), 1),
        ]
    )
