"""Score documents by masked pseudo-log-likelihood: the sum of log P(token | left and right context) over all tokens.

Tokens are case-folded words and runs of punctuation, counted over the whole corpus. The most frequent tokens get
their own id in a window network. The rest share an out-of-vocabulary (OOV) id and split its probability in
proportion to their exact counts, so the model covers every token in the corpus. A bounded vocabulary of counts is
shipped with each task, and tokens outside it are resolved by a join with the full counts table.

Training reads every document. Each task trains a replica of the network on its partition, masking a random
fraction of the tokens, and Spark averages the replicas' parameters after each stage.

Null texts and texts with no tokens get 0 tokens, a log-likelihood of 0 and a null perplexity. Scores depend only on
the text, so ids may be null or duplicated. Unseen tokens are given a count of 1. Texts are never truncated. Other
columns are ignored regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyward.llm.arrays import (
    Tokens,
    UnicodeTokenizer,
    iter_text_chunks,
    reduce_segments,
)
from tallyward.llm.frames import sanitize_text
from tallyward.llm.window_network import NetworkConfig, WindowNetwork
from tallyward.scratch import materialize

MAX_VOCAB_SIZE = 1 << 19

_OOV_ID = 0
_COUNT_BATCH_SIZE = 1 << 22
_PARAMETER_SLICES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch splits the documents into ``stages``, and AdaGrad's ``rate`` decays every stage."""

    epochs: int = 1
    stages: int = 3
    masked_share: float = 0.15
    batch_tokens: int = 1024
    rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens``, by descending ``counts``. The first ``own_ids`` get dedicated ids starting at 1."""

    tokens: np.ndarray
    counts: np.ndarray
    own_ids: int
    shared_count: int


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network, its vocabulary, and a materialized (``token``, ``count``) table for the whole corpus."""

    architecture: NetworkConfig
    parameters: np.ndarray
    lexicon: Vocabulary
    counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    architecture: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
    lexicon_tokens: int = MAX_VOCAB_SIZE,
) -> MaskedLanguageModel:
    """Count tokens and train a model on every ``text``. The parameters vary slightly with the input partitioning."""
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    vocab = _build_vocabulary(counts, lexicon_tokens, architecture.ids - 1)
    frequencies = np.zeros(architecture.ids)
    frequencies[: vocab.own_ids + 1] = [
        vocab.shared_count,
        *vocab.counts[: vocab.own_ids],
    ]
    parameters = WindowNetwork.untrained(
        architecture, frequencies, training.seed
    ).parameters
    for stage in range(training.epochs * training.stages):
        stage_texts = texts.where(
            pmod(xxhash64("text"), lit(training.stages)) == stage % training.stages
        )
        parameters = _train_stage(
            stage_texts, architecture, parameters, vocab, training, stage
        )
    return MaskedLanguageModel(architecture, parameters, vocab, counts)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, log_likelihood (in nats) and pseudo_perplexity for each row of ``docs``."""
    architecture = model.architecture
    parameters = model.parameters
    vocab = model.lexicon

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _VocabularyLookup(vocab)
        network = WindowNetwork(architecture, parameters)
        for batch in batches:
            row_offset = 0
            for tokens, ranks in lookup.read(batch["text"]):
                scores = _score_texts(tokens, ranks, lookup, network)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(
                            row_offset, len(scores["n_tokens"])
                        ),
                        **scores,
                    }
                )
                row_offset += len(scores["n_tokens"])

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    scored = texts.mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, partial double, unlisted array<long>",
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    unmatched_tokens = scored.select("row", explode("unlisted").alias("token"))
    repeated_tokens = unmatched_tokens.join(
        model.counts.where(col("count") > 1), "token"
    )
    corrections = repeated_tokens.groupBy("row").agg(
        F.sum(log("count")).alias("correction")
    )
    log_likelihood = col("partial") + zeroifnull("correction")
    perplexity = exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity")
    corrected = scored.join(corrections, "row", "left")
    return corrected.select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood"), perplexity
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(hash_arrays: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(
            np.concatenate(hash_arrays).view(np.int64), return_counts=True
        )
        return pa.record_batch({"token": tokens, "count": counts})

    tokenizer = UnicodeTokenizer(keep_punctuation=True)
    buffer = []
    for chunk in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        buffer.append(tokenizer.split(chunk).hashes)
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)


def _build_vocabulary(
    counts: DataFrame, max_size: int, num_dedicated_ids: int
) -> Vocabulary:
    """Build the vocabulary using the lowest count cutoff that keeps at most ``max_size`` tokens.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so the histogram is always small enough to collect.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    distinct_counts = histogram["count"].to_numpy()
    tokens_per_count = histogram["tokens"].to_numpy()
    cutoff = int(distinct_counts[tokens_per_count.cumsum() > max_size].max(initial=0))
    vocab_table = (
        counts.where(col("count") > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    frequencies = vocab_table["count"].to_numpy()
    num_dedicated_ids = min(num_dedicated_ids, len(vocab_table))
    # Add one to reserve probability mass for unseen tokens.
    oov_count = (
        int(distinct_counts @ tokens_per_count - frequencies[:num_dedicated_ids].sum())
        + 1
    )
    return Vocabulary(
        vocab_table["token"].to_numpy(), frequencies, num_dedicated_ids, oov_count
    )


class _VocabularyLookup:
    """Maps tokens to vocabulary ranks. Unmatched tokens get rank -1, which indexes a fallback entry in each array."""

    def __init__(self, vocab: Vocabulary) -> None:
        self._splitter = UnicodeTokenizer(keep_punctuation=True)
        self._ranks = pd.Index(vocab.tokens)
        self.ids = np.full(len(vocab.tokens) + 1, _OOV_ID, np.int32)
        self.ids[: vocab.own_ids] = np.arange(1, vocab.own_ids + 1)
        oov_fractions = np.append(vocab.counts, 1) / vocab.shared_count
        self.log_shares = np.where(self.ids == _OOV_ID, np.log(oov_fractions), 0)

    def read(self, texts: pa.Array) -> Iterator[tuple[Tokens, np.ndarray]]:
        for chunk in iter_text_chunks(texts):
            tokens = self._splitter.split(chunk)
            yield tokens, self._ranks.get_indexer(tokens.hashes.view(np.int64))


def _score_texts(
    tokens: Tokens, ranks: np.ndarray, lookup: _VocabularyLookup, network: WindowNetwork
) -> dict:
    """Return each text's token count, partial log-likelihood and tokens missing from the vocabulary.

    The partial log-likelihood assumes a corpus count of 1 for every missing token.
    """
    ids = lookup.ids[ranks]
    context_ids = network.architecture.neighbours(ids, tokens.offsets, slice(None))
    log_probs = network.log_probabilities(context_ids, ids) + lookup.log_shares[ranks]
    unmatched_positions = np.flatnonzero(ranks < 0)
    unmatched_offsets = unmatched_positions.searchsorted(tokens.offsets).astype(
        np.int32
    )
    return {
        "n_tokens": np.diff(tokens.offsets),
        "partial": reduce_segments(np.add, log_probs, tokens.offsets),
        "unlisted": pa.ListArray.from_arrays(
            unmatched_offsets, tokens.hashes[unmatched_positions].view(np.int64)
        ),
    }


def _train_stage(
    texts: DataFrame,
    architecture: NetworkConfig,
    parameters: np.ndarray,
    vocab: Vocabulary,
    training: TrainingConfig,
    stage: int,
) -> np.ndarray:
    """Train one replica per partition and return the mean of their parameters, weighted by masked token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _VocabularyLookup(vocab)
        network = WindowNetwork(architecture, parameters.copy())
        rng = np.random.default_rng(
            [training.seed, stage, TaskContext.get().partitionId()]
        )
        squared_grad_sums = np.ones_like(parameters)
        learning_rate = training.rate / (1 + stage) ** 0.5
        num_masked = 0
        for tokens, ranks in (
            chunk for batch in batches for chunk in lookup.read(batch["text"])
        ):
            masked_positions = rng.permutation(
                np.flatnonzero(rng.random(len(ranks)) < training.masked_share)
            )
            ids = lookup.ids[ranks]
            num_masked = num_masked + len(masked_positions)
            context_ids = architecture.neighbours(ids, tokens.offsets, masked_positions)
            for start in range(0, len(masked_positions), training.batch_tokens):
                minibatch = slice(start, start + training.batch_tokens)
                gradient = network.gradient(
                    context_ids[minibatch], ids[masked_positions[minibatch]]
                )
                squared_grad_sums += gradient * gradient
                network.parameters -= (
                    learning_rate * gradient / np.sqrt(squared_grad_sums)
                )
        if num_masked:
            slices = [
                part.tobytes()
                for part in np.array_split(network.parameters, _PARAMETER_SLICES)
            ]
            yield pa.record_batch(
                {
                    "slice": np.arange(len(slices)),
                    "weight": [num_masked] * len(slices),
                    "values": slices,
                }
            )

    replica_slices = texts.mapInArrow(
        train_partition, "slice long, weight long, values binary"
    )
    mean_slices = sorted(
        replica_slices.repartition("slice")
        .mapInArrow(_average_slices, "slice long, values binary")
        .collect()
    )
    return (
        np.concatenate(
            [np.frombuffer(row["values"], np.float32) for row in mean_slices]
        )
        if mean_slices
        else parameters
    )


def _average_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the weighted mean of each parameter slice. Running sums keep memory independent of the replica count."""
    sums, weights = {}, {}
    for batch in batches:
        for slice_id, weight, values in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            sums[slice_id] = (
                sums.get(slice_id, 0)
                + np.frombuffer(values, np.float32).astype(np.float64) * weight
            )
            weights[slice_id] = weights.get(slice_id, 0) + weight
    for slice_id, total in sums.items():
        yield pa.record_batch(
            {
                "slice": [slice_id],
                "values": [(total / weights[slice_id]).astype(np.float32).tobytes()],
            }
        )
