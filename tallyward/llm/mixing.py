"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional
to size", 1997).

A word budget is split across sources by weight. Each source first contributes as many full copies of its documents
as fit within its target. The remainder is sampled without replacement. Each document's inclusion probability is
proportional to its measure, and documents whose probability reaches 1 are always included. The others are ranked by
their random odds divided by their inclusion odds. The sample size is fixed in words: the sample is the prefix of the
ranking whose total is closest to the target, so it is off by at most half a document.

No source is ever sorted in a single task. Word counts are aggregated per rank bin, and only the bin containing the
target is sorted. This yields one rank cutoff per source, which is then applied to each document independently.

Null text has no words, and a document without words is never selected. A null source is treated as a separate source.
Sources with a null or zero weight contribute nothing. Rows with the same id and text get the same random draw, so
they are selected or skipped together. Documents are never truncated. Other columns are preserved unless they share a
name with a result column, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyward.llm.frames import unpack_rows, sanitize_text
from tallyward.operators.running import (
    detect_hot_groups,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from tallyward.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Measures are quantized in steps of about 9% between 2**-64 and 2**64, so a source has at most 1,025 distinct values.
_STEPS_PER_DOUBLING, _LARGEST_EXPONENT = 8, 64

_RESULT_COLUMNS = ("size", "source_size", "target", "inclusion", "copies", "taken")


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        hot_groups = detect_hot_groups(sources)
        numbered = with_running_aggregates(
            flagged,
            [],
            ["unnamed", "source"],
            hot=hot_groups,
            before=sum_before(lit(1)),
        )
        weight_index = (coalesce("before", lit(0)) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            get(lit([float(weight) for weight in weights]), weight_index).alias(
                "weight"
            ),
        )

    return assign_weights


def word_count(text: Column | str = "text") -> Column:
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def uniform_draw(seed: int) -> Column:
    """Return a uniform draw in (0, 1) per document. It is hash-based, so it is stable across reruns and task retries."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", sanitize_text()), 12) + 0.5
    ) / float(1 << 52)


def allocate_copies(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 2,
    measure: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row go into the mix. ``docs`` must have doc_id, text and source columns.

    The sources share ``budget`` times the total word count. Each is capped at ``max_copies`` times its own word count,
    and any shortfall is redistributed to the others. ``measure`` is the per-document sampling weight. It defaults to
    the word count; a quality score also works, and a constant gives equal probabilities. Null and non-positive
    measures are treated as nearly zero.

    Adds or replaces size, source_size and target (all in words), ``inclusion`` (the probability of one copy beyond
    the full copies), ``copies`` and ``taken`` (words contributed). The result is deterministic for a given ``seed``.
    """
    packed = docs.select(
        struct("*").alias("row"),
        "source",
        word_count().alias("size"),
        uniform_draw(seed).alias("uniform"),
        (lit(None) if measure is None else measure).cast("double").alias("measure"),
    ).withColumn(
        "measure", _quantize_log_scale(col("size" if measure is None else "measure"))
    )
    doc_stats = materialize(packed.drop("row"))
    measure_stats = doc_stats.groupBy("source", "measure").agg(
        F.sum("size").alias("words"), count("*").alias("documents")
    )
    measure_stats = materialize(measure_stats)
    sources = measure_stats.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        ceil(sqrt(F.sum("documents"))).alias("bins"),
    )
    sampling_params = materialize(
        _with_sampling_params(
            _with_source_targets(weighting(sources), budget, max_copies), measure_stats
        )
    )
    sampling_plans = materialize(
        _join_on_source(
            sampling_params,
            _compute_rank_cutoffs(_with_sampling_rank(doc_stats, sampling_params)),
        )
    )
    is_sampled = (col("inclusion") > 0) & (col("rank") <= col("cut_off"))
    copies = when(
        col("size") > 0, col("whole_copies") + when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    allocations = _with_sampling_rank(packed, sampling_plans).withColumn(
        "copies", copies.cast("int")
    )
    return unpack_rows(
        allocations.withColumn("taken", col("copies") * col("size")), *_RESULT_COLUMNS
    )


def mix_corpus(
    docs: DataFrame,
    weighting: Weighting,
    measure: Column | None = None,
    **sampling_options: float,
) -> DataFrame:
    """Repeat each row as allocated by ``allocate_copies``, adding or replacing a 1-based ``copy`` column."""
    original = struct("*").alias("original")
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        original,
        *([] if measure is None else [measure.alias("measure")]),
    )
    allocations = allocate_copies(
        packed,
        weighting,
        measure=None if measure is None else col("measure"),
        **sampling_options,
    )
    copies = allocations.select(
        col("original").alias("row"), posexplode(array_repeat(lit(0), "copies"))
    )
    return unpack_rows(copies.withColumn("copy", col("pos") + 1), "copy")


def _quantize_log_scale(measure: Column) -> Column:
    exponent = greatest(
        log2(nanvl(measure.cast("double"), lit(0.0))), lit(-_LARGEST_EXPONENT)
    )
    steps = F.round(least(exponent, lit(_LARGEST_EXPONENT)) * _STEPS_PER_DOUBLING)
    return F.pow(lit(2.0), steps / _STEPS_PER_DOUBLING)


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    lookup = lookup.withColumnRenamed("source", "of_source")
    return df.join(lookup, col("source").eqNullSafe(col("of_source")), "left").drop(
        "of_source"
    )


def _with_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common scale factor, capped at its limit.

    Sources saturate in order of limit / weight. Assuming that a prefix of them is saturated gives a candidate scale
    from the remaining weights. Every incorrect candidate is an underestimate, so the true scale is their maximum and
    the excess does not need to be redistributed iteratively.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(
        sources.withColumns(
            {"weight": weight, "limit": col("source_size") * max_copies}
        )
    )
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter(col("weight") > 0).withColumn(
        "full_at", col("limit") / col("weight")
    )
    running_totals = with_running_aggregates(
        weighted,
        [],
        ["full_at", "source"],
        hot=detect_hot_groups(sources),
        given=sum_before("limit"),
        later=sum_after("weight"),
    )
    candidate_scale = (word_budget - zeroifnull("given")) / (
        col("weight") + zeroifnull("later")
    )
    scale = running_totals.agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        "bins",
        least("limit", scale * col("weight")).alias("target"),
    )


def _with_sampling_params(sources: DataFrame, measure_stats: DataFrame) -> DataFrame:
    """Add each source's ``whole_copies``, remaining target ``rest``, and ``scale`` from measure to inclusion probability.

    The scale makes the sample's expected word count equal ``rest``. It is solved as in ``_with_source_targets``,
    with each candidate assuming that the documents with the largest measures have an inclusion probability of 1.
    """
    sources = sources.withColumn(
        "whole_copies", zeroifnull(floor(try_divide("target", "source_size")))
    )
    sources = sources.withColumn(
        "rest", col("target") - col("whole_copies") * col("source_size")
    )
    source_window = Window.partitionBy("source")
    cumulative_weighted_words = F.sum(col("measure") * col("words")).over(
        source_window.orderBy("measure")
    )
    words_above = col("source_size") - F.sum("words").over(
        source_window.orderBy("measure")
    )
    candidate_scale = try_divide(col("rest") - words_above, cumulative_weighted_words)
    candidates = _join_on_source(measure_stats, sources).withColumn(
        "guess", candidate_scale
    )
    return candidates.groupBy(*sources.columns).agg(
        greatest(F.max("guess"), lit(0.0)).alias("scale")
    )


def _with_sampling_rank(df: DataFrame, sampling_params: DataFrame) -> DataFrame:
    """Add ``inclusion`` and ``rank`` = Q / (1 + Q), where Q is the odds ratio. The rank is 0 when inclusion is 1."""
    df = _join_on_source(df, sampling_params).withColumn(
        "inclusion", least(col("scale") * col("measure"), lit(1.0))
    )
    uniform = col("uniform")
    inclusion = col("inclusion")
    return df.withColumn(
        "rank",
        uniform
        * (1 - inclusion)
        / (uniform * (1 - inclusion) + inclusion * (1 - uniform)),
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each source's ``cut_off``, the largest rank in its sample. A source with an empty sample has no cutoff."""
    binned = ranked.filter(col("size") > 0).withColumn(
        "bin", floor(col("rank") * col("bins"))
    )
    total_words = F.sum("size").alias("words")

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("words")

    bins = binned.groupBy("source", "rest", "bin").agg(
        total_words, F.max("rank").alias("last_rank")
    )
    bins = bins.withColumn("lacking", col("rest") - sum_preceding_words("bin")).filter(
        col("lacking") > 0
    )
    is_fully_included = col("words") <= col("lacking")
    boundaries = bins.groupBy("source").agg(
        F.max(when(is_fully_included, col("last_rank"))).alias("cut_off"),
        F.max(when(~is_fully_included, col("bin"))).alias("border"),
        F.min("lacking").alias("lacking"),
    )
    boundaries = materialize(boundaries)
    boundary_docs = _join_on_source(binned, boundaries).filter(
        col("bin").eqNullSafe(col("border"))
    )
    ranks = (
        boundary_docs.groupBy("source", "lacking", "rank")
        .agg(total_words)
        .withColumn("before", sum_preceding_words("rank"))
    )
    included_ranks = ranks.filter(col("before") + col("words") / 2 <= col("lacking"))
    candidate_cutoffs = included_ranks.select("source", "rank").union(
        boundaries.select("source", "cut_off")
    )
    return candidate_cutoffs.groupBy("source").agg(F.max("rank").alias("cut_off"))
