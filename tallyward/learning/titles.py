"""Predict item categories from titles to find miscategorized listings with the wrong tax rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    struct,
)

from tallyward.functions.dates import Period
from tallyward.functions.text import words
from tallyward.operators.grouping import repartition_by_key
from tallyward.operators.relational import (
    count_duplicates,
    get_top_n_per_key,
    join_lookup,
)
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger

# Weights are fixed-point integers in this unit, so their sums do not depend on summation order.
_WEIGHT_UNIT = 1e-9


def classify_titles(ledger: Ledger, training_cutoff: date) -> DataFrame:
    """Predict categories for items created on or after the cutoff, flagging mismatches with the assigned category.

    A word's weight for a category is log1p of its document frequency in that category's training titles, divided
    by the number of categories it occurs in. The model is a table of these weights applied with a join, so the
    vocabulary can be any size. Titles with only out-of-vocabulary words fall back to the most common category.
    """
    items = ledger.current().table(
        "item", "item_id", "category_id", "title", "created_at"
    )
    tokenized_items = materialize(
        items.filter(col("title") != "").select(
            "item_id",
            "category_id",
            array_distinct(words("title")).alias("words"),
            Period(end=training_cutoff).contains("created_at").alias("is_training"),
        )
    )
    training_items = tokenized_items.filter("is_training")
    scoring_items = tokenized_items.filter(~col("is_training"))

    # There is at most one row per word and category here.
    category_count = count("*").over(Window.partitionBy("word"))
    weights = count_duplicates(
        training_items.select(
            explode("words").alias("word"), col("category_id").alias("guess")
        ),
        "titles",
    )
    weights = weights.withColumn(
        "weight", ceil(log1p("titles") / category_count / _WEIGHT_UNIT)
    )
    top_categories = get_top_n_per_key(
        _score_categories(scoring_items, weights),
        ["item_id"],
        [desc("score"), "guess"],
        1,
        "place",
    )
    most_common = (
        count_duplicates(training_items.select("category_id"), "titles")
        .orderBy(desc("titles"), "category_id")
        .first()
    )
    predicted_category = coalesce("guess", lit(most_common and most_common.category_id))
    return scoring_items.join(top_categories.hint("merge"), "item_id", "left").select(
        "item_id",
        "category_id",
        predicted_category.alias("predicted_category_id"),
        (predicted_category != col("category_id")).alias("is_suspect"),
    )


def _score_categories(titles: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum the weights of each title's words per item and category.

    Common words have a weight in every category, so one title can fan out to hundreds of rows. Weights are
    shuffled as one array per word and exploded only in the task that scores the item. The partition count scales
    with the exploded row count.
    """
    category_weights = collect_list(struct("guess", "weight")).alias("votes")
    model = materialize(
        weights.groupBy("word").agg(category_weights, count("*").alias("categories"))
    )
    item_words = titles.select("item_id", explode("words").alias("word"))
    # Force a sort-merge join: both sides are far larger than their file sizes suggest and must not be broadcast.
    weighted_words = join_lookup(item_words, model.hint("merge"), "word")
    exploded_count = weighted_words.agg(F.sum("categories")).first()[0] or 0
    exploded = repartition_by_key(weighted_words, ["item_id"], exploded_count).select(
        "item_id", inline("votes")
    )
    return exploded.groupBy("item_id", "guess").agg(F.sum("weight").alias("score"))
