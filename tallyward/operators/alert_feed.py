"""Derive pagination progress and fetch outcomes from the alert service's response log.

A sweep paginates through alert ids until it receives an empty page, then requests the details of each id. These
functions compute the progress of each listing and the outcome of each id, for all sweeps at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from tallyward.functions.money import zero_if_null
from tallyward.operators.alert_documents import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    select_typed_fields,
    with_parsed_fields,
)
from tallyward.operators.relational import get_top_n_per_key, join_lookup, union_all
from tallyward.operators.running import (
    detect_hot_groups,
    sum_before,
    with_running_aggregates,
)
from tallyward.scratch import materialize

OK, BAD_BODY, NOT_FOUND, FAILED = OUTCOMES = ("OK", "BAD_BODY", "NOT_FOUND", "FAILED")

PAGE_SIZE = 50


@dataclass(frozen=True)
class FeedConfig:
    """Sweep settings: page size, maximum number of ids, and maximum attempts per request."""

    page_size: int = PAGE_SIZE
    limit: int | None = None
    max_attempts: int = 4

    def __post_init__(self) -> None:
        if (
            min(
                self.page_size,
                self.max_attempts,
                1 if self.limit is None else self.limit,
            )
            < 1
        ):
            raise ValueError(f"sizes and counts must be positive in {self}")


def get_listing_pages(responses: DataFrame, config: FeedConfig) -> DataFrame:
    """Return the first successful response for each page, with its ``ids`` and their starting position.

    A page ``is_reached`` when every preceding page returned ids, and ``is_final`` when it ends the
    listing: it is empty, cannot be parsed, or reaches the limit.
    """
    offset = col("page_offset")
    successful = responses.filter(
        (col("http_status") == HTTP_OK)
        & (offset >= 0)
        & (offset % config.page_size == 0)
    )
    first_responses = get_top_n_per_key(
        successful, ["sweep_id", "page_offset"], ["response_id"], 1, "answer"
    )
    ids = coalesce(col("fields")["data"].try_cast("array<string>"), array())
    pages = with_running_aggregates(
        with_parsed_fields(first_responses, "body").select(
            "sweep_id",
            "page_offset",
            ids.alias("ids"),
            col("fields")["total"].try_cast("bigint").alias("announced"),
        ),
        ["sweep_id"],
        ["page_offset"],
        hot=detect_hot_groups(successful, "sweep_id"),
        filled_pages=sum_before((size("ids") > 0).cast("int")),
        first_position=sum_before(size("ids")),
    )
    start = zero_if_null("first_position")
    is_reached = zero_if_null("filled_pages") * config.page_size == offset
    ends_listing = size("ids") == 0
    if config.limit is not None:
        is_reached &= start < config.limit
        ends_listing |= start + size("ids") >= config.limit
    derived_columns = {
        "first_position": start,
        "is_reached": is_reached,
        "is_final": is_reached & ends_listing,
    }
    return materialize(pages.withColumns(derived_columns).drop("filled_pages"))


def extract_listed_ids(pages: DataFrame, config: FeedConfig) -> DataFrame:
    """Return every listed id with its position. A sweep with an incomplete listing is void and yields no rows."""
    complete = pages.filter("is_reached").join(
        pages.filter("is_final").select("sweep_id"), "sweep_id", "left_semi"
    )
    listed_ids = complete.select(
        "sweep_id", "first_position", posexplode("ids").alias("place", "alert_id")
    ).select(
        "sweep_id", (col("first_position") + col("place")).alias("position"), "alert_id"
    )
    return (
        listed_ids
        if config.limit is None
        else listed_ids.filter(col("position") < config.limit)
    )


def resolve_detail_outcomes(
    responses: DataFrame, config: FeedConfig, *, flattened: bool
) -> DataFrame:
    """Resolve the outcome per sweep and requested id from the first 200 or 404 within the attempt limit."""
    request_key = ["sweep_id", "alert_id"]
    details = responses.filter(col("alert_id").isNotNull())
    terminal_response = when(
        col("http_status").isin(HTTP_OK, HTTP_NOT_FOUND),
        struct("attempt", "http_status", "body"),
    )
    per_request = (
        get_top_n_per_key(
            details, request_key, ["response_id"], config.max_attempts, "attempt"
        )
        .groupBy(*request_key)
        .agg(F.min(terminal_response).alias("answer"), F.max("attempt").alias("tried"))
    )
    outcome = (
        when(col("answer").isNull(), FAILED)
        .when(col("answer.http_status") == HTTP_NOT_FOUND, NOT_FOUND)
        .when(col("is_document"), OK)
        .otherwise(BAD_BODY)
    )
    outcomes = with_parsed_fields(per_request, "answer.body").withColumns(
        {"outcome": outcome, "attempts": coalesce("answer.attempt", "tried")}
    )
    columns = [*request_key, "outcome", "attempts"]
    if not flattened:
        return outcomes.select(
            *columns, when(col("outcome") == OK, col("answer.body")).alias("payload")
        )
    typed = select_typed_fields(
        outcomes.withColumn("request", struct(*columns)), "request"
    )
    return typed.select("request.*", struct(*typed.columns[1:]).alias("alert"))


def build_feed(
    responses: DataFrame,
    pages: DataFrame,
    config: FeedConfig,
    *,
    flattened: bool = False,
) -> DataFrame:
    """Return one row per listed id, including duplicates, with its outcome. Ids never requested have 0 attempts.

    The last column is the document: the raw JSON as ``payload``, or the typed ``alert`` struct if ``flattened``.
    """
    outcomes = resolve_detail_outcomes(responses, config, flattened=flattened)
    # Force a sort-merge join: documents compress so well that a log that is small on disk may be too big to broadcast.
    feed = join_lookup(
        extract_listed_ids(pages, config),
        outcomes.hint("merge"),
        ["sweep_id", "alert_id"],
        "left",
    )
    feed = feed.fillna({"outcome": FAILED, "attempts": 0})
    return feed.select(
        "sweep_id", "position", "alert_id", "outcome", "attempts", outcomes.columns[-1]
    )


def build_sweep_report(
    responses: DataFrame, pages: DataFrame, feed: DataFrame
) -> DataFrame:
    """Summarise each sweep: whether it is void, its request count, and its listed id counts by outcome."""
    facts = [
        responses.select("sweep_id", "fetched_at"),
        pages.select("sweep_id", "is_final"),
        feed.select("sweep_id", "outcome"),
    ]
    return (
        union_all(facts)
        .groupBy("sweep_id")
        .agg(
            F.min("fetched_at").alias("started_at"),
            count("fetched_at").alias("requests"),
            (count_if("is_final") == 0).alias("is_void"),
            count("outcome").alias("listed"),
            *(
                count_if(col("outcome") == outcome).alias(outcome.lower())
                for outcome in OUTCOMES
            ),
        )
    )


def find_missing_pages(
    sweeps: DataFrame, pages: DataFrame, config: FeedConfig, look_ahead: int
) -> DataFrame:
    """Return the next pages to request for ``sweeps`` whose listing is incomplete.

    These are the page after the last one reached and up to ``look_ahead`` more, bounded by the total that the
    service reports. The total is only used to fetch pages in parallel; it never ends a listing.
    """
    page_size = config.page_size
    progress = (
        sweeps.join(pages.filter("is_reached"), "sweep_id", "left")
        .groupBy("sweep_id")
        .agg(
            zero_if_null(F.max("page_offset") + page_size).alias("next_offset"),
            F.max("announced").alias("announced"),
            count_if("is_final").alias("ended"),
        )
        .filter(col("ended") == 0)
    )
    max_offset = (
        least(zero_if_null("announced"), col("next_offset") + look_ahead * page_size)
        + page_size
        - 1
    )
    if config.limit is not None:
        max_offset = least(max_offset, lit(config.limit - 1))
    offsets = sequence(
        "next_offset",
        greatest("next_offset", max_offset),
        lit(page_size).cast("bigint"),
    )
    candidate_pages = progress.select("sweep_id", explode(offsets).alias("page_offset"))
    missing_pages = candidate_pages.join(
        pages, ["sweep_id", "page_offset"], "left_anti"
    )
    return missing_pages.withColumns(
        {"page_size": lit(page_size), "attempts_left": lit(config.max_attempts)}
    )


def find_missing_details(feed: DataFrame, config: FeedConfig) -> DataFrame:
    """Return the unresolved ids in a ``build_feed`` result that have attempts left, deduplicated per sweep."""
    unresolved = feed.filter((col("outcome") == FAILED) & col("alert_id").isNotNull())
    requests = unresolved.select(
        "sweep_id",
        "alert_id",
        (config.max_attempts - col("attempts")).alias("attempts_left"),
    )
    return requests.filter(col("attempts_left") > 0).distinct()
