"""Jobs that run the corpus operators on a directory of tables with production parameters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    log2,
    sha2,
    size,
    transform,
)

from tallyward.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    language,
    mixing,
    pseudo_likelihood,
    quality,
)
from tallyward.llm.frames import read_table
from tallyward.llm.parity_sketch import SimilarityConfig
from tallyward.llm.secret_scan import GENERIC_RULES, TOKEN_RULES, find_secrets
from tallyward.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    classify_urls,
    listed,
    mine_rules,
)

MIX_WEIGHTS = mixing.cyclic_weights((5, 2, 1))
MIX_CONFIG = {"budget": 1.5, "max_copies": 2}

QUALITY_THRESHOLD = 0.3

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=90)

URL_LISTS = (
    UrlListEntry(ALLOW, "org", "/"),
    UrlListEntry(BLOCK, "example.org", "/es/"),
    UrlListEntry(BLOCK, "example.org", "/en/1"),
    UrlListEntry(ALLOW, "com", "/fr/"),
    UrlListEntry(BLOCK, "com", "/de/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus.

    Source weights cycle through 5, 2 and 1, and no document is included more than twice.
    """
    allocations = mixing.allocate_copies(
        read_table(spark, data_dir, "documents"), MIX_WEIGHTS, **MIX_CONFIG
    )
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per generic kind, a digest of those spans, and all spans as kind:start:end.

    An assignment's span covers the whole match, from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [
        *(replace(rule, reports_lead=True) for rule in GENERIC_RULES),
        *TOKEN_RULES,
    ]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have a Jaccard similarity of at least 90%."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages matching the reviewed lists are training labels for the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = mine_rules(
        pages.select("url", listed("url", URL_LISTS)["verdict"].alias("verdict"))
    )
    return classify_urls(pages, rules, URL_LISTS).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for one fifth of the documents are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train the production quality model. Its only metadata feature is the log2 bucket of ``n_chars``.

    Language and source are deliberately excluded so that no language or source is filtered out wholesale.
    """
    return quality.train_quality_model(
        docs, labels.filter(~_in_fold(0, of=5)), [floor(log2("n_chars"))]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item with up to 20% of its words edited."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's duplicate group, with a text digest for manifests."""
    digest = sha2(exact_dedup.normalize_whitespace(), 256)
    return exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), text_sha256=digest
    )


def pseudo_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.score_pseudo_likelihood(
        docs, pseudo_likelihood.train_masked_model(docs)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans. 25% of documents are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC-32 of the id string, which any tool can reproduce. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
