"""Test the models against simple baselines on holdout data and check for data leakage."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyward.jobs import discover_jobs
from tallyward.plans import predictions
from tallyward.plans.common_sql import (
    ALERTS,
    CURRENT_ITEM,
    CURRENT_RECONCILED,
    CURRENT_TAXES,
)
from tests.builders import detail_response, values
from tests.comparison import assert_same_rows, get_query_plan, run_sql

PREDICTION_JOBS = [
    job for job in discover_jobs().values() if job.__module__ == predictions.__name__
]


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, query)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def with_baseline(
    predicted: pd.DataFrame, ground_truth: pd.DataFrame, group_col: str
) -> pd.DataFrame:
    """Validate the holdout IDs and labels, then add each group's training positive rate as a baseline.

    The first two columns of both DataFrames must be the ID and the label.
    """
    key, label = predicted.columns[:2]
    train = ground_truth[ground_truth.is_training]
    holdout = ground_truth[~ground_truth.is_training]
    assert_same_rows(
        predicted[[key, label]].itertuples(index=False),
        holdout[[key, label]].itertuples(index=False),
    )
    assert predicted.probability.between(0, 1).all()
    rows = holdout.merge(predicted).assign(constant=train[label].mean())
    return rows.assign(
        baseline=rows[group_col]
        .map(train.groupby(group_col)[label].mean())
        .fillna(rows.constant)
    )


def test_order_risk_outperforms_seller_history_baseline(spark, sample):
    ground_truth = sql_to_pandas(
        sample,
        f"""WITH {CURRENT_RECONCILED}
            SELECT order_id, is_discrepant, seller_id, created_at < '2025-06-01' AS is_training
            FROM reconciled WHERE created_at < '2025-10-01'""",
    )
    rows = with_baseline(
        predictions.discrepancy_risk_model(spark, sample).toPandas(),
        ground_truth,
        "seller_id",
    )
    assert roc_auc(rows.is_discrepant, rows.probability) > roc_auc(
        rows.is_discrepant, rows.baseline
    )


def test_order_risk_has_no_label_leakage(spark, extracts):
    train_orders = [
        {"order_id": f"O{n}", "seller_id": f"S{n % 2}", "created_at": "2025-01-01"}
        for n in range(60)
    ]
    orders = [*train_orders, {"order_id": "new", "created_at": "2025-07-01"}]
    payments = [{"payment_id": f"Y{n}", "order_id": f"O{n}"} for n in range(1, 40, 2)]
    clean, discrepant = (
        predictions.discrepancy_risk_model(
            spark, extracts(order_header=orders, payment=payments + extra)
        ).first()
        for extra in ([], [{"payment_id": "Y", "order_id": "new"}])
    )
    assert (clean.is_discrepant, discrepant.is_discrepant) == (0, 1)
    assert clean.probability == pytest.approx(discrepant.probability)


def test_breach_risk_outperforms_per_sla_baseline(spark, sample):
    ground_truth = sql_to_pandas(
        sample,
        f"""WITH {ALERTS}
            SELECT alert_id, coalesce(resolution_date > creation_date + to_hours(sla_hours), true)::INT AS breached,
                   sla_hours, creation_date < '2025-09-15' AS is_training
            FROM alerts WHERE creation_date < '2025-11-01' AND sla_hours IS NOT NULL""",
    )
    rows = with_baseline(
        predictions.sla_breach_model(spark, sample).toPandas(),
        ground_truth,
        "sla_hours",
    )
    assert (
        roc_auc(rows.breached, rows.probability)
        > roc_auc(rows.breached, rows.baseline) + 0.05
    )
    assert ((rows.probability - rows.breached) ** 2).mean() < (
        (rows.constant - rows.breached) ** 2
    ).mean()


def test_breach_risk_has_no_label_leakage(spark, extracts):
    def build_alert(alert_id: str, day: str, sla_met: bool) -> dict:
        outcome = (
            {"status": "closed", "resolution_date": f"{day}T01:00:00Z"}
            if sla_met
            else {"status": "open"}
        )
        return detail_response(
            alert_id, creation_date=f"{day}T00:00:00Z", sla_hours=24, **outcome
        )

    train = [build_alert(f"A{n}", "2025-08-01", n % 4 > 0) for n in range(20)]
    data = extracts(
        alert_response=[
            *train,
            build_alert("met", "2025-10-01", True),
            build_alert("missed", "2025-10-01", False),
        ]
    )
    predicted = values(
        predictions.sla_breach_model(spark, data), "breached", "probability"
    )
    assert predicted == [
        (0, pytest.approx(0.25, abs=0.01)),
        (1, pytest.approx(0.25, abs=0.01)),
    ]


def test_category_classifier_outperforms_majority_vote_baseline(spark, sample):
    query = f"WITH {CURRENT_ITEM} SELECT title, category_id, created_at < '2024-06-01' FROM current_item"
    items = [row for row in run_sql(sample, query)[1] if row[0]]
    counts = defaultdict(Counter)
    for title, category, is_training in items:
        for word in title.lower().split() if is_training else ():
            counts[word][category] += 1

    def majority_vote(votes: Counter) -> str | None:
        return min(
            votes, key=lambda category: (-votes[category], category), default=None
        )

    baseline_correct = [
        category
        == majority_vote(
            Counter(
                majority_vote(counts[word])
                for word in title.lower().split()
                if word in counts
            )
        )
        for title, category, is_training in items
        if not is_training
    ]
    suspect_flags = values(
        predictions.item_category_classifier(spark, sample), "is_suspect"
    )
    assert len(suspect_flags) == len(baseline_correct)
    assert 1 - np.mean(suspect_flags) > np.mean(baseline_correct) + 0.1


def test_classifier_normalizes_case_and_unicode_without_truncating_titles(
    spark, extracts
):
    train = [("café", "food"), ("livro", "books"), ("romance", "books")]
    titles = {
        "a": "CAFÉ",
        "b": "novo " * 5000 + "\tCafé",
        "c": "unheard of",
        "d": "",
        "e": None,
    }
    items = [
        {
            "item_id": text,
            "title": text,
            "category_id": label,
            "created_at": "2024-01-01",
        }
        for text, label in train
    ]
    data = extracts(
        item=items
        + [{"item_id": item_id, "title": title} for item_id, title in titles.items()]
    )
    predicted = values(
        predictions.item_category_classifier(spark, data),
        "item_id",
        "predicted_category_id",
    )
    assert predicted == [("a", "food"), ("b", "food"), ("c", "books")]


def test_classifier_scales_partitions_and_avoids_shuffling_individual_votes(
    spark, setting, extracts
):
    setting("spark.tallyward.rowsPerTask", 21)
    holdout = [
        {"item_id": f"N{n}", "title": f"kit word{n}", "category_id": f"K{n}"}
        for n in range(20)
    ]
    train = [
        {**item, "item_id": f"T{n}", "created_at": "2024-01-01"}
        for n, item in enumerate(holdout)
    ]
    classified_df = predictions.item_category_classifier(
        spark, extracts(item=train + holdout)
    )
    plan = get_query_plan(classified_df)
    assert not re.search(r"hashpartitioning\(item_id#\d+, guess", plan)
    assert (
        int(
            re.search(
                r"hashpartitioning\(item_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
            )[1]
        )
        >= 20
    )
    assert values(classified_df, "is_suspect") == [False] * 20


def test_segments_are_compact_and_assign_sellers_to_nearest_centroid(spark, sample):
    sellers = predictions.seller_segments(spark, sample).toPandas()
    features = np.column_stack(
        [np.log(sellers.orders), sellers.discrepant_rate, sellers.uninvoiced_rate]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(sellers.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[sellers.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == sellers.segment).mean() >= 0.99
    assert ((features - centroids[sellers.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


@pytest.mark.parametrize("profiles", [1, 2])
def test_assigns_one_segment_per_profile_when_fewer_profiles_than_segments(
    spark, extracts, profiles
):
    orders = [{"seller_id": f"S{n}", "order_id": f"O{n % profiles}"} for n in range(6)]
    sellers = predictions.seller_segments(
        spark, extracts(order_header=orders, payment=[{}])
    )
    assert (
        len(set(values(sellers, "segment")))
        == len(set(values(sellers, "discrepant_rate", "segment")))
        == profiles
    )


def test_forecast_outperforms_recent_weekday_mean(spark, sample):
    daily_tax = sql_to_pandas(
        sample,
        f"""WITH {CURRENT_TAXES} SELECT tax_type, issue_date AS day, sum(tax_amount) AS tax
            FROM current_tax_calculation JOIN current_invoice USING (invoice_id)
            WHERE invoice_status = 'ISSUED' GROUP BY ALL""",
    )
    actual = defaultdict(
        int, {(row.tax_type, row.day): row.tax for row in daily_tax.itertuples()}
    )
    lookback_days = [
        predictions.FORECAST_PERIOD.start - timedelta(days=n) for n in range(1, 57)
    ]
    rows = predictions.tax_revenue_forecast(spark, sample).collect()
    assert len(rows) == 28 * daily_tax.tax_type.nunique()
    error = baseline_error = 0
    for tax_type, day, actual_tax, forecast_tax in rows:
        assert actual_tax == actual[tax_type, day]
        baseline = (
            sum(
                actual[tax_type, past]
                for past in lookback_days
                if past.weekday() == day.weekday()
            )
            / 8
        )
        error += abs(forecast_tax - float(actual_tax))
        baseline_error += abs(float(baseline) - float(actual_tax))
    assert error < baseline_error


def test_forecast_excludes_forecast_period_from_training(spark, extracts):
    days = [date(2025, 8, 1) + timedelta(days=n) for n in range(40)]
    data = extracts(
        invoice=[{"invoice_id": str(day), "issue_date": day} for day in days],
        tax_calculation=[
            {"invoice_id": str(day), "tax_amount": 10 if day.month == 8 else 999}
            for day in days
        ],
    )
    assert (
        values(predictions.tax_revenue_forecast(spark, data), "forecast_tax")
        == [10.0] * 28
    )


def test_forecast_trains_on_full_history(spark, extracts):
    days = [date(2024, 6, 1) + timedelta(days=n) for n in range(457)]
    data = extracts(
        invoice=[{"invoice_id": str(day), "issue_date": day} for day in days],
        tax_calculation=[
            {"invoice_id": str(day), "tax_amount": 50 if day in days[:60] else 10}
            for day in days
        ],
    )
    forecast = values(predictions.tax_revenue_forecast(spark, data), "forecast_tax")
    assert all(0.01 < abs(tax - 10) < 10 for tax in forecast)


def test_forecast_trend_varies_smoothly_with_history_length(spark, extracts):
    days = [date(2025, 8, 31) - timedelta(days=n) for n in range(58)]
    taxes = [
        {
            "invoice_id": str(day),
            "tax_type": f"T{length}",
            "tax_amount": 1000 - 10 * age,
        }
        for length in range(54, 59)
        for age, day in enumerate(days[:length])
    ]
    data = extracts(
        invoice=[{"invoice_id": str(day), "issue_date": day} for day in days],
        tax_calculation=taxes,
    )
    means = (
        predictions.tax_revenue_forecast(spark, data)
        .toPandas()
        .groupby("tax_type")
        .forecast_tax.mean()
    )
    assert means.min() > 850 and means.diff().abs().max() < 10


def test_seller_history_weight_increases_smoothly_with_invoice_count(spark, extracts):
    invoices = [{"invoice_id": f"usual {n}"} for n in range(900)]
    invoices += [
        {
            "invoice_id": f"{invoice_count} {n}",
            "seller_party_id": str(invoice_count),
            "total_invoiced": 5000,
        }
        for invoice_count in range(17, 24)
        for n in range(invoice_count)
    ]
    scores = predictions.invoice_anomaly_scores(
        spark, extracts(invoice=invoices)
    ).where("total_invoiced = 5000")
    deltas = (
        scores.toPandas().groupby("seller_party_id").amount_score.mean().diff().dropna()
    )
    assert deltas.max() < 0 and deltas.min() > 1.5 * deltas.max()


def test_injected_anomalies_score_highest_with_correct_main_factor(spark, extracts):
    invoice_ids = [f"V{n}" for n in range(40)]
    invoices = [
        {"invoice_id": invoice_id, "total_invoiced": 100 + n}
        for n, invoice_id in enumerate(invoice_ids)
    ]
    lines, taxes = (
        [{"invoice_id": invoice_id} for invoice_id in invoice_ids] for _ in range(2)
    )
    invoices[0]["total_invoiced"] = 90_000
    invoices[1]["created_at"] = "2025-11-30"
    lines[2]["quantity"] = 500
    taxes[3]["tax_amount"] = 0
    data = extracts(
        order_header=[{}],
        item=[{}],
        invoice=invoices,
        invoice_item=lines,
        tax_calculation=taxes,
    )
    scores = predictions.invoice_anomaly_scores(spark, data)
    assert scores.count() == len(invoice_ids)
    anomalies = values(scores.where("anomaly_score > 3"), "invoice_id", "main_factor")
    assert anomalies == [
        ("V0", "amount"),
        ("V1", "delay"),
        ("V2", "price"),
        ("V3", "tax_rate"),
    ]


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_models_handle_messy_and_empty_tables(spark, messy_dir, empty_dir, job):
    messy_df = job(spark, messy_dir)
    empty_df = job(spark, empty_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == messy_df.dtypes
    rows = messy_df.toPandas()
    assert (
        len(rows)
        and rows.notna().all(axis=None)
        and np.isfinite(rows.select_dtypes("number")).all(axis=None)
    )
