"""Binary classifiers that predict order discrepancies and alert SLA breaches."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    when,
)

from tallyward.functions.dates import Period, hours_between
from tallyward.functions.money import line_net_amount, zero_if_null
from tallyward.operators.reconciliation import reconcile
from tallyward.operators.relational import join_lookup
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger

_NUM_FOLDS = 5

# Smoothing strength: at this many orders, a seller's rate and the global rate are weighted equally.
_PRIOR_ORDERS = 20

_NUM_HASHED_FEATURES = 2**13

# The ridge penalty is divided by the training row count, so it weakens as the training set grows.
_REGULARIZATION_STRENGTH = 4.0


def predict_discrepancy_risk(ledger: Ledger, scoring_period: Period) -> DataFrame:
    """Predict the discrepancy probability for each order in the scoring period, training on earlier orders.

    Uses only features available at order time: order size and the seller's discrepancy rate in the training set.
    """
    ledger = ledger.current()
    orders = ledger.table(
        "order_header",
        "order_id",
        "seller_id",
        "created_at",
        during=Period(end=scoring_period.end),
    )
    order_totals = (
        ledger.table(
            "order_item", "order_id", "quantity", "unit_price", "discount_amount"
        )
        .groupBy("order_id")
        .agg(count("*").alias("lines"), F.sum(line_net_amount()).alias("value"))
    )
    examples = materialize(
        reconcile(orders.join(order_totals, "order_id", "left"), ledger).select(
            "order_id",
            "seller_id",
            col("is_discrepant").alias("label"),
            (~scoring_period.contains("created_at")).alias("is_training"),
            _log_scale("lines").alias("lines"),
            _log_scale("value").alias("value"),
        )
    )
    training_count, base_rate = _get_training_stats(examples)
    assembler = VectorAssembler(
        inputCols=["seller_odds", "lines", "value"], outputCol="features"
    )
    predictions = _fit_predict(
        _with_seller_log_odds(examples, base_rate), assembler, training_count, base_rate
    )
    return predictions.select(
        "order_id", col("label").alias("is_discrepant"), "probability"
    )


def _with_seller_log_odds(examples: DataFrame, base_rate: float) -> DataFrame:
    """Target-encode the seller as the log odds of a discrepancy, smoothed toward ``base_rate`` for small sellers.

    Training orders use out-of-fold statistics to prevent target leakage.
    """
    examples = examples.withColumn("fold", pmod(F.hash("order_id"), _NUM_FOLDS))

    def count_out_of_fold(condition: Column) -> Column:
        return array(
            *(
                count_if(condition & (col("fold") != holdout_fold))
                for holdout_fold in range(_NUM_FOLDS + 1)
            )
        )

    seller_stats = (
        examples.filter("is_training")
        .groupBy("seller_id")
        .agg(
            count_out_of_fold(lit(True)).alias("orders"),
            count_out_of_fold(col("label") == 1).alias("gaps"),
        )
    )
    # The last array element includes all folds and is used for orders in the scoring period.
    holdout_fold = when(col("is_training"), col("fold")).otherwise(_NUM_FOLDS)
    order_count = zero_if_null(col("orders")[holdout_fold])
    discrepancy_count = zero_if_null(col("gaps")[holdout_fold])
    odds = try_divide(
        discrepancy_count + _PRIOR_ORDERS * base_rate,
        order_count - discrepancy_count + _PRIOR_ORDERS * (1 - base_rate),
    )
    return join_lookup(examples, seller_stats, "seller_id", "left").withColumn(
        "seller_odds", log(odds)
    )


def predict_sla_breach_risk(alerts: DataFrame, scoring_period: Period) -> DataFrame:
    """Predict the SLA breach probability for each alert created in the scoring period, training on earlier alerts.

    A scored alert's status and resolution are not used as features.
    """
    categorical_columns = [
        "sla_hours",
        "impact_level",
        "type_of_alert",
        "assigned_to_name",
    ]
    sla_met = coalesce(
        hours_between("creation_date", "resolution_date") <= col("sla_hours"),
        lit(False),
    )
    examples = materialize(
        alerts.filter(
            Period(end=scoring_period.end).contains("creation_date")
            & col("sla_hours").isNotNull()
        ).select(
            "alert_id",
            (~sla_met).cast("int").alias("label"),
            (~scoring_period.contains("creation_date")).alias("is_training"),
            *(
                coalesce(col(name).cast("string"), lit("")).alias(name)
                for name in categorical_columns
            ),
            _log_scale("monetary_exposure").alias("exposure"),
            col("monetary_exposure").isNull().alias("lacks_exposure"),
        )
    )
    hasher = FeatureHasher(
        inputCols=[*categorical_columns, "exposure", "lacks_exposure"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    predictions = _fit_predict(examples, hasher, *_get_training_stats(examples))
    return predictions.select("alert_id", col("label").alias("breached"), "probability")


def _log_scale(column: str) -> Column:
    return log1p(greatest(col(column).cast("double"), lit(0.0)))


def _get_training_stats(examples: DataFrame) -> tuple[int, float]:
    training_count, base_rate = (
        examples.filter("is_training").agg(count("*"), avg("label")).first()
    )
    return training_count, base_rate if training_count else 0.5


def _fit_predict(
    examples: DataFrame, featurizer: Transformer, training_count: int, base_rate: float
) -> DataFrame:
    """Fit a logistic regression on the training rows and return the remaining rows with a ``probability`` column."""
    scoring_examples = examples.filter(~col("is_training"))
    if training_count == 0 or base_rate in (0, 1):
        return scoring_examples.withColumn("probability", lit(base_rate))
    estimator = LogisticRegression(
        regParam=_REGULARIZATION_STRENGTH / training_count,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    model = estimator.fit(
        featurizer.transform(examples.filter("is_training")).select("features", "label")
    )
    return model.transform(featurizer.transform(scoring_examples)).withColumn(
        "probability", vector_to_array("probability")[1]
    )
