"""Event-level models, trained on the history and evaluated on a later holdout period."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.dates import instant
from showledger.operators.naive_bayes import with_class_probabilities
from showledger.storage.parquet import observe_metrics
from showledger.storage.scratch import materialize
from showledger.warehouse import Warehouse

log = logging.getLogger(__name__)

TYPE_TEST_FROM = datetime(2024, 1, 1)
RISK_TEST_FROM = datetime(2023, 12, 1)
# Events listed on or after this date do not yet have a full four-week observation window.
RISK_TEST_UNTIL = datetime(2024, 2, 10)

_CHANGE_WITHIN_HOURS = 28 * 24


def event_type_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    test_from: datetime = TYPE_TEST_FROM,
) -> DataFrame:
    """Train on labelled events and predict a type for every event, so that type reports cover the full history.

    Accuracy on labelled events first listed on or after ``test_from`` is logged and stored in the commit notes.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    predictions, metrics = observe_metrics(
        predict_types(
            warehouse.history(), warehouse.table("event_type_labels"), test_from
        ),
        n_test=F.expr("count_if(split = 'test')"),
        accuracy=F.expr(
            "avg(if(split = 'test', CAST(predicted_type = event_type AS INT), NULL))"
        ),
    )
    store = warehouse.store("event_types")
    written = store.write(predictions.drop("event_type"))
    store.commit("classify events", replace={"event_types": written}, notes=metrics.get)
    log.info(
        "event types: accuracy %(accuracy)s on %(n_test)s test events", metrics.get
    )
    return store.read("event_types")


def event_change_risk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    test_from: datetime = RISK_TEST_FROM,
    test_until: datetime = RISK_TEST_UNTIL,
) -> DataFrame:
    """Predict the probability that an event's first listing changes within four weeks, using only that listing.

    The ROC AUC on the test set is logged and stored in the commit notes.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    store = warehouse.store("change_risk")
    written = store.write(predict_changes(warehouse.history(), test_from, test_until))
    metrics = {
        "area_under_roc": area_under_roc(
            written.read(spark).filter("split = 'test'"), "risk", "changed"
        )
    }
    store.commit("score events", replace={"change_risk": written}, notes=metrics)
    log.info(
        "change risk: area under the ROC curve %(area_under_roc)s on the test events",
        metrics,
    )
    return store.read("change_risk")


def predict_types(
    history: DataFrame, labels: DataFrame, test_from: datetime
) -> DataFrame:
    """Return each id's ``event_type`` label (if any), ``split``, ``predicted_type`` and ``confidence``.

    The features are the name tokens, venue, promoter and time of day, collected across all versions of the event.
    """
    name_tokens = r"regexp_extract_all(lower(coalesce(name, '')), r'\p{L}+', 0)"
    features = F.expr(
        f"array_union({name_tokens}, array('venue=' || venue, 'by=' || promotor_id, 'at=' || time))"
    )
    in_train_period = F.col("first_listed") < instant(test_from)
    split = (
        F.when(F.isnull("event_type"), "unlabelled")
        .when(in_train_period, "train")
        .otherwise("test")
    )
    events = materialize(
        history.filter("id IS NOT NULL")
        .select("id", "effective_start_date", F.explode(features).alias("trait"))
        .groupBy("id")
        .agg(
            F.min("effective_start_date").alias("first_listed"),
            F.collect_set("trait").alias("traits"),
        )
        .join(labels, "id", "left")
        .select("id", "event_type", split.alias("split"), "traits")
    )
    scored, classes = with_class_probabilities(
        events, label=F.expr("if(split = 'train', event_type, NULL)")
    )
    if not classes and not events.isEmpty():
        raise ValueError(
            f"no labelled event was first listed before {test_from}, so there is nothing to learn from"
        )
    predicted_index = F.expr(
        "CAST(array_position(chances, array_max(chances)) AS INT) - 1"
    )
    return scored.select(
        "id",
        "event_type",
        "split",
        F.get(F.lit(classes).cast("array<string>"), predicted_index).alias(
            "predicted_type"
        ),
        F.array_max("chances").alias("confidence"),
    )


def predict_changes(
    history: DataFrame, test_from: datetime, test_until: datetime
) -> DataFrame:
    """Return each id's ``first_listed``, ``split``, whether it ``changed`` within four weeks, and predicted ``risk``.

    The features are the promoter and the lead time of the first listing, in three-day buckets.
    """
    first_listed = F.col("first_listed")
    split = (
        F.when(first_listed < instant(test_from), "train")
        .when(first_listed < instant(test_until), "test")
        .otherwise("recent")
    )
    lead_time_bucket = (
        "width_bucket(datediff(date, CAST(first_listed AS DATE)), 0, 42, 14)"
    )
    events = _get_first_listings(history, ["date", "promotor_id"]).select(
        "id",
        "first_listed",
        split.alias("split"),
        F.expr(
            f"coalesce(first_closed <= first_listed + INTERVAL {_CHANGE_WITHIN_HOURS} HOURS, false) AS changed"
        ),
        F.expr(
            f"array(concat_ws('=', 'by', promotor_id), concat_ws('=', 'ahead', {lead_time_bucket})) AS traits"
        ),
    )
    scored, classes = with_class_probabilities(
        materialize(events), label=F.expr("if(split = 'train', changed, NULL)")
    )
    risk = F.col("chances")[classes.index(True)] if True in classes else F.lit(0.0)
    return scored.withColumn("risk", F.round(risk, 4)).drop("chances")


def area_under_roc(scored: DataFrame, score: str, outcome: str) -> float | None:
    """Compute ROC AUC as the fraction of (positive, negative) pairs ranked correctly, counting ties as half.

    Scores range from 0 to 1 and are rounded to four decimals, so at most 10,001 groups are collected to the driver.
    """
    score_counts = (
        scored.groupBy(F.round(score, 4))
        .agg(F.count_if(outcome), F.count_if(~F.col(outcome)))
        .collect()
    )
    concordant_pairs, positives, negatives = 0.0, 0, 0
    for _, n_positive, n_negative in sorted(score_counts):
        concordant_pairs += n_positive * (negatives + n_negative / 2)
        positives = positives + n_positive
        negatives = negatives + n_negative
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def _get_first_listings(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each id's ``first_listed``, the given columns from one of its earliest rows, and ``first_closed``."""
    first_listing = F.min(
        F.struct(F.col("effective_start_date").alias("first_listed"), *columns)
    ).alias("first")
    first_closed = F.min("effective_end_date").alias("first_closed")
    per_id = (
        history.filter("id IS NOT NULL").groupBy("id").agg(first_listing, first_closed)
    )
    return per_id.select("id", "first.*", "first_closed")
