"""A naive Bayes classifier whose model is a table of counts.

MLlib's implementation holds one vector per class in every task's memory. A table scales to any number of words,
venues and promoters, and integer sums make the result deterministic.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.operators.joins import lookup
from showledger.storage.scratch import materialize_with_metrics

# Smoothing strength: after this many observations, a feature's class distribution has the same weight as the prior.
_PRIOR_ROWS = 15
# Fixed-point precision: log weights are summed as integer multiples of this unit.
_UNIT = 1e-9
# Approximate maximum number of rows scored per task.
_TASK_ROWS = 250_000
# Approximate maximum number of model features held in memory per task.
_TASK_TRAITS = 250_000
# A feature whose text and weights exceed this many bytes counts as multiple features.
_TRAIT_BYTES = 128


def with_class_probabilities(rows: DataFrame, label: Column) -> tuple[DataFrame, list]:
    """Replace ``traits``, an array of distinct string features, with ``chances``, an array of class probabilities.

    Trains on the rows with a non-null ``label``. The remaining columns must uniquely identify each row. Also returns
    the classes in array order. The number of classes should be small.
    """
    labelled = rows.select(label.alias("label"), "traits")
    training = labelled.filter("label IS NOT NULL")
    counts = dict(labelled.groupBy("label").count().collect())
    class_sizes = dict(
        sorted((name, size) for name, size in counts.items() if name is not None)
    )
    if not class_sizes:
        return (
            rows.drop("traits").withColumn("chances", F.array().cast("array<double>")),
            [],
        )
    priors = {
        name: size / sum(class_sizes.values()) for name, size in class_sizes.items()
    }

    # Log of the feature's smoothed frequency within each class, up to a factor common to all classes.
    log_likelihoods = [
        F.log(F.count_if(F.col("label") == name) / prior + _PRIOR_ROWS)
        for name, prior in priors.items()
    ]
    model = (
        training.select("label", F.explode("traits").alias("trait"))
        .filter("trait IS NOT NULL")
        .groupBy("trait")
        .agg(
            F.array(*(F.floor(weight / _UNIT) for weight in log_likelihoods)).alias(
                "weights"
            )
        )
    )
    scores = [
        F.expr(f"coalesce(sum(weights[{i}]), 0)") * _UNIT + math.log(prior)
        for i, prior in enumerate(priors.values())
    ]
    key_columns = rows.drop("traits").columns
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sum(counts.values()) / _TASK_ROWS),
    )
    # Repartition first: the join scatters each row's features, so a partial aggregate would keep nearly all of them.
    scored = (
        _with_weights(
            rows.select(*key_columns, F.explode_outer("traits").alias("trait")), model
        )
        .repartition(n_partitions, *key_columns)
        .groupBy(*key_columns)
        .agg(F.array(*scores).alias("scores"))
    )
    odds = [f"exp(scores[{i}] - array_max(scores))" for i in range(len(priors))]
    with_odds = scored.selectExpr(
        *key_columns,
        f"array({', '.join(odds)}) AS odds",
        f"{' + '.join(odds)} AS total",
    )
    probabilities_sql = ", ".join(f"odds[{i}] / total" for i in range(len(priors)))
    return with_odds.selectExpr(
        *key_columns, f"array({probabilities_sql}) AS chances"
    ), list(priors)


def _with_weights(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's ``weights`` for each ``trait``, or null for features not seen in training.

    A shuffle hash join builds on the model and streams the much larger ``features`` side without sorting. The hash
    table cannot spill, so a model that is too large falls back to a sort-merge join, which can.
    """
    spark = features.sparkSession
    # AQE coalesces partitions that compress well, down to about one per core.
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_bytes = F.octet_length("trait") + 8 * F.size("weights")
    model, metrics = materialize_with_metrics(
        model, n=F.sum(F.ceil(n_bytes / _TRAIT_BYTES))
    )
    fits_in_memory = (metrics["n"] or 0) <= n_partitions * _TASK_TRAITS
    return lookup(
        features, model.hint("shuffle_hash") if fits_in_memory else model, ["trait"]
    )
