"""Migrate the history produced by the standard merge to a valid SCD Type 2 table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.comparisons import DETAILS_STRUCT_SQL
from showledger.operators.grouping import aggregate_by
from showledger.operators.joins import lookup
from showledger.schemas import HISTORY_COLUMNS
from showledger.storage.scratch import materialize, scratch_scope
from showledger.storage.store import Store
from showledger.warehouse import Warehouse

_START = ["id", "effective_start_date"]
_MERIT = f"struct(effective_end_date IS NULL AS endless, effective_end_date, {DETAILS_STRUCT_SQL} AS details, is_current)"
# Rows are deduplicated by id and start date first, so a window partition holds at most one row per load.
_IN_TIME = "OVER (PARTITION BY id ORDER BY effective_start_date)"


def history_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a history with one version of each event valid at a time, without gaps, overlaps or duplicates."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return publish_repaired_history(warehouse.history(), warehouse.store("repaired"))


def publish_repaired_history(history: DataFrame, store: Store) -> DataFrame:
    """Publish ``repaired_history`` and the quarantine table ``set_aside``, which holds rejected rows and a ``reason``.

    Rows with a null id are rejected. Rows sharing an id and start date are deduplicated to the one valid the longest,
    with ties broken by the greatest listing values. ``set_aside`` stores identical rows once, counted in ``n_rows``.
    """
    with scratch_scope():
        rows_with_id = history.filter("id IS NOT NULL")
        deduplicated = materialize(
            rows_with_id.groupBy(*_START).agg(
                F.expr(f"max({_MERIT}) AS kept"), F.count("*").alias("n")
            )
        )
        duplicates = lookup(
            rows_with_id, deduplicated.filter("n > 1"), _START, "inner"
        ).selectExpr("*", f"{_MERIT} = kept AS has_won")
        quarantine_candidates = duplicates.unionByName(
            history.filter("id IS NULL"), allowMissingColumns=True
        )
        quarantined = (
            aggregate_by(
                quarantine_candidates,
                HISTORY_COLUMNS,
                F.expr("count(*) - if(bool_or(has_won), 1, 0) AS n_rows"),
            )
            .filter("n_rows > 0")
            .withColumn(
                "reason",
                F.expr(
                    "if(id IS NULL, 'no id', 'another row with this id and start is kept')"
                ),
            )
        )
        tables = {
            "repaired_history": store.write(_rebuild_validity_periods(deduplicated)),
            "set_aside": store.write(quarantined),
        }
    store.commit("repair history", replace=tables)
    return store.read("repaired_history")


def _rebuild_validity_periods(kept: DataFrame) -> DataFrame:
    """Recompute validity periods so that each version ends when the next changed version starts.

    The merge inserts a change one load after detecting it, so a version starts when its predecessor was closed.
    """
    return (
        kept.selectExpr(
            *_START,
            "kept.details",
            f"lag(kept) {_IN_TIME} AS before",
            f"lag(effective_start_date) {_IN_TIME} AS start_before",
            "max_by(kept.effective_end_date, effective_start_date) OVER (PARTITION BY id) AS last_end",
        )
        .filter("before IS NULL OR before.details != details")
        .selectExpr(
            "*",
            """if(before.effective_end_date > start_before, least(before.effective_end_date, effective_start_date),
                  effective_start_date) AS begins""",
        )
        .selectExpr("*", f"coalesce(lead(begins) {_IN_TIME}, last_end) AS ends")
        .selectExpr(
            "id",
            "details.*",
            "begins AS effective_start_date",
            "ends AS effective_end_date",
        )
        .withColumn("is_current", F.isnull("effective_end_date"))
    )
