"""Landing folder maintenance: file discovery, record validation and retention."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from showledger.functions.text_forms import FORMAT_PATTERNS
from showledger.plans.ingest import RUN_DAY
from showledger.schemas import LISTING_COLUMNS
from showledger.sources.drops import parse_record_fields, cast_records
from showledger.sources.landing import LandedObject, LandingFolder
from showledger.sources.snapshot import ScratchLandingFolder, with_record_counts
from showledger.sources.tables import create_local_dataframe
from showledger.storage.store import Store
from showledger.warehouse import Warehouse

SWEEP_TIME = datetime(2024, 3, 30)


def drop_discovery(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Classify each landing object as archived, due on ``run_day``, missed on an earlier day or ignored."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    landing = warehouse.landing()
    listed = landing.objects()
    states = [(obj.name, obj.state(run_day)) for obj in listed]
    objects = create_local_dataframe(spark, states, "object_name string, state string")
    return with_record_counts(objects, _read_landed_records(warehouse, landing, listed))


def landing_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = SWEEP_TIME,
) -> DataFrame:
    """Delete objects at least ten days old from a copy of the landing folder, and count removed and retained records.

    The job works on a private copy in scratch space and never deletes from a persistent landing folder.
    """
    scratch = ScratchLandingFolder(spark, data_dir)
    initial_objects = scratch.folder.objects()
    scratch.sweep(now)
    retained_names = {obj.name for obj in scratch.folder.objects()}
    rows = [
        (obj.name, obj.created_at, obj.is_expired(now), obj.name in retained_names)
        for obj in initial_objects
    ]
    objects = create_local_dataframe(
        spark,
        rows,
        "object_name string, created_at timestamp_ntz, expired boolean, kept boolean",
    )
    return with_record_counts(
        objects, Warehouse(spark, data_dir, work_dir).table("drop_records")
    ).selectExpr(
        "object_name",
        "created_at",
        "expired",
        "if(kept, 0, n_records) AS n_removed",
        "if(kept, n_records, 0) AS n_kept",
    )


def typed_stage_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all CSV records into a typed staging table, quarantining invalid records. Returns the staging table."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    store = warehouse.store("stage")
    stage_records(warehouse.records(), store)
    return store.read("stage")


def bad_record_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explain why drops fail: one row per record with a wrong number of fields, and one per badly typed value."""
    return find_record_errors(Warehouse(spark, data_dir, work_dir).records())


def stage_records(records: DataFrame, store: Store) -> None:
    """Overwrite ``stage`` with the valid records and ``quarantine`` with the invalid ones, in one pass and one commit.

    Invalid records are stored unchanged, along with the rejection reason.
    """
    lineage_cols = ("record_id", "object_name")
    rows = cast_records(parse_record_fields(records)).selectExpr(
        *lineage_cols,
        *LISTING_COLUMNS,
        "problem AS reason",
        "if(problem IS NULL, NULL, record_text) AS record_text",
        "if(problem IS NULL, 'stage', 'quarantine') AS target",
    )
    written = store.write_split(rows, by="target")
    tables = {
        "stage": written["stage"].select([*lineage_cols, *LISTING_COLUMNS]),
        "quarantine": written["quarantine"].select(
            [*lineage_cols, "record_text", "reason"]
        ),
    }
    store.commit("load stage", replace=tables)


def find_record_errors(records: DataFrame) -> DataFrame:
    """Return one row per error; ``problem`` is "field_count" or the column whose ``bad_value`` is malformed."""
    bad_values = ", ".join(
        f"if(splits AND bad_{name} IS NOT NULL, '{name}', NULL), bad_{name}"
        for name in FORMAT_PATTERNS
    )
    errors_sql = f"stack({len(FORMAT_PATTERNS) + 1}, {bad_values}, if(splits, NULL, 'field_count'), NULL)"
    return (
        cast_records(parse_record_fields(records))
        .drop("problem")
        .selectExpr("record_id", "object_name", f"{errors_sql} AS (problem, bad_value)")
        .filter("problem IS NOT NULL")
    )


def _read_landed_records(
    warehouse: Warehouse, landing: LandingFolder, listed: list[LandedObject]
) -> DataFrame:
    """Return the ``object_name`` of every record in a landing folder.

    The snapshot is used where possible because it preserves record boundaries even after an unclosed quote. CSV files
    that did not come from a snapshot are read directly.
    """
    records = create_local_dataframe(warehouse.spark, [], "object_name string")
    if landing.arrivals:
        records = warehouse.table("drop_records").select("object_name")
    non_snapshot_names = (
        obj.name for obj in listed if not obj.landed_at(landing.arrivals.get(obj.name))
    )
    if csv_names := [name for name in non_snapshot_names if name.endswith(".csv")]:
        csv_records = landing.read(csv_names).select("drop_name")
        records = records.filter(~records.object_name.isin(csv_names)).union(
            csv_records
        )
    return records
