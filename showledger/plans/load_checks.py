"""Data quality checks on staged loads and current listings, for review before or alongside the merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.functions.comparisons import DETAILS_STRUCT_SQL, details_differ_sql
from showledger.functions.dates import timestamp_array
from showledger.functions.zones import to_local_time
from showledger.operators.grouping import aggregate_by, filter_groups
from showledger.operators.joins import lookup
from showledger.operators.stand_ins import stand_ins
from showledger.schemas import (
    COORDINATES,
    LISTING_COLUMNS,
    TEXT_COLUMNS,
    TRACKED_COLUMNS,
)
from showledger.sources.tables import collect_scheduled_times
from showledger.storage.scratch import materialize
from showledger.warehouse import Warehouse

_BITS = {name: 1 << index for index, name in enumerate(TRACKED_COLUMNS)}
# The most selective columns: two listings are least likely to match on these by chance.
_TELLING = ("name", "url", "datetime")


def merge_conflicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report duplicate ids in each load and whether they would fail a merge into the current history."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return find_duplicate_ids(warehouse.staged(), warehouse.current())


def null_changes_missed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report updates the merge misses because values only changed from null (filled) or to null (cleared)."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return find_missed_null_changes(warehouse.staged(), warehouse.current())


def load_to_load_diff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the events added, removed or changed between consecutive loads."""
    return compare_loads(Warehouse(spark, data_dir, work_dir).staged())


def load_column_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report null, blank and distinct counts and max length per load and column, to spot fields no longer populated."""
    return profile_columns(Warehouse(spark, data_dir, work_dir).staged())


def load_volume_anomalies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect incomplete fetches by comparing each city's row count per load, including zero, with its median."""
    return classify_city_volumes(Warehouse(spark, data_dir, work_dir).staged())


def local_time_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report current events with an unknown time zone, or a local date or time inconsistent with their UTC start."""
    return find_local_time_errors(Warehouse(spark, data_dir, work_dir).current())


def find_duplicate_ids(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per load and duplicated id.

    ``would_fail`` is true if at least two of the duplicates differ from the same current row.
    """
    keys = ["id", "load_ts"]
    duplicates = filter_groups(staged.filter("id IS NOT NULL"), keys, "count(*) > 1")
    variants = materialize(
        duplicates.groupBy(*keys, F.expr(f"{DETAILS_STRUCT_SQL} AS details")).agg(
            F.count("*").alias("copies")
        )
    )
    summary = variants.groupBy(*keys).agg(
        F.sum("copies").alias("n_rows"), F.count("*").alias("n_variants")
    )

    representative_variants = stand_ins(variants, keys)
    matched_current = lookup(
        current, variants.select("id").distinct(), ["id"], "semi"
    ).selectExpr("id", f"{DETAILS_STRUCT_SQL} AS own")
    conflict_flags = (
        lookup(
            matched_current.distinct(),
            representative_variants,
            ["id"],
            "inner",
            F.expr(details_differ_sql("own", "details")),
        )
        .groupBy(*keys, "own")
        .agg(F.sum("copies").alias("n_against"))
        .groupBy(*keys)
        .agg(F.expr("max(n_against) > 1 AS would_fail"))
    )
    return summary.join(conflict_flags, ["load_ts", "id"], "left").fillna(
        False, ["would_fail"]
    )


def find_missed_null_changes(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per id, column and direction where a staged row differs from a current row without closing it.

    The merge treats two rows as unchanged if they match on every column that is non-null in both. Such rows are
    grouped without a pairwise join: first by the most selective columns, which keeps groups small however many rows
    an id has, and then by the remaining columns.
    """
    staged = staged.filter("id IS NOT NULL").select("load_ts", *LISTING_COLUMNS)
    matched_current = lookup(
        current.select(*LISTING_COLUMNS), staged.select("id").distinct(), ["id"], "semi"
    )
    rows = staged.unionByName(matched_current, allowMissingColumns=True).withColumn(
        "filled", _non_null_bitmask(TRACKED_COLUMNS)
    )
    candidates = materialize(filter_groups(rows, ["id"], "min(filled) != max(filled)"))
    grouped = candidates.selectExpr(
        "*",
        "load_ts IS NOT NULL AS is_staged",
        "struct(id, 0 AS before, 0 AS after) AS group",
    )
    for columns in (
        _TELLING,
        [name for name in TRACKED_COLUMNS if name not in _TELLING],
    ):
        grouped = _refine_match_groups(grouped, columns)
    missed_changes = (
        grouped.filter("group.before != group.after")
        .groupBy("group")
        .agg(
            F.collect_set("load_ts").alias("loads"),
            F.expr("bool_or(NOT is_staged) AS in_history"),
        )
        .filter("in_history")
        .select("group.id", "group.before", "group.after", "loads")
    )
    stack_args = ", ".join(f"'{name}', {bit}" for name, bit in _BITS.items())
    direction_sql = "if((after & bit) = 0, 'cleared', 'filled') AS direction"
    return (
        missed_changes.selectExpr(
            "*", f"stack({len(_BITS)}, {stack_args}) AS (column_name, bit)"
        )
        .filter("((before ^ after) & bit) != 0")
        .selectExpr("id", "column_name", direction_sql, "explode(loads) AS load_ts")
        .groupBy("id", "column_name", "direction")
        .agg(
            F.min("load_ts").alias("first_load_ts"),
            F.count_distinct("load_ts").alias("n_loads"),
        )
    )


def compare_loads(staged: DataFrame) -> DataFrame:
    """Diff consecutive loads, using lag and lead over each id to avoid a self-join."""
    id_window = Window.partitionBy("id").orderBy("load_ts")
    load_times = _load_times(staged)
    load_index = F.array_position(load_times, F.col("load_ts")).cast("int") - 1
    comparison_columns = {
        "old": F.lag("new").over(id_window),
        "is_added": ~F.lag("load_ts")
        .over(id_window)
        .eqNullSafe(F.get(load_times, load_index - 1)),
        "is_removed": ~F.lead("load_ts")
        .over(id_window)
        .eqNullSafe(F.get(load_times, load_index + 1)),
        "next_load_ts": F.get(load_times, load_index + 1),
    }
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in TRACKED_COLUMNS
    )
    changes_sql = f"""stack(2,
        load_ts, on_arrival, if(on_arrival = 'changed', concat_ws(',', {changed_columns_sql}), NULL),
        next_load_ts, if(is_removed, 'removed', NULL), NULL) AS (found_at, change_type, changed_columns)"""
    return (
        staged.filter("id IS NOT NULL")
        .groupBy("id", "load_ts")
        .agg(F.expr(f"max_by({DETAILS_STRUCT_SQL}, row_id) AS new"))
        .withColumns(comparison_columns)
        .withColumn(
            "on_arrival",
            F.expr(
                "CASE WHEN is_added THEN 'added' WHEN old != new THEN 'changed' END"
            ),
        )
        .selectExpr("id", changes_sql)
        .filter("change_type IS NOT NULL")
        .selectExpr("found_at AS load_ts", "id", "change_type", "changed_columns")
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile each listing column per load. Columns are unpivoted as strings so that one shuffle counts them all."""
    # Adding zero normalises -0.0 to 0.0; the two are equal but cast to different strings.
    value_exprs = {
        name: f"{name} + 0.0D" if name in COORDINATES else name
        for name in LISTING_COLUMNS
    }
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS STRING)" for name, expr in value_exprs.items()
    )
    unpivoted = staged.selectExpr(
        "load_ts", f"stack({len(value_exprs)}, {stack_args}) AS (column_name, value)"
    )
    return (
        aggregate_by(unpivoted, unpivoted.columns, F.count("*").alias("n"))
        .withColumn(
            "text", F.when(F.col("column_name").isin(*TEXT_COLUMNS), F.col("value"))
        )
        .groupBy("load_ts", "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(if(trim(text) = '', n, 0)) AS n_blank"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(text)) AS max_length"),
        )
    )


def classify_city_volumes(staged: DataFrame) -> DataFrame:
    """Classify row counts per load and city as low (under half the city's median), high (over twice it) or normal."""
    series_sql = "transform(loads, t -> struct(t AS load_ts, coalesce(try_element_at(seen, t), 0) AS n_rows)) AS series"
    median_sql = "(ranked[(size(ranked) - 1) DIV 2] + ranked[size(ranked) DIV 2]) / 2 AS median_rows"
    classification_sql = """CASE WHEN n_rows < median_rows / 2 THEN 'low' WHEN n_rows > median_rows * 2 THEN 'high'
        ELSE 'normal' END"""
    # Each city's map and arrays hold at most one entry per load.
    return (
        staged.filter("city IS NOT NULL")
        .groupBy("city", "load_ts")
        .agg(F.count("*").alias("n"))
        .groupBy("city")
        .agg(F.expr("map_from_entries(collect_list(struct(load_ts, n))) AS seen"))
        .withColumn("loads", _load_times(staged))
        .selectExpr("city", series_sql)
        .withColumn("ranked", F.sort_array("series.n_rows"))
        .selectExpr("city", median_sql, "series")
        .selectExpr("city", "median_rows", "inline(series)")
        .selectExpr(
            "load_ts",
            "city",
            "n_rows",
            "median_rows",
            f"{classification_sql} AS verdict",
        )
    )


def find_local_time_errors(listings: DataFrame) -> DataFrame:
    """Return distinct ids and time fields that have a ``problem``, with the expected local date and time."""
    time_columns = ["date", "time", "timezone", "datetime"]
    problem_sql = """CASE WHEN expected_date IS NULL THEN 'unknown_zone'
        WHEN expected_date != date THEN 'wrong_date' WHEN expected_time != time THEN 'wrong_time' END"""
    return (
        listings.filter(" AND ".join(f"{name} IS NOT NULL" for name in time_columns))
        .withColumn(
            "local", to_local_time(listings.sparkSession, "datetime", "timezone")
        )
        .withColumn("expected_date", F.expr("CAST(local AS DATE)"))
        .withColumn(
            "expected_time",
            F.expr("left(substring_index(CAST(local AS STRING), ' ', -1), 8)"),
        )
        .selectExpr(
            "id",
            *time_columns,
            f"{problem_sql} AS problem",
            "expected_date",
            "expected_time",
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def _non_null_bitmask(columns: Sequence[str]) -> Column:
    """Return a bitmask with one bit set for each non-null column."""
    return F.expr(
        " + ".join(f"if({name} IS NULL, 0, {_BITS[name]})" for name in columns)
    )


def _refine_match_groups(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each ``group`` so that its staged and current rows also match on the ``columns`` non-null in both.

    A row is replicated into one subgroup per null pattern on the opposite side (staged or current) of its group. The
    group key holds the shared values and the non-null bitmasks ``before`` (history) and ``after`` (staged).
    """
    rows = rows.withColumns(
        {"filled": _non_null_bitmask(columns), "digest": F.xxhash64("group")}
    )
    opposite_masks = rows.selectExpr(
        "digest", "group", "NOT is_staged AS is_staged", "filled AS other_filled"
    ).distinct()
    shared_exprs = {
        name: f"if((other_filled & {_BITS[name]}) = 0, NULL, {name})"
        for name in columns
    }
    group_key_sql = f"""struct(
        id,
        group.before + if(is_staged, other_filled, filled) AS before,
        group.after + if(is_staged, filled, other_filled) AS after,
        struct(group, {", ".join(shared_exprs.values())}) AS shared)"""
    joined = lookup(rows, opposite_masks, ["digest", "group", "is_staged"], "inner")
    for name in set(COORDINATES) & set(columns):
        joined = joined.filter(f"NOT isnan({shared_exprs[name]})")
    return joined.withColumn("group", F.expr(group_key_sql)).drop("other_filled")


def _load_times(staged: DataFrame) -> Column:
    """Return all load timestamps as an array in ascending order."""
    return timestamp_array(collect_scheduled_times(staged, "load_ts"))
