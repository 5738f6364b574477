"""Merge rules for applying loads to an SCD Type 2 history.

Each rule takes a series of loads and the current rows for their ids. The result is the same as applying the loads
sequentially, but the history is processed once instead of once per load. Terminology:

turn
    The 1-based index of a load within the series. Turn 0 represents the history before the series.
variant
    A distinct listing of an id, identified by ``id`` and the ``details`` struct. Loads are mostly redundant, so their
    rows and the current rows for their ids are first deduplicated into variants, with per-turn aggregates in arrays.
lifetime
    The validity interval of some ``copies`` of a variant, from turn ``opened_in`` until turn ``closed_in``, if set.
change
    A record to store in the history: a listing, the ``turn`` that changes it, ``opened_in`` and ``n``. Each inserted
    row produces one change with n = 1, and each closed lifetime produces one with n = -copies.

For example, an event's current name is A and three loads list it as A, B and B. Under the standard rule::

    variant   copies_in      against_in     lifetime
    A         [1, 1, 0, 0]   [-, 0, 1, 1]   opened_in 0, closed_in 2
    B         [0, 0, 1, 1]   [-, 1, 0, 0]   opened_in 3, since turn 2 still matched a current row

Current rows contain the listing columns and ``effective_start_date``. That column and any extra columns are
aggregated with ``min`` and passed through to the changes that close those rows.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.comparisons import DETAILS_STRUCT_SQL, details_differ_sql
from showledger.operators.copies import repeat_rows
from showledger.operators.joins import CROWD, lookup
from showledger.operators.stand_ins import stand_ins
from showledger.schemas import LISTING_COLUMNS
from showledger.storage.scratch import materialize, materialize_with_metrics

# A set of turns must fit in a bigint bitmask, and every variant stores one aggregate per turn.
MAX_TURNS = 32


class LoadSeries(NamedTuple):
    """An ordered series of loads to apply. ``rows`` contains the listing columns and ``turn``; a turn may be empty.

    ``ids`` holds each id's ``n_rows`` across all turns, including turn 0, and ``most_rows`` is the maximum ``n_rows``.
    """

    rows: DataFrame
    n_turns: int
    ids: DataFrame
    most_rows: int

    @property
    def turns(self) -> range:
        return range(self.n_turns + 1)

    def per_turn(self, template: str) -> Column:
        """Build an array column by formatting the SQL expression ``template`` with each ``{turn}``."""
        return F.expr(
            f"array({', '.join(template.format(turn=turn) for turn in self.turns)})"
        )


class MergeResult(NamedTuple):
    """The changes produced by a load series, and the reason for each rejected turn."""

    changes: DataFrame
    rejected: Mapping[int, str]


def close_or_insert(current: DataFrame, series: LoadSeries) -> MergeResult:
    """Apply the standard rule, equivalent to one SQL MERGE on ``id`` per load.

    A current row is closed if a load row with the same id conflicts with it. A load row is inserted if its id is
    null or has no current row. A load is rejected if two of its rows would close the same current row. As a result,
    a changed event is only reinserted by the next load that lists it, changes to or from null are not detected, and
    an event that is no longer listed stays current.

    Conflicts between listings do not depend on load order, so they are computed once, up front. The only
    order-dependent step is a short replay of the turns for each id.
    """
    rows, hot_ids, max_rows_per_id = _get_affected_rows(current, series)
    aggregates = [
        series.per_turn("count_if(turn = {turn})").alias("copies_in"),
        *_passthrough_aggregates(current),
    ]
    # Choose the strategy per id by row count. The skew handling path is skipped if there are no hot ids.
    regular_rows = (
        lookup(rows, hot_ids, ["id"], "anti") if max_rows_per_id > CROWD else rows
    )
    variants = _count_conflicts_directly(
        _aggregate_variants(regular_rows.repartition("id"), *aggregates), series
    )
    if max_rows_per_id > CROWD:
        hot_variants = materialize(
            _aggregate_variants(lookup(rows, hot_ids, ["id"], "semi"), *aggregates)
        )
        variants = variants.unionByName(
            _count_conflicts_with_representatives(hot_variants, series)
        )
    may_fail = series.per_turn(
        "bool_or(against_in[{turn}] > 1 AND array_max(slice(copies_in, 1, {turn})) > 0)"
    )
    variants, metrics = materialize_with_metrics(variants, in_doubt=may_fail)

    # Whether a load is rejected depends on earlier rejections, so iterate to a fixed point. Each replay resolves at
    # least one more turn, and the initial estimate is usually correct.
    assumed_rejected = {turn for turn in series.turns if metrics["in_doubt"][turn]}
    insertions, rejected = _walk(variants, series, skipping=assumed_rejected)
    while rejected.keys() != assumed_rejected:
        assumed_rejected = set(rejected)
        insertions, rejected = _walk(variants, series, skipping=assumed_rejected)

    candidates = _build_candidate_lifetimes(
        lookup(variants, insertions, ["id"]), series, skipping=rejected
    )
    changes = _lifetimes_to_changes(
        candidates.filter("opened_in = 0 OR array_contains(inserted_in, opened_in)"),
        max_rows_per_id,
    )
    null_id_rows = series.rows.filter(
        F.isnull("id") & ~F.col("turn").isin(list(rejected))
    )
    null_id_inserts = null_id_rows.selectExpr(
        *LISTING_COLUMNS, "turn", "turn AS opened_in", "1L AS n"
    )
    return MergeResult(
        changes.unionByName(null_id_inserts, allowMissingColumns=True), rejected
    )


def close_and_insert(current: DataFrame, series: LoadSeries) -> MergeResult:
    """Apply the versioned rule: the same load closes a changed event's rows and inserts its new version.

    Comparisons are null-safe. Each load is deduplicated to the row with the highest ``row_id`` per id and null ids
    are ignored, so no load is rejected.
    """
    rows, _, _ = _get_affected_rows(current, series)
    max_row_ids = series.per_turn("max(if(turn = {turn}, row_id, NULL))").alias(
        "own_row_in"
    )
    n_current = F.expr("count_if(turn = 0) AS n_current")
    variants = materialize(
        _aggregate_variants(
            rows, max_row_ids, n_current, *_passthrough_aggregates(current)
        )
    )
    id_stats = variants.groupBy("id").agg(
        F.expr("count_if(n_current > 0) AS n_current_variants"),
        series.per_turn("max(own_row_in[{turn}])").alias("used_row_in"),
    )
    # For turn 0 and each turn that lists the id, flag whether this variant is the id's only current version.
    steps_sql = f"""transform(
        filter(sequence(0, {series.n_turns}), turn -> turn = 0 OR used_row_in[turn] IS NOT NULL),
        turn -> named_struct('turn', turn, 'holds', if(
            turn = 0, n_current > 0 AND n_current_variants = 1, own_row_in[turn] <=> used_row_in[turn])))"""
    openings_sql = "filter(steps, (step, i) -> if(i = 0, n_current > 0, step.holds AND NOT steps[i - 1].holds))"
    closings_sql = "filter(steps, step -> step.turn > opened_in AND NOT (step.holds AND held_alone))"
    lifetimes = (
        lookup(variants, id_stats, ["id"])
        .filter("n_current = 0 OR n_current_variants > 1 OR own_row_in != used_row_in")
        .withColumn("steps", F.expr(steps_sql))
        .selectExpr("*", f"inline({openings_sql}) AS (opened_in, held_alone)")
        .selectExpr(
            "*",
            f"get({closings_sql}, 0).turn AS closed_in",
            "if(opened_in = 0, n_current, 1) AS copies",
        )
    )
    return MergeResult(_lifetimes_to_changes(lifetimes, most_copies=1), {})


def close_current_rows(current: DataFrame) -> DataFrame:
    """Return the changes that close the given current rows in a single turn."""
    variants = _aggregate_variants(
        current, F.expr("-count(*) AS n"), *_passthrough_aggregates(current)
    )
    return variants.selectExpr("*", "details.*", "1 AS turn", "0 AS opened_in")


def _get_affected_rows(
    current: DataFrame, series: LoadSeries
) -> tuple[DataFrame, DataFrame, int]:
    """Return the load rows with a non-null id, unioned with the current rows for those ids as turn 0.

    Also returns the hot ids (more than ``CROWD`` such rows) and the maximum row count per id.
    """
    load_rows = series.rows.filter("id IS NOT NULL")
    rows = current.withColumn("turn", F.lit(0)).unionByName(
        load_rows, allowMissingColumns=True
    )
    return (
        rows,
        series.ids.filter(F.col("n_rows") > CROWD).select("id"),
        series.most_rows,
    )


def _aggregate_variants(rows: DataFrame, *aggregates: Column) -> DataFrame:
    return rows.groupBy("id", F.expr(f"{DETAILS_STRUCT_SQL} AS details")).agg(
        *aggregates
    )


def _passthrough_aggregates(current: DataFrame) -> list[Column]:
    return [
        F.min(name).alias(name)
        for name in current.columns
        if name not in LISTING_COLUMNS
    ]


def _count_conflicts_directly(variants: DataFrame, series: LoadSeries) -> DataFrame:
    """Add ``against_in``, the per-turn count of rows that conflict with each variant. Expects no hot ids.

    Most ids are identical in the loads and the history. They cannot produce changes and are filtered out.
    """
    id_variants = F.collect_list(F.struct("details", "copies_in")).over(
        Window.partitionBy("id")
    )
    conflict_counts_sql = f"""aggregate(
        filter(rivals, rival -> {details_differ_sql("details", "rival.details")}),
        array_repeat(0L, {len(series.turns)}),
        (totals, rival) -> zip_with(totals, rival.copies_in, (total, copies) -> total + copies)) AS against_in"""
    return (
        variants.withColumn("rivals", id_variants)
        .filter(
            f"size(rivals) > 1 OR copies_in[0] = 0 OR {details_differ_sql('details', 'details')}"
        )
        .selectExpr(*variants.columns, conflict_counts_sql)
    )


def _count_conflicts_with_representatives(
    variants: DataFrame, series: LoadSeries
) -> DataFrame:
    """Add ``against_in``, even for hot ids. Counts of 0 and 1 are exact; higher counts only mean "more than one"."""
    load_variants = variants.selectExpr(
        "*", "posexplode(copies_in) AS (turn, copies)"
    ).filter("turn > 0 AND copies > 0")
    representatives = (
        stand_ins(load_variants, ["id", "turn"])
        .groupBy("id", F.col("details").alias("rival"))
        .agg(
            series.per_turn("sum(if(turn = {turn}, copies, 0))").alias(
                "rival_copies_in"
            )
        )
    )
    return (
        lookup(
            variants,
            representatives,
            ["id"],
            condition=F.expr(details_differ_sql("details", "rival")),
        )
        .groupBy(*variants.columns)
        .agg(
            series.per_turn("coalesce(sum(rival_copies_in[{turn}]), 0)").alias(
                "against_in"
            )
        )
    )


def _build_candidate_lifetimes(
    variants: DataFrame, series: LoadSeries, skipping: Collection[int]
) -> DataFrame:
    """Return, for each variant and each turn that lists it, the lifetime it would have if inserted in that turn."""
    applied_turns = [turn for turn in series.turns if turn not in skipping]
    when_clauses = " ".join(
        f"WHEN opened_in < {turn} AND against_in[{turn}] > 0 THEN {turn}"
        for turn in applied_turns
    )
    return (
        variants.selectExpr("*", "posexplode(copies_in) AS (opened_in, copies)")
        .filter(f"copies > 0 AND opened_in IN ({', '.join(map(str, applied_turns))})")
        .withColumn("closed_in", F.expr(f"CASE {when_clauses} END"))
    )


def _walk(
    variants: DataFrame, series: LoadSeries, skipping: Collection[int]
) -> tuple[DataFrame, dict[int, str]]:
    """Replay the turns not in ``skipping``, returning the turns that insert each id and the rejected turns.

    A turn inserts an id's rows as a new *generation* if an earlier turn closed the last row of the previous one.
    A turn is rejected if several of its rows conflict with a row that is current at that point.
    """
    failure_mask_sql = " + ".join(
        f"if(against_in[{turn}] > 1 AND opened_in < {turn} AND {turn} <= until, {1 << turn}L, 0L)"
        for turn in series.turns
    )
    generations_sql = """aggregate(
        possible,
        slice(possible, 1, 0),
        (so_far, next) -> if(try_element_at(so_far, -1).until >= next.opened_in, so_far, so_far || array(next)))"""
    replayed = (
        _build_candidate_lifetimes(variants, series, skipping)
        .withColumn("until", F.expr(f"coalesce(closed_in, {series.n_turns})"))
        .groupBy("id", "opened_in")
        .agg(
            F.expr("max(until) AS until"),
            F.expr(f"bit_or({failure_mask_sql}) AS failing_bits"),
        )
        .groupBy("id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(opened_in, until, failing_bits))) AS possible"
            )
        )
        .selectExpr("id", f"{generations_sql} AS generations")
        .selectExpr(
            "id",
            "generations.opened_in AS inserted_in",
            "aggregate(generations.failing_bits, 0L, (some, more) -> some | more) AS failing_bits",
        )
    )
    example_ids = series.per_turn("min(if(getbit(failing_bits, {turn}) = 1, id, NULL))")
    replayed, metrics = materialize_with_metrics(replayed, ids=example_ids)
    reason = "several rows would close the current row of event {!r}"
    rejected = {
        turn: reason.format(event_id)
        for turn, event_id in enumerate(metrics["ids"])
        if event_id is not None
    }
    return (
        replayed.filter("array_max(inserted_in) > 0").select("id", "inserted_in"),
        rejected,
    )


def _lifetimes_to_changes(lifetimes: DataFrame, most_copies: int) -> DataFrame:
    unpivot_sql = "stack(2, opened_in, 1L, copies, closed_in, -copies, 1L) AS (turn, n, n_changes)"
    changes = lifetimes.selectExpr("*", unpivot_sql).filter("turn > 0")
    return repeat_rows(changes, "n_changes", at_most=most_copies).select(
        "*", "details.*"
    )
