"""Exact spatial and temporal neighbour searches that avoid pairwise comparisons in dense areas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.dates import epoch_micros
from showledger.functions.geo import AXES, chord_km, grid_cell, is_within_radius
from showledger.operators.joins import CROWD, lookup
from showledger.storage.scratch import materialize, materialize_with_metrics

# Dense cells are split into 4 x 4 x 4 subcells, down to a cell size of one micrometre.
_SUBDIVISIONS = 4
_MIN_CELL_SIDE_KM = 1e-9
# Cell width in radii. At this size, a probe searches three or four cells on average.
_RADII_PER_CELL = 4


def join_within_radius(
    probes: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Join each probe (position ``at``) to the points (position ``other_at``) within the radius.

    One side must be sparse, with a bounded number of rows in any neighbourhood.
    """
    cell_size_km = _RADII_PER_CELL * radius_km
    gridded = points.withColumn("cell", grid_cell("other_at", cell_size_km))
    return _join_on_cell(
        _explode_neighbouring_cells(probes, radius_km, cell_size_km),
        gridded,
        ["cell"],
        radius_km,
    ).drop("cell")


def sum_weights_within_radius(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float,
    by: Sequence[str] = (),
    crowd: int = CROWD,
) -> DataFrame:
    """For each distinct probe, sum the ``weight`` of the points within the radius that share its ``by`` values.

    Both inputs store their position in ``at``. Probes with no matches are omitted. A probe is compared with
    individual points only in cells of at most ``crowd`` points. Denser cells are subdivided: a subcell whose bounding
    box is fully inside the radius is counted as a whole, one fully outside is pruned, and only those on the boundary
    are searched further.
    """
    keys = [*by, "cell"]
    cell_size_km = _RADII_PER_CELL * radius_km
    chord_sq = chord_km(radius_km) ** 2
    min_dist_sq = _squared_norm(
        "greatest(low.{axis} - at.{axis}, at.{axis} - high.{axis}, 0D)"
    )
    max_dist_sq = _squared_norm(
        "greatest(at.{axis} - low.{axis}, high.{axis} - at.{axis})"
    )
    frontier = _explode_neighbouring_cells(probes, radius_km, cell_size_km)
    remaining_points = points.selectExpr(*by, "at AS other_at", "weight")
    matches = []
    while True:
        gridded = remaining_points.withColumn(
            "cell", grid_cell("other_at", cell_size_km)
        )
        dense_cells = (
            gridded.groupBy(*keys).count().filter(F.col("count") > crowd).select(*keys)
        )
        is_last = cell_size_km < _MIN_CELL_SIDE_KM or dense_cells.isEmpty()
        matches.append(
            _join_on_cell(
                frontier,
                gridded if is_last else lookup(gridded, dense_cells, keys, "anti"),
                keys,
                radius_km,
            )
        )
        if is_last:
            break
        cell_size_km /= _SUBDIVISIONS
        remaining_points = materialize(lookup(gridded, dense_cells, keys, "semi"))
        subcells = remaining_points.groupBy(
            *keys, grid_cell("other_at", cell_size_km).alias("piece")
        ).agg(
            F.sum("weight").alias("weight"),
            _bounding_box_corner("min").alias("low"),
            _bounding_box_corner("max").alias("high"),
        )
        overlaps = lookup(
            frontier, subcells, keys, "inner", min_dist_sq <= chord_sq
        ).select(
            *probes.columns,
            "weight",
            F.col("piece").alias("cell"),
            (max_dist_sq > chord_sq).alias("on_rim"),
        )
        overlaps, metrics = materialize_with_metrics(
            overlaps, n_on_rim=F.count_if("on_rim")
        )
        matches.append(overlaps.filter("NOT on_rim"))
        if not metrics["n_on_rim"]:
            break
        frontier = overlaps.filter("on_rim").drop("weight", "on_rim")
    weights = reduce(
        DataFrame.union, (df.select(*probes.columns, "weight") for df in matches)
    )
    return weights.groupBy(*probes.columns).agg(F.sum("weight").alias("weight"))


def count_rows_in_time_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    radius_micros: int,
    output_col: str,
) -> DataFrame:
    """For each distinct key and time, count the key's rows less than ``radius_micros`` away, as ``output_col``.

    The count is the difference of two running totals. Rows are pre-aggregated per timestamp, and each key's timeline
    is split into buckets that overlap by the radius, so that a hot key is spread over many window partitions.
    """
    micros = F.col("micros")

    def to_bucket(time_micros: Column) -> Column:
        return F.floor(time_micros / (24 * radius_micros))

    def running_total(offset: int) -> Column:
        window = Window.partitionBy(*keys, "stretch").orderBy("micros")
        return F.coalesce(
            F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    buckets = F.sequence(
        to_bucket(micros - radius_micros), to_bucket(micros + radius_micros)
    )
    return (
        df.groupBy(*keys, time_col)
        .count()
        .withColumn("micros", epoch_micros(time_col))
        .withColumn("stretch", F.explode(buckets))
        .withColumn(
            output_col, running_total(radius_micros - 1) - running_total(-radius_micros)
        )
        .filter(F.col("stretch") == to_bucket(micros))
        .select(*keys, time_col, output_col)
    )


def _explode_neighbouring_cells(
    probes: DataFrame, radius_km: float, cell_size_km: float
) -> DataFrame:
    """Explode each probe into one row per ``cell`` that intersects the bounding box of its search radius."""
    # Pad the radius so that rounding errors cannot exclude a neighbour in an adjacent cell.
    padded_radius_km = 1.001 * radius_km
    cells = probes
    for axis in AXES:
        first, last = (
            f"floor((at.{axis} {sign} {padded_radius_km!r}D) / {cell_size_km!r}D)"
            for sign in "-+"
        )
        cells = cells.selectExpr("*", f"explode(sequence({first}, {last})) AS {axis}")
    return cells.select(*probes.columns, F.struct(*AXES).alias("cell"))


def _join_on_cell(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    # A numeric hash as the leading join key makes the sort several times faster than sorting on the structs.
    probes, points = (
        df.withColumn("digest", F.xxhash64(*keys)) for df in (probes, points)
    )
    return lookup(
        probes,
        points,
        ["digest", *keys],
        "inner",
        is_within_radius("at", "other_at", radius_km),
    ).drop("digest")


def _bounding_box_corner(agg_func: str) -> Column:
    return F.struct(
        *(F.expr(f"{agg_func}(other_at.{axis}) AS {axis}") for axis in AXES)
    )


def _squared_norm(axis_template: str) -> Column:
    return F.expr(
        " + ".join(
            f"{axis_template} * {axis_template}".format(axis=axis) for axis in AXES
        )
    )
