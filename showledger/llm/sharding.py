"""Partition documents into size-balanced shards, clustered by metadata with a k-d tree (one leaf per shard)."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from showledger.llm.offsets import with_offset
from showledger.llm.rows import unpack_rows
from showledger.operators.joins import lookup
from showledger.storage.scratch import materialize, materialize_with_metrics

ROW_OVERHEAD_BYTES = 16
# Only the tree, at one node per shard, is collected to the driver.
MAX_SHARDS = 1 << 20
# A point's rank on the split axis packs its coordinate into the high bits and a tie-breaking hash into the low bits.
_COORDINATE_BITS, _TIE_BITS = 22, 40
_MAX_RANK = 2 ** (_COORDINATE_BITS + _TIE_BITS) - 1
_HISTOGRAM_BINS = 4096


@dataclass
class _Split:
    """A k-d tree node. Points with a rank above ``cut`` go to the right child.

    During the median search, ``low`` and ``high`` bound the candidate ranks, and ``wanted`` is the number of bytes in
    that range that fall below the median.
    """

    axis: int = 0
    origin: float = 0.0
    scale: float = 0.0
    cut: int = _MAX_RANK
    low: int | None = None
    high: int | None = None
    wanted: float = 0.0


_SPLITS_SCHEMA = "array<struct<axis: int, origin: double, scale: double, cut: long, low: long, high: long, wanted: double>>"


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    keep_copies_together: bool = True,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 16), ``shard`` and ``slot`` (zero-based position within the shard).

    ``n_shards`` defaults to the number needed for ``target_bytes`` per shard. Each node is split at the size-weighted
    median of whichever of ``dimensions`` has the widest range relative to the whole corpus, until every node holds one
    shard. A node with an odd number of shards is split proportionally. Each split is off by at most ``tolerance`` times
    the shard size, or by half the document or duplicate group at the boundary. Slots are in pseudorandom order.

    Numeric values are used directly as coordinates, with null and NaN lowest. Non-numeric columns are hashed, including
    their nulls. Ties are broken by a document hash, so a skewed value is spread over many shards. With
    ``keep_copies_together``, identical texts share a shard unless they would fill more than half of it. Duplicate rows
    each get a slot, null text counts as zero bytes, and some shards may be empty if documents are few or very large.
    """
    axes = [f"x{axis}" for axis in range(len(dimensions))]
    rows = docs.select(
        F.struct("*").alias("row"),
        (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
            + ROW_OVERHEAD_BYTES
        ).alias("size"),
        F.xxhash64("text").alias("digest"),
        F.xxhash64("text", "doc_id").alias("lot"),
        *(
            _clamp_coordinate(docs, name).alias(axis)
            for name, axis in zip(dimensions, axes)
        ),
    )
    points, metrics = materialize_with_metrics(rows.drop("row"), n_bytes=F.sum("size"))
    n_bytes = metrics["n_bytes"] or 0
    n_shards = max(1, ceil(n_bytes / target_bytes)) if n_shards is None else n_shards
    if not axes or not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"sharding needs a dimension and from 1 to {MAX_SHARDS} shards"
        )

    if keep_copies_together:
        groups = _find_duplicate_groups(points, axes, n_bytes / n_shards / 2)
        rows, points = _colocate_duplicates(rows, groups, axes), materialize(
            _colocate_duplicates(points, groups, axes)
        )
    else:
        rows, points = (df.withColumn("tie", F.col("lot")) for df in (rows, points))

    levels, leaf_shards = _build_kd_tree(
        points, axes, n_shards, tolerance * n_bytes / n_shards
    )
    shard = F.get(_array_literal(leaf_shards, "array<int>"), F.col("node"))
    rows, points = (
        _assign_nodes(df, axes, levels).withColumn("shard", shard)
        for df in (rows, points)
    )
    sharded = with_offset(
        rows.select("row", "size", "shard", "lot"), ["shard"], "1", census=points
    )
    return unpack_rows(
        sharded, size=F.col("size"), shard=F.col("shard"), slot=F.col("offset")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as one Parquet file per shard, sorted by ``slot``."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _clamp_coordinate(docs: DataFrame, col_name: str) -> Column:
    if not isinstance(docs.schema[col_name].dataType, NumericType):
        return F.hash(docs[col_name]).cast("double")
    value = docs[col_name].cast("double")
    return F.when(
        value.isNotNull() & ~F.isnan(value),
        F.greatest(F.least(value, F.lit(1e300)), F.lit(-1e300)),
    )


def _find_duplicate_groups(
    points: DataFrame, axes: list[str], max_bytes: float
) -> DataFrame:
    """Return shared coordinates (``corner``) for each group of duplicate texts totalling at most ``max_bytes``."""
    min_coords = F.struct(*(F.min(axis).alias(axis) for axis in axes)).alias("corner")
    can_colocate = (F.count("*") > 1) & (F.sum("size") <= max_bytes)
    return materialize(
        points.groupBy("digest")
        .agg(min_coords, can_colocate.alias("whole"))
        .filter("whole")
        .drop("whole")
    )


def _colocate_duplicates(
    points: DataFrame, groups: DataFrame, axes: list[str]
) -> DataFrame:
    coords = {axis: F.coalesce(f"corner.{axis}", axis) for axis in axes}
    tiebreaker = F.expr("if(corner IS NULL, lot, digest)")
    return (
        lookup(points, groups, ["digest"])
        .withColumns({**coords, "tie": tiebreaker})
        .drop("corner")
    )


def _build_kd_tree(
    points: DataFrame, axes: list[str], n_shards: int, tolerance_bytes: float
) -> tuple[list[list[_Split]], list[int]]:
    """Return the splits at each level and the shard id of each leaf. Node n has children 2n and 2n + 1."""
    levels, shard_ranges, root_widths = [], [range(n_shards)], None
    while any(len(ids) > 1 for ids in shard_ranges):
        assigned = _assign_nodes(points, axes, levels)
        splits = [_Split() for _ in shard_ranges]
        for box in _collect_bounding_boxes(assigned, axes):
            root_widths = root_widths or box.widths
            if (n_node_shards := len(shard_ranges[box.node])) > 1:
                splits[box.node] = _split_widest_axis(
                    box, root_widths, ceil(n_node_shards / 2) / n_node_shards
                )
        while any(split.low is not None for split in splits):
            _refine_medians(assigned, axes, splits, tolerance_bytes)
        levels.append(splits)
        shard_ranges = [
            half
            for ids in shard_ranges
            for half in (ids[: ceil(len(ids) / 2)], ids[ceil(len(ids) / 2) :])
        ]
    return levels, [ids.start for ids in shard_ranges]


def _collect_bounding_boxes(points: DataFrame, axes: list[str]) -> list[Row]:
    origins = F.array(*(F.expr(f"coalesce(min({axis}), 0)") for axis in axes)).alias(
        "origins"
    )
    widths = F.array(
        *(F.expr(f"coalesce(max({axis}) - min({axis}), 0)") for axis in axes)
    ).alias("widths")
    return (
        points.groupBy("node")
        .agg(F.sum("size").alias("n_bytes"), origins, widths)
        .collect()
    )


def _split_widest_axis(
    box: Row, root_widths: list[float], left_fraction: float
) -> _Split:
    relative_widths = [
        width / root_width if root_width else 0
        for width, root_width in zip(box.widths, root_widths)
    ]
    axis = relative_widths.index(max(relative_widths))
    scale = (2**_COORDINATE_BITS - 1) / max(box.widths[axis], 1e-300)
    return _Split(
        axis,
        box.origins[axis],
        scale,
        low=0,
        high=_MAX_RANK,
        wanted=box.n_bytes * left_fraction,
    )


def _refine_medians(
    points: DataFrame, axes: list[str], splits: list[_Split], tolerance_bytes: float
) -> None:
    """Narrow each split's rank range in place to the histogram bin containing its median, in one pass over the level."""
    cumulative_bytes = F.sum("n_bytes").over(Window.partitionBy("node").orderBy("bin"))
    median_bins = (
        points.withColumn(
            "split",
            _array_literal([asdict(split) for split in splits], _SPLITS_SCHEMA)[
                F.col("node")
            ],
        )
        .withColumn("rank", _rank(F.col("split"), axes))
        .filter("rank BETWEEN split.low AND split.high")
        .selectExpr(
            "*",
            "split.wanted",
            f"(rank - split.low) DIV ((split.high - split.low) DIV {_HISTOGRAM_BINS} + 1) AS bin",
        )
        .groupBy("node", "wanted", "bin")
        .agg(
            F.sum("size").alias("n_bytes"),
            F.min("rank").alias("low"),
            F.max("rank").alias("high"),
        )
        .withColumn("wanted", F.col("wanted") - (cumulative_bytes - F.col("n_bytes")))
        .filter("wanted > 0 AND wanted <= n_bytes")
    )
    for row in median_bins.collect():
        split = splits[row.node]
        split.low, split.high, split.wanted = row.low, row.high, row.wanted
        if (
            row.low == row.high
            or min(row.wanted, row.n_bytes - row.wanted) <= tolerance_bytes
        ):
            split.cut = row.high if 2 * row.wanted >= row.n_bytes else row.low - 1
            split.low = split.high = None


def _assign_nodes(
    points: DataFrame, axes: list[str], levels: list[list[_Split]]
) -> DataFrame:
    """Add the ``node`` that each point reaches after traversing ``levels``, without a join."""

    def get_child(node: Column, splits: Column) -> Column:
        return 2 * node + (_rank(splits[node], axes) > splits[node].cut).cast("int")

    tree = _array_literal(
        [[asdict(split) for split in splits] for splits in levels],
        f"array<{_SPLITS_SCHEMA}>",
    )
    # The explode blocks predicate pushdown, which would repeat the tree traversal for every reference to the node.
    return points.withColumn(
        "node", F.explode(F.array(F.aggregate(tree, F.lit(0), get_child)))
    )


def _rank(split: Column, axes: list[str]) -> Column:
    quantized = F.coalesce(
        F.floor((F.array(*axes)[split.axis] - split.origin) * split.scale), F.lit(0)
    )
    return F.shiftleft(quantized, _TIE_BITS) + F.pmod("tie", F.lit(2**_TIE_BITS))


def _array_literal(values: list, schema: str) -> Column:
    """Build an array from a single literal, which the planner handles much faster than one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), schema)
