"""Lower-bound filters that prune old rows from history scans.

A listing stops changing once its event is over, so the rows that a load touches have recent effective start dates and
event dates. Filtering on the minimum of each lets a scan skip most of the history before any join.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from showledger.schemas import HISTORY

PRUNING_COLUMNS = ("effective_start_date", "date")


def lower_bound_aggregates(among: str = "true") -> dict[str, Column]:
    """Return a min aggregate, cast to string, for each pruning column over rows matching SQL predicate ``among``."""
    return {
        name: F.expr(f"CAST(min(if({among}, {name}, NULL)) AS STRING)")
        for name in PRUNING_COLUMNS
    }


def lower_bound_filter(lower_bounds: Mapping[str, str | None]) -> Column:
    """Build a predicate that keeps all rows covered by ``lower_bound_aggregates`` and prunes rows below the bounds."""
    predicate = F.lit(True)
    for name in PRUNING_COLUMNS:
        bound = F.lit(lower_bounds[name]).cast(HISTORY[name].dataType)
        predicate &= (
            (F.isnull(name) | (F.col(name) >= bound))
            if lower_bounds[name]
            else F.isnull(name)
        )
    return predicate
