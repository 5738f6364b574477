"""SQL views over the warehouse for dashboards and ad-hoc queries."""

from showledger.functions.dates import WEEK_OF_YEAR_SQL
from showledger.plans.star import StarSchema
from showledger.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Register temporary views for ``event_history`` and, if it has been published, the star schema.

    The star schema views are ``dim_event``, ``dim_venue`` and ``fct_events``. Every view is a snapshot as of
    registration. Also defines ``week_of_year(day)``, the dashboard's Sunday-based week number; Spark's built-in
    ``EXTRACT(WEEK FROM day)`` returns the ISO week.
    """
    tables = {"event_history": warehouse.history()}
    if "fct_events" in (store := warehouse.store("star")):
        tables |= StarSchema.published_in(store)._asdict()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    week_sql = WEEK_OF_YEAR_SQL.format(day="day")
    warehouse.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION week_of_year(day DATE) RETURNS BIGINT RETURN {week_sql}"
    )
