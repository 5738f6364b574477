"""Time zone conversion using IANA zone names."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IANA names missing from Java, mapped to equivalent zones that Java supports.
_JAVA_ZONE_FALLBACKS = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def to_local_time(spark: SparkSession, utc: str, zone: str) -> Column:
    """Convert column ``utc`` to the time zone in column ``zone``. Returns null unless that is an exact IANA name.

    Spark itself would fail on an unknown name, and would accept offsets and abbreviations that are not zone names.
    """
    jvm = spark._jvm
    zone_ids = jvm.String.join(",", jvm.java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    names_sql = ", ".join(
        f"'{name}'" for name in sorted(zone_ids) if not name.startswith("SystemV/")
    )
    fallback_sql = " ".join(
        f"WHEN {zone} = '{name}' THEN '{target}'"
        for name, target in _JAVA_ZONE_FALLBACKS.items()
    )
    return F.expr(
        f"convert_timezone('UTC', CASE WHEN {zone} IN ({names_sql}) THEN {zone} {fallback_sql} END, {utc})"
    )
