"""Entity resolution for venues.

A *variant* is a distinct combination of venue attributes in the history. Variants match if they have

- the same name and city, ignoring case and whitespace, which handles relocations. A name listed under two postal
  codes concurrently is treated as two venues;
- the same numbered address, postal code or coordinates and nearly the same name before any comma, which handles typos
  and side rooms; or
- the same numbered address, or the same postal code and coordinates, in consecutive periods, which handles renames.
  Different names that are listed concurrently only share a building.

The first rule groups variants into a ``node``. The others link nodes, and each connected component is a venue. Its id
is derived from the earliest node, so it stays stable when new spellings appear.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.geo import is_valid_location
from showledger.functions.text import normalize_name, extract_digits
from showledger.operators.components import links_from_shared_keys, with_root
from showledger.operators.grouping import aggregate_by, filter_groups
from showledger.operators.joins import lookup
from showledger.operators.similar_text import find_similar_pairs
from showledger.schemas import COORDINATES, VENUE_COLUMNS
from showledger.storage.scratch import materialize

# Minimum name length for fuzzy matching. In shorter names, two edits indicate a different name rather than a typo.
_MIN_TYPO_LENGTH = 6
# Both postal codes may be listed during a relocation. A longer overlap indicates two separate venues.
_MAX_RELOCATION_DAYS = 28
# Minimum rows to infer a rename. With fewer, two venues in one building may appear consecutively by chance.
_MIN_ROWS_AT_ADDRESS, _MIN_ROWS_AT_SPOT = 2, 5

_BASE_NAME = "substring_index(node.name, ',', 1)"


def resolve_variants(history: DataFrame) -> DataFrame:
    """Return the variants that have a name, with ``master_id``, ``n_rows``, ``first_seen`` and ``last_seen``."""
    rows = history.filter("trim(venue) != ''").selectExpr(
        *VENUE_COLUMNS,
        "1L AS n_rows",
        "effective_start_date AS first_seen",
        "effective_start_date AS last_seen",
    )
    occurrences = materialize(
        aggregate_by(rows, VENUE_COLUMNS, *occurrence_aggregates())
    )
    variants = materialize(_with_node(occurrences))
    # Spellings appear and disappear at random, so cluster them before detecting renames.
    clusters = materialize(
        with_root(
            variants,
            _link_similar_names(variants).union(_link_unlocated_rooms(variants)),
        )
    )
    clusters = clusters.withColumnRenamed("node", "spelling").withColumnRenamed(
        "root", "node"
    )
    components = with_root(clusters, _link_renamed_venues(clusters))
    master_ids = components.groupBy("root").agg(
        F.expr("md5(to_json(min((first_seen, spelling)).spelling)) AS master_id")
    )
    return lookup(components, master_ids, ["root"]).select(
        "master_id", *occurrences.columns
    )


def occurrence_aggregates() -> list[Column]:
    """Return the aggregates that roll up ``n_rows``, ``first_seen`` and ``last_seen`` across variants."""
    return [
        F.sum("n_rows").alias("n_rows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _with_node(variants: DataFrame) -> DataFrame:
    """Add ``node``: the normalized name, place and, for a less frequent same-name venue there, its postal code."""
    # Without a city, fall back to the full address to keep same-name venues in different places separate.
    full_address = F.to_json(F.struct("country", "postal_code", "address"))
    place = F.coalesce(F.nullif(normalize_name("city"), F.lit("")), full_address)
    postal_code = F.expr("nullif(upper(replace(postal_code, ' ')), '')")
    normalized = variants.withColumns(
        {"name": normalize_name("venue"), "place": place, "code": postal_code}
    )
    overlap_days = "datediff(least(last_seen, main.last_seen), greatest(first_seen, main.first_seen))"
    same_name_venues = (
        _pair_with_most_frequent(
            normalized.filter("code IS NOT NULL"), ["name", "place"], "code"
        )
        .filter(f"{overlap_days} > {_MAX_RELOCATION_DAYS}")
        .selectExpr("name", "place", "code", "code AS branch")
    )
    with_branch = lookup(normalized, same_name_venues, ["name", "place", "code"])
    return with_branch.selectExpr(
        *variants.columns,
        "code",
        "struct(name, place, coalesce(branch, '') AS branch) AS node",
    )


def _address_match_keys() -> list[Column]:
    """Return two match keys: address plus city, and address plus postal code."""
    # An address without a house number, such as "to be announced", may be shared by any number of venues.
    address = F.when(extract_digits("address") != "", normalize_name("address"))
    return [F.concat(address, F.lit(", "), area) for area in ("node.place", "code")]


def _coordinate_key() -> Column:
    return F.when(is_valid_location(), F.concat_ws(" ", *COORDINATES))


def _link_similar_names(variants: DataFrame) -> DataFrame:
    """Link nodes in the same area whose base names match exactly or approximately."""
    base_names = (
        variants.withColumn(
            "area",
            F.explode(F.array("code", _coordinate_key(), _address_match_keys()[0])),
        )
        .selectExpr("node", f"{_BASE_NAME} AS text", "area")
        .filter("area != ''")
    )
    exact_keys = base_names.selectExpr("node", "struct(area, text) AS key")
    base_names = base_names.filter(F.length("text") >= _MIN_TYPO_LENGTH)
    # Exact matches are already linked, so deduplicate names before fuzzy matching.
    spellings = (
        base_names.groupBy("area", "text")
        .agg(F.min("node").alias("label"))
        .withColumn("digits", extract_digits("text"))
    )
    spellings = materialize(filter_groups(spellings, ["area"], "count(*) > 1"))
    return links_from_shared_keys(exact_keys).union(
        find_similar_pairs(spellings, ["area", "digits"]).select("a", "b")
    )


def _link_renamed_venues(variants: DataFrame) -> DataFrame:
    """Link consecutive names at a site where exactly one name ends and exactly one begins next."""
    sites = [
        (address_key, _MIN_ROWS_AT_ADDRESS) for address_key in _address_match_keys()
    ]
    sites.append((F.concat(_coordinate_key(), F.lit(", "), "code"), _MIN_ROWS_AT_SPOT))
    sites = F.array(
        *(F.struct(site.alias("site"), F.lit(n).alias("min_rows")) for site, n in sites)
    )
    # Each window partition has two rows (start and end) for each name used at the site.
    site_window = Window.partitionBy("site").orderBy("at", F.desc("begins"), "node")
    is_single_end = ~F.col("begins") & F.lag("begins").over(site_window)
    next_is_single_start = F.lead("begins").over(site_window) & ~F.lead(
        "begins", 2
    ).over(site_window)
    return (
        variants.select("*", F.inline(sites))
        .filter("site IS NOT NULL")
        .groupBy("site", "min_rows", "node")
        .agg(*occurrence_aggregates())
        .filter("n_rows >= min_rows")
        .selectExpr(
            "site",
            "node",
            "stack(2, first_seen, true, last_seen, false) AS (at, begins)",
        )
        .withColumns(
            {
                "a": F.col("node"),
                "b": F.when(
                    is_single_end & next_is_single_start,
                    F.lead("node").over(site_window),
                ),
            }
        )
        .filter(extract_digits("a.name") == extract_digits("b.name"))
        .select("a", "b")
    )


def _link_unlocated_rooms(variants: DataFrame) -> DataFrame:
    """Link side rooms that have neither a postal code nor valid coordinates to their base name in the same city."""
    rooms = variants.filter("code IS NULL AND contains(node.name, ',')").filter(
        ~is_valid_location().eqNullSafe(True)
    )
    return rooms.select(
        F.col("node").alias("a"),
        F.col("node").withField("name", F.expr(_BASE_NAME)).alias("b"),
    )


def _pair_with_most_frequent(
    variants: DataFrame, keys: list[str], column: str
) -> DataFrame:
    """Aggregate occurrences per key and ``column`` value, pairing the most frequent (``main``) with each other value."""
    occurrences = variants.groupBy(*keys, column).agg(*occurrence_aggregates())
    most_frequent = occurrences.groupBy(*keys).agg(
        F.max(F.struct("n_rows", "last_seen", "first_seen", column)).alias("main")
    )
    return lookup(occurrences, most_frequent, keys, "inner").filter(
        f"{column} != main.{column}"
    )
