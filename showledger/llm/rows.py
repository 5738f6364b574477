"""Document keys, and helpers that keep input columns from colliding with an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies and orders documents. Rows with the same doc_id and text count as one document.
KEY = ["id", "variant"]
DOC_KEY_SCHEMA = "id bigint, variant bigint"
NULL_ID_SENTINEL = 2**63 - 1


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``KEY`` columns and ``row``, a struct of all input columns.

    Documents with a null id sort last, and different texts with the same id are ordered by hash.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("text", F.isnull("doc_id")).alias("variant"),
        F.struct("*").alias("row"),
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the ``KEY`` columns and ``text``, replacing null text with an empty string."""
    return to_keyed_rows(docs).select(*KEY, text_or_empty("row.text").alias("text"))


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def unpack_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct into columns and append ``new_cols``, which replace any fields of the same name."""
    retained = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained),
        *(col.alias(name) for name, col in new_cols.items())
    )
