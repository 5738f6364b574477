"""Key extraction from JSON documents with an unknown schema."""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"(?>[^"\\]*)(?>\\.[^"\\]*)*+"'
# Captures everything up to the next string or number value, then matches that value without capturing it.
_NEXT_VALUE_PATTERN = (
    rf'\G((?>[^"0-9-]+|{_STRING_PATTERN}(?=\s*+:))*+)(?>{_STRING_PATTERN}|[0-9.eE+-]+)'
)


def shape(document: Column | str) -> Column:
    """Blank every string and number value in a JSON string, so documents with the same structure compare equal."""
    return F.regexp_replace(document, _NEXT_VALUE_PATTERN, '$1""')


def extract_key_paths(document: Column | str) -> Column:
    """Return the distinct dotted paths of all keys in a JSON string, at any depth. Array indices are omitted."""

    # Nested so that they are pickled by value and the executors don't need this library installed.
    def parse_key_paths(text: str | None) -> list[str]:
        try:
            paths = set()
            stack = [("", json.loads(text or "null"))]
        except json.JSONDecodeError:
            return []
        while stack:
            prefix, value = stack.pop()
            if isinstance(value, list):
                stack.extend((prefix, item) for item in value)
            elif isinstance(value, dict):
                paths.update(prefix + key for key in value)
                stack.extend((f"{prefix}{key}.", item) for key, item in value.items())
        return list(paths)

    @F.pandas_udf("array<string>")
    def parse_key_paths_udf(texts: pd.Series) -> pd.Series:
        return texts.map(parse_key_paths)

    return parse_key_paths_udf(document)
