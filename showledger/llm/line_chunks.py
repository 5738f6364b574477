"""Deduplicate multi-line passages across the corpus using content-defined chunking."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.llm.rows import KEY, to_keyed_rows, unpack_rows
from showledger.llm.steps import run_with_cleanup
from showledger.operators.grouping import filter_groups
from showledger.storage.scratch import materialize

_CHUNKS_SCHEMA = "array<struct<first_line: int, n_lines: int>>"


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Split ``text`` into chunks of lines and remove every chunk that is byte-identical to an earlier one.

    ``chunk_lines`` defines the chunks. They are grouped by hash first; only those with a duplicate hash are shuffled
    with their bytes for exact comparison. Earlier means a smaller ``doc_id``, or an earlier line.

    Returns every input row with its cleaned ``text``, the original ``n_lines``, and ``removed``, the removed chunks as
    ``first_line`` (zero-based) and ``n_lines``. Lines are split on line feeds. A null text stays null and has no lines.
    Blank chunks and texts with fewer than ``min_lines`` lines are always kept. Null ids sort last. Rows with the same
    id and text count as one document, so they are not deduplicated against each other.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError("min_lines must be at least 2, and window from 1 to 64")
    rows = to_keyed_rows(docs)

    def find_candidate_chunks() -> DataFrame:
        chunks = _explode_chunks(
            rows,
            F.split("row.text", "\n"),
            lambda doc_lines: chunk_lines(doc_lines, min_lines, window),
        )
        eligible = chunks.filter(
            (F.col("chunk.n_lines") >= min_lines) & F.col("bytes").rlike(r"\S")
        )
        hashed = materialize(
            eligible.select(*KEY, "chunk", F.xxhash64("bytes").alias("digest"))
        )
        hash_matches = filter_groups(hashed, ["digest"], "count(*) > 1")
        return hash_matches.groupBy(*KEY).agg(
            F.array_sort(F.collect_set("chunk")).alias("suspects")
        )

    candidates = run_with_cleanup(docs.sparkSession, find_candidate_chunks)
    # The candidates grow with the corpus, so always use a shuffle join. Both consumers below read whole rows
    # from the shuffle, which lets Spark write it once and reuse the exchange.
    rows_with_candidates = rows.join(candidates.hint("shuffle_hash"), KEY, "left")
    lines = _evaluate_once(F.col("row"), lambda row: F.split(row.text, "\n"))
    empty_chunks = F.array().cast(_CHUNKS_SCHEMA)
    # Finding the first occurrences needs only a partial aggregate, and avoids joining back to every duplicate.
    first_occurrences = (
        _explode_chunks(
            rows_with_candidates, lines, lambda _: F.coalesce("suspects", empty_chunks)
        )
        .groupBy(F.xxhash64("bytes"), "bytes")
        .agg(F.min(F.struct(*KEY, "chunk")).alias("earliest"))
        .select("earliest.*")
        .groupBy(*KEY)
        .agg(F.collect_list("chunk").alias("originals"))
    )
    removed = _subtract_chunks(
        F.coalesce("suspects", empty_chunks), F.coalesce("originals", empty_chunks)
    )
    rows_with_removals = rows_with_candidates.join(
        first_occurrences, KEY, "left"
    ).select("row", lines.alias("lines"), removed.alias("removed"))
    return unpack_rows(
        rows_with_removals,
        text=F.when(F.size("removed") == 0, F.col("row.text")).otherwise(
            _text_without_chunks(F.col("lines"), F.col("removed"))
        ),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        removed=F.col("removed"),
    )


def chunk_lines(lines: Column, min_lines: int, window: int) -> Column:
    """Split an array of lines into content-defined chunks, each given as ``first_line`` and ``n_lines``.

    A chunk ends at a line where the rolling hash of the last ``window`` lines is below that of its ``min_lines - 1``
    neighbours on either side. Boundaries depend only on nearby lines, so a passage is split the same way wherever it
    appears. Local minima cannot be close together, so chunks have at least ``min_lines`` lines, and
    ``2 * min_lines - 1`` on average.
    """

    def compute_rolling_hashes(hashes: Column) -> Column:
        def cyclic_polynomial_hash(line_hash: Column, line_index: Column) -> Column:
            preceding_hashes = (
                _rotate_left(F.coalesce(F.get(hashes, line_index - lag), F.lit(0)), lag)
                for lag in range(1, window)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), preceding_hashes, line_hash)

        return F.transform(hashes, cyclic_polynomial_hash)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def get_boundary_after(current_hash: Column, line_index: Column) -> Column:
            neighbours = (
                F.get(rolling_hashes, line_index + offset)
                for offset in range(1 - min_lines, min_lines)
                if offset
            )
            meets_min_length = (line_index + 1).between(
                min_lines, F.size(rolling_hashes) - min_lines
            )
            return F.when(
                meets_min_length & (current_hash < F.least(*neighbours)), line_index + 1
            )

        return F.concat(
            F.array(F.lit(0)),
            F.array_compact(F.transform(rolling_hashes, get_boundary_after)),
            F.array(F.size(rolling_hashes)),
        )

    def boundaries_to_chunks(boundaries: Column) -> Column:
        starts = F.slice(boundaries, 1, F.size(boundaries) - 1)
        return F.transform(
            starts, lambda start, i: F.struct(start, F.get(boundaries, i + 1) - start)
        ).cast(_CHUNKS_SCHEMA)

    return _evaluate_once(
        _evaluate_once(
            _evaluate_once(
                F.transform(lines, lambda line: F.xxhash64(line)),
                compute_rolling_hashes,
            ),
            find_boundaries,
        ),
        boundaries_to_chunks,
    )


def _explode_chunks(
    rows: DataFrame, lines: Column, chunk_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per chunk, with ``KEY``, ``chunk`` and its ``bytes``."""

    def extract_chunks(doc_lines: Column) -> Column:
        def with_bytes(chunk: Column) -> Column:
            content = F.array_join(
                F.slice(doc_lines, chunk.first_line + 1, chunk.n_lines), "\n"
            )
            return F.struct(chunk.alias("chunk"), content.alias("bytes"))

        return F.transform(chunk_fn(doc_lines), with_bytes)

    return rows.select(
        *KEY,
        F.inline(F.when(F.isnotnull("row.text"), _evaluate_once(lines, extract_chunks)))
    )


def _subtract_chunks(chunks: Column, excluded: Column) -> Column:
    """Apply ``array_except`` to chunks encoded as bigints, since it takes quadratic time on structs."""

    def encode_chunk(chunk: Column) -> Column:
        return F.shiftleft(chunk.first_line.cast("bigint"), 32) + chunk.n_lines

    remaining = F.array_except(
        F.transform(chunks, encode_chunk), F.transform(excluded, encode_chunk)
    )
    return F.transform(
        remaining, lambda encoded: F.struct(F.shiftright(encoded, 32), encoded % 2**32)
    ).cast(_CHUNKS_SCHEMA)


def _text_without_chunks(lines: Column, removed: Column) -> Column:
    """Rebuild the text from the lines outside the ``removed`` chunks, which must be sorted."""

    def get_lines_before_chunk(i: Column) -> Column:
        previous_chunk = F.get(removed, i - 1)
        next_chunk = F.get(removed, i)
        start = F.coalesce(previous_chunk.first_line + previous_chunk.n_lines, F.lit(0))
        return F.slice(
            lines, start + 1, F.coalesce(next_chunk.first_line, F.size(lines)) - start
        )

    return F.array_join(
        F.flatten(
            F.transform(F.sequence(F.lit(0), F.size(removed)), get_lines_before_chunk)
        ),
        "\n",
    )


def _rotate_left(value: Column, n_bits: int) -> Column:
    return F.shiftleft(value, n_bits).bitwiseOR(
        F.shiftrightunsigned(value, 64 - n_bits)
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once even if ``fn`` references it for every element of an array."""
    return F.get(F.transform(F.array(value), fn), 0)
