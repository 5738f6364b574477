"""Find which of each text's keys occur more than once in the corpus, shuffling only a few bytes per key.

Texts have far too many shingles or anchors to use one row per key, so texts are grouped into batches and keys into
buckets. Each batch sends its keys to their buckets, packed into a few rows, and receives the duplicated keys back.
A batch sends each key at most twice, so the load of a hot key on its bucket grows only with the number of batches.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.llm.arrays import run_starts, mix64, iter_text_batches
from showledger.llm.key_messages import HALF, KeyMessages
from showledger.operators.joins import lookup
from showledger.storage.parquet import observe_metrics
from showledger.storage.scratch import materialize

_BATCH_BYTES = 8 << 20
_ROW_BYTES = 64
# Arrays built from a slice of this size fit in the CPU cache.
_SLICE_BYTES = 1 << 19

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
SharedKeyPredicate = Callable[[np.ndarray], np.ndarray]


def map_with_shared_keys(
    texts: DataFrame,
    key_fn: KeyExtractor,
    map_fn: Callable[[pa.RecordBatch, SharedKeyPredicate], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each slice of ``texts``, passing it a predicate for keys that occur more than once.

    ``key_fn`` returns a slice's 64-bit keys, one per occurrence to count. The predicate has no false negatives and a
    false positive rate of about 1 in 4,000. The columns other than ``text`` must identify each distinct row. Duplicate
    rows are processed at least once.
    """
    texts, n_bytes = _deduplicate_hot_rows(texts)
    n_groups = max(
        4 * texts.sparkSession.sparkContext.defaultParallelism,
        ceil(n_bytes / _BATCH_BYTES),
    )
    messages = KeyMessages.among(n_groups)

    def encode_keys(keys: np.ndarray) -> np.ndarray:
        """Encode each key with its bucket in the high half and its fingerprint in the low half."""
        return mix64(keys) % (np.uint64(n_groups) << HALF)

    def build_requests(rows: pa.Table) -> pa.Table:
        codes = np.sort(
            np.concatenate(
                [encode_keys(key_fn(text_slice)) for text_slice in _iter_slices(rows)]
            )
        )
        capped_codes = np.concatenate((codes[:2], codes[2:][codes[2:] != codes[:-2]]))
        return messages.pack(capped_codes, sender=rows["batch"][0].as_py())

    def build_responses(requests: pa.Table) -> pa.Table:
        by_fingerprint = np.sort(_swap_halves(messages.unpack(requests)))
        counts = np.diff(run_starts(by_fingerprint >> HALF), append=len(by_fingerprint))
        shared_codes = np.sort(
            _swap_halves(by_fingerprint[np.repeat(counts > 1, counts)])
        )
        return messages.pack(
            shared_codes[run_starts(shared_codes)],
            sender=requests["receiver"][0].as_py(),
        )

    def process_batch(rows: pa.Table, responses: pa.Table) -> pa.Table:
        shared_codes = np.append(np.sort(messages.unpack(responses)), ~np.uint64(0))

        def is_shared(keys: np.ndarray) -> np.ndarray:
            codes = encode_keys(keys)
            return shared_codes[np.searchsorted(shared_codes, codes)] == codes

        return pa.Table.from_batches(
            [map_fn(text_slice, is_shared) for text_slice in _iter_slices(rows)]
        )

    batch_id = F.pmod(F.xxhash64(*texts.drop("text").columns), F.lit(n_groups))
    requests = (
        texts.withColumn("batch", batch_id)
        .groupBy("batch")
        .applyInArrow(build_requests, messages.schema)
    )
    responses = messages.deliver(
        messages.deliver(requests).applyInArrow(build_responses, messages.schema)
    )
    return (
        texts.withColumn("batch", batch_id)
        .groupBy("batch")
        .cogroup(responses)
        .applyInArrow(process_batch, schema)
    )


def _deduplicate_hot_rows(texts: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate rows that repeat often enough to overflow a batch. Also return the total input size in bytes."""
    key_cols = texts.drop("text").columns
    n_bytes = F.sum(F.octet_length("text") + _ROW_BYTES)
    is_hot = (F.count("*") > 1) & (n_bytes > _BATCH_BYTES)
    sizes = texts.groupBy(*key_cols).agg(
        n_bytes.alias("n_bytes"), is_hot.alias("is_flood")
    )
    sizes, metrics = observe_metrics(
        sizes, n_bytes=F.sum("n_bytes"), n_floods=F.count_if("is_flood")
    )
    hot_keys = materialize(sizes.filter("is_flood").select(*key_cols))
    if metrics.get["n_floods"]:
        texts = lookup(texts, hot_keys, key_cols, "anti").union(
            lookup(texts, hot_keys, key_cols, "semi").distinct()
        )
    return texts, metrics.get["n_bytes"] or 0


def _iter_slices(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    return iter_text_batches(rows.to_batches(), _SLICE_BYTES)


def _swap_halves(codes: np.ndarray) -> np.ndarray:
    return (codes << HALF) | (codes >> HALF)
