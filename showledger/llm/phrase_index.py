"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document into segments of a few megabytes of text. As a result, building it needs no
shuffle, posting lists are bounded by the segment size even for frequent terms, and segments are searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.llm.arrays import (
    counts_to_bounds,
    to_list_array,
    iter_text_batches,
    expand_counts,
)
from showledger.llm.offsets import with_offset
from showledger.llm.postings import Phrases, Postings
from showledger.llm.rows import KEY, DOC_KEY_SCHEMA, to_keyed_rows, text_or_empty
from showledger.llm.words import NOT_ALPHANUMERIC, split_words
from showledger.storage.files import literally
from showledger.storage.parquet import write_parquet
from showledger.storage.scratch import materialize, scratch_folder

_DOCUMENT_COLUMNS = [*KEY, "doc_id"]
_DOCUMENT_ENTRY_SCHEMA = f"document struct<{DOC_KEY_SCHEMA}, doc_id bigint, first_word bigint, n_words bigint>"
# Positions are sorted, so they compress well with the Parquet v2 delta encodings.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


@dataclass(frozen=True)
class PhraseIndex:
    """An index table where each ``segment`` has one row per ``term`` with its ``positions``, and one per ``document``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Positions are word
    offsets from the start of the segment.
    """

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index every word of every row, writing to a new ``folder`` or to scratch space. A null text has no words."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_idx, batch in enumerate(
                iter_text_batches(batches, segment_bytes)
            ):
                yield from _build_segment(
                    batch, TaskContext.get().partitionId() << 32 | batch_idx
                )

        spark = docs.sparkSession
        doc_id = F.col("row.doc_id").cast("bigint").alias("doc_id")
        texts = to_keyed_rows(docs).select(
            *KEY, doc_id, text_or_empty("row.text").alias("text")
        )
        table = texts.mapInArrow(
            index_partition,
            f"segment bigint, term string, positions array<int>, {_DOCUMENT_ENTRY_SCHEMA}",
        )
        return cls(
            write_parquet(
                table, folder or f"{scratch_folder(spark)}/index", _PARQUET_OPTIONS
            ).read(spark)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        """Load an existing index, so that a new benchmark can be checked without rereading the corpus."""
        return cls(spark.read.parquet(literally(folder)))

    def documents(self) -> DataFrame:
        """Return one row per indexed row, with its ``KEY``, ``doc_id`` and ``n_words``."""
        return self.table.filter("document.id IS NOT NULL").select(
            "segment", "document.*"
        )

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        pass_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Find each item's ``text``, returning ``KEY``, ``doc_id``, ``item_id``, ``first_word`` and ``end_word``.

        If ``window`` is set, each n-gram of that many words is searched as a phrase, and a shorter item is a single
        phrase. A match contains the phrase's words in order within one document, with up to ``slop`` other words in
        between. Overlapping or adjacent matches of an item are merged into one span. Word offsets are zero-based and
        the end is exclusive. Items without words match nothing. Items are broadcast in batches of ``pass_bytes``, with
        one pass over the index per batch.
        """
        items = items.select("item_id", text_or_empty().alias("text")).distinct()
        items = with_offset(
            items.withColumn("lot", F.xxhash64("item_id", "text")),
            [],
            "octet_length(text) + 16",
        )
        items = materialize(
            items.selectExpr("item_id", "text", f"offset DIV {pass_bytes} AS turn")
        )
        batch_ids = [row.turn for row in items.select("turn").distinct().collect()] or [
            0
        ]
        results = (
            self._search_once(items.filter(F.col("turn") == batch_id), window, slop)
            for batch_id in batch_ids
        )
        return reduce(lambda acc, df: acc.unionByName(df), results)

    def _search_once(
        self, items: DataFrame, window: int | None, slop: int
    ) -> DataFrame:
        spark = items.sparkSession
        item_table = items.toArrow()
        vocabulary, phrases = _extract_phrases(
            item_table["text"].combine_chunks(), window
        )
        n_terms = len(vocabulary)
        broadcast_phrases = spark.sparkContext.broadcast(
            (item_table["item_id"].combine_chunks(), vars(phrases))
        )

        def search_segment(postings: pa.Table, documents: pa.Table) -> pa.Table:
            item_ids, phrase_fields = broadcast_phrases.value
            positions = postings["positions"].combine_chunks()
            terms = np.repeat(
                postings["number"].to_numpy(), positions.value_lengths().to_numpy()
            )
            matches = Postings(terms, positions.flatten().to_numpy(), n_terms).matches(
                Phrases(**phrase_fields), slop
            )
            documents = documents.sort_by(
                [("first_word", "ascending"), ("n_words", "ascending")]
            )
            doc_starts = documents["first_word"].to_numpy()
            spans = np.empty((4, 0), np.int64)
            for item_idx, starts, ends in matches:
                doc_idx, end_doc_idx = (
                    np.searchsorted(doc_starts, [starts, ends - 1], "right") - 1
                )
                spans = _merge_spans(
                    np.hstack(
                        (
                            spans,
                            np.array([item_idx, doc_idx, starts, ends])[
                                :, doc_idx == end_doc_idx
                            ],
                        )
                    )
                )
            item_idx, doc_idx, starts, ends = spans
            return (
                documents.select(_DOCUMENT_COLUMNS)
                .take(doc_idx)
                .append_column("item_id", item_ids.take(item_idx))
                .append_column("first_word", pa.array(starts - doc_starts[doc_idx]))
                .append_column("end_word", pa.array(ends - doc_starts[doc_idx]))
            )

        terms = spark.createDataFrame(
            pa.table({"term": vocabulary, "number": np.arange(n_terms, dtype=np.int32)})
        )
        postings = self.table.join(F.broadcast(terms), "term").selectExpr(
            "segment AS part", "number", "positions"
        )
        item_id_field = f"item_id {items.schema['item_id'].dataType.simpleString()}"
        schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, {item_id_field}, first_word bigint, end_word bigint"
        spans = (
            postings.groupBy("part")
            .cogroup(self.documents().groupBy("segment"))
            .applyInArrow(search_segment, schema)
        )
        spans = materialize(spans)
        broadcast_phrases.destroy()
        return spans


def _build_segment(batch: pa.RecordBatch, segment_id: int) -> list[pa.RecordBatch]:
    words = split_words(batch["text"], NOT_ALPHANUMERIC)
    vocabulary, term_ids = words.vocabulary()
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(np.int32)
    postings = {
        "term": vocabulary,
        "positions": to_list_array(positions, counts_to_bounds(np.bincount(term_ids))),
    }
    documents = batch.select(_DOCUMENT_COLUMNS).append_column(
        "first_word", pa.array(words.bounds[:-1])
    )
    documents = {
        "document": documents.append_column(
            "n_words", pa.array(words.counts)
        ).to_struct_array()
    }
    table = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return table.add_column(
        0, "segment", pa.array(np.full(len(table), segment_id))
    ).to_batches()


def _extract_phrases(texts: pa.Array, window: int | None) -> tuple[pa.Array, Phrases]:
    words = split_words(texts, NOT_ALPHANUMERIC)
    vocabulary, term_ids = words.vocabulary()
    lengths = np.minimum(words.counts, window) if window else words.counts
    item_idx, offsets = expand_counts(
        np.where(lengths > 0, words.counts - lengths + 1, 0)
    )
    return vocabulary, Phrases(
        term_ids, words.bounds[item_idx] + offsets, lengths[item_idx], item_idx
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per item and document. The rows are items, documents, starts and ends."""
    item_idx, doc_idx, starts, ends = spans[:, np.lexsort((spans[2], spans[0]))]
    max_ends = np.maximum.accumulate(item_idx << 32 | ends) & 0xFFFFFFFF
    is_boundary = np.ones(len(item_idx) + 1, bool)
    is_boundary[1:-1] = (
        (item_idx[1:] != item_idx[:-1])
        | (doc_idx[1:] != doc_idx[:-1])
        | (starts[1:] > max_ends[:-1])
    )
    return np.array(
        [
            item_idx[is_boundary[:-1]],
            doc_idx[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            max_ends[is_boundary[1:]],
        ]
    )
