"""Compute exact token counts and token ids. Large documents are encoded in parallel as overlapping chunks.

Adjacent chunks are merged after a token that both encodings have at the same offset. This is correct for byte-pair
encoding: a token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023), and every adjacent pair in the merged result is adjacent in one of the two
encodings. If a pre-tokenizer first splits the text into words, the token must also start a word in both chunks.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from showledger.llm.arrays import BATCH_BYTES, iter_text_batches, iter_text_slices
from showledger.llm.rows import (
    KEY,
    DOC_KEY_SCHEMA,
    to_keyed_rows,
    to_keyed_texts,
    text_or_empty,
    unpack_rows,
)
from showledger.llm.steps import run_with_cleanup
from showledger.storage.scratch import materialize_with_metrics

# A chunk boundary may split a special token or combining character sequence, so tokens this close to it are unreliable.
_MARGIN_CHARS = 32
_WIDENING = 8
_IDS = pa.list_(pa.int32())


class _PieceEncoder:
    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def ids_and_starts(self, text: str) -> tuple[list[int], list[int]]:
        """Return token ids and their starting character offsets, with -1 for tokens that cannot be merge points."""
        encoded = self._model.encode(text, return_type="offset_mapping")
        return encoded["ids"], [start for start, _ in encoded["offsets"]]


class _WordEncoder:
    def __init__(self, model: bytes):
        self._model = Tokenizer.from_buffer(model)
        self._model.no_truncation()
        self._model.no_padding()

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids

    def ids_and_starts(self, text: str) -> tuple[list[int], list[int]]:
        encoded = self._model.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        tokens = zip(encoded.offsets, word_ids, [None, *word_ids])
        return encoded.ids, [
            start if word_id != prev_word_id else -1
            for (start, _), word_id, prev_word_id in tokens
        ]


@dataclass(frozen=True)
class _TokenizerConfig:
    """Executor-side tokenizer settings: the broadcast model bytes, the file extension, and whether to return ids."""

    model: Broadcast
    suffix: str
    with_ids: bool

    def encoder(self) -> _PieceEncoder | _WordEncoder:
        return (_PieceEncoder if self.suffix == ".model" else _WordEncoder)(
            self.model.value
        )


def tokenize(
    docs: DataFrame,
    vocab_file: str,
    tokenizer_dir: str | None = None,
    *,
    with_ids: bool = False,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens`` and, if ``with_ids`` is set, ``token_ids``. Results match encoding each text in a single call.

    ``vocab_file`` is a BPE model in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``): a SentencePiece ``.model`` or a
    Hugging Face tokenizers ``.json``. No special tokens are added. Texts longer than ``chunk_chars`` are encoded in
    chunks that overlap by ``overlap_chars``. If two chunks cannot be aligned on a token, as in a long run of one
    letter, the document is retried with eight times the overlap, until in the worst case it is a single chunk.

    Every input row is returned once, including duplicates and rows with a null id. Null and empty texts have no tokens.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), vocab_file)
    if path.suffix not in (".model", ".json") or min(chunk_chars, overlap_chars) < 1:
        raise ValueError(
            "the vocabulary must be a .model or .json file, and chunks and overlaps must not be empty"
        )
    spark = docs.sparkSession
    config = _TokenizerConfig(
        spark.sparkContext.broadcast(path.read_bytes()), path.suffix, with_ids
    )
    is_large = F.length(text_or_empty()) > chunk_chars
    large_docs = docs.filter(is_large)
    merged = run_with_cleanup(
        spark,
        lambda: _encode_in_chunks(
            to_keyed_texts(large_docs), config, chunk_chars, overlap_chars
        ),
    )
    rows = _encode_whole(docs.filter(~is_large), config).unionByName(
        to_keyed_rows(large_docs).join(merged, KEY).drop(*KEY)
    )
    return unpack_rows(
        rows,
        n_tokens=F.col("n_tokens"),
        **({"token_ids": F.col("ids")} if with_ids else {}),
    )


def _encode_whole(docs: DataFrame, config: _TokenizerConfig) -> DataFrame:
    @F.arrow_udf("n_tokens bigint, ids array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = config.encoder()
        for texts in (
            text_slice for batch in batches for text_slice in iter_text_slices(batch)
        ):
            encoded = [encoder.ids(text) for text in texts.to_pylist()]
            ids = (
                pa.array(encoded, _IDS)
                if config.with_ids
                else pa.nulls(len(texts), _IDS)
            )
            yield pa.StructArray.from_arrays(
                [pa.array(map(len, encoded), pa.int64()), ids], ["n_tokens", "ids"]
            )

    encoded = docs.select(
        F.struct("*").alias("row"), encode(text_or_empty()).alias("encoded")
    )
    return encoded.select("row", "encoded.*")


def _encode_in_chunks(
    texts: DataFrame, config: _TokenizerConfig, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``KEY``, ``n_tokens`` and ``ids`` for each text, retrying unaligned texts with a larger overlap."""
    aligned_dfs = []
    while True:
        stride = max(chunk_chars, 2 * overlap)
        encoded = _encode_chunks(_cut(texts, stride, overlap), config, stride, overlap)
        merged, metrics = materialize_with_metrics(
            _merge_chunks(encoded), n_open=F.count_if(~F.col("is_aligned"))
        )
        aligned_dfs.append(merged.filter("is_aligned").drop("is_aligned"))
        if not metrics["n_open"]:
            return reduce(lambda acc, df: acc.unionByName(df), aligned_dfs)
        texts = texts.join(merged.filter("NOT is_aligned"), KEY, "semi")
        overlap = overlap * _WIDENING


def _cut(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks every ``stride`` characters, overlapping by ``overlap``, and shuffle them across tasks."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks_per_batch = max(1, BATCH_BYTES // stride)
        for batch in iter_text_batches(batches):
            full_texts = batch["text"].to_pylist()
            start_limits = [max(len(text) - overlap, 1) for text in full_texts]
            chunks = [
                (row, start)
                for row, limit in enumerate(start_limits)
                for start in range(0, limit, stride)
            ]
            for offset in range(0, len(chunks), chunks_per_batch):
                rows, starts = zip(*chunks[offset : offset + chunks_per_batch])
                chunk_texts = [
                    full_texts[row][start : start + stride + overlap]
                    for row, start in zip(rows, starts)
                ]
                keys = batch.select(KEY).take(list(rows))
                yield keys.append_column("start", pa.array(starts)).append_column(
                    "text", pa.array(chunk_texts)
                )

    return texts.mapInArrow(
        split_into_chunks, f"{DOC_KEY_SCHEMA}, start bigint, text string"
    ).distinct()


def _encode_chunks(
    chunks: DataFrame, config: _TokenizerConfig, stride: int, overlap: int
) -> DataFrame:
    """Tokenize each chunk. ``head`` and ``tail`` map packed (offset, id) keys to token indices in the two overlaps."""

    def find_anchors(
        ids: list[int], starts: list[int], overlap_start: int
    ) -> list[tuple[int, int]]:
        low = overlap_start + _MARGIN_CHARS
        high = overlap_start + overlap - _MARGIN_CHARS
        candidates = [
            index for index, start in enumerate(starts) if low <= start <= high
        ]
        # Skip the last candidate, which may extend to the end of the chunk.
        return list(
            {
                (starts[index] - overlap_start) << 32 | ids[index]: index
                for index in candidates[:-1]
            }.items()
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = config.encoder()
        anchor_map_type = pa.map_(pa.int64(), pa.int32())
        for batch in iter_text_batches(batches):
            encoded = [
                encoder.ids_and_starts(text) for text in batch["text"].to_pylist()
            ]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_tokens", pa.array([len(ids) for ids, _ in encoded], pa.int32())
                )
                .append_column(
                    "ids",
                    pa.array(
                        [ids if config.with_ids else None for ids, _ in encoded], _IDS
                    ),
                )
                .append_column(
                    "head",
                    pa.array(
                        [find_anchors(*tokens, 0) for tokens in encoded],
                        anchor_map_type,
                    ),
                )
                .append_column(
                    "tail",
                    pa.array(
                        [find_anchors(*tokens, stride) for tokens in encoded],
                        anchor_map_type,
                    ),
                )
            )

    token_schema = (
        "n_tokens int, ids array<int>, head map<bigint, int>, tail map<bigint, int>"
    )
    return chunks.mapInArrow(encode, f"{DOC_KEY_SCHEMA}, start bigint, {token_schema}")


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    """Merge each document's chunks into ``n_tokens`` and ``ids``, valid only if all chunks align (``is_aligned``)."""
    over_clause = f"OVER (PARTITION BY {', '.join(KEY)} ORDER BY start)"
    return (
        chunks.selectExpr("*", f"lead(head) {over_clause} AS next_head")
        .selectExpr(
            "*",
            "array_min(array_intersect(map_keys(tail), map_keys(next_head))) AS seam",
        )
        .selectExpr(
            "*",
            f"if(start = 0, 0, try_element_at(head, lag(seam) {over_clause}) + 1) AS first",
            "if(next_head IS NULL, n_tokens, try_element_at(tail, seam) + 1) AS stop",
        )
        .groupBy(*KEY)
        .agg(
            F.expr("bool_and(stop IS NOT NULL) AS is_aligned"),
            F.expr("sum(stop - first) AS n_tokens"),
            F.expr(
                "flatten(array_sort(collect_list((start, slice(ids, first + 1, stop - first) AS own))).own) AS ids"
            ),
        )
    )
