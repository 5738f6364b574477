"""Mix sources to target weights, in fixed-size blocks of tokens. A token is a run of non-whitespace characters."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.llm.offsets import with_offset
from showledger.llm.rows import KEY, to_keyed_rows, unpack_rows
from showledger.operators.joins import lookup
from showledger.storage.scratch import materialize, materialize_with_metrics

TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_COLUMNS = [*KEY, "stream"]
_PERMUTATION_ROUNDS = 24
_TICKET_BUCKETS = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """An assignment of source blocks to the slots of each output shard. The plan's own tables hold no text.

    ``sources`` has each source's ``stream`` (a hash of its name), ``source_size`` and ``target``. ``placed`` has each
    document's ``size`` and its ``offset`` in the stream. ``draws`` has ``shard``, ``slot``, ``stream``, ``block`` and
    ``n_tokens``, which is ``block_tokens`` except at the end of a stream and in a source's last draw.
    """

    docs: DataFrame
    sources: DataFrame
    placed: DataFrame
    draws: DataFrame
    block_tokens: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source`` per input row."""
        sampled_counts = (
            self._pieces()
            .groupBy("stream", "offset", "size")
            .agg(F.sum("n_taken").alias("taken"))
        )
        rows = lookup(
            lookup(self.placed, sampled_counts, ["stream", "offset", "size"]),
            self.sources,
            ["stream"],
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the packed mix: one row per ``shard`` and ``slot``, with its ``source`` and ``tokens`` array."""
        segment = F.struct("shard", "slot", "offset", "first_taken", "n_taken")
        segments = (
            self._pieces()
            .groupBy(*_DOCUMENT_COLUMNS)
            .agg(F.collect_list(segment).alias("pieces"))
        )
        token_slices = F.expr(
            "inline(flatten(transform(array(tokens), own -> transform(pieces, p -> "
            "struct(p.shard, p.slot, p.offset, slice(own, int(p.first_taken) + 1, int(p.n_taken)) AS tokens)))))"
        )
        sorted_slices = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
        return (
            self._distinct_documents()
            .join(segments, _DOCUMENT_COLUMNS)
            .withColumn(
                "tokens", F.regexp_extract_all("row.text", F.lit(TOKEN_PATTERN), 0)
            )
            .select("row.source", token_slices)
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(sorted_slices.tokens).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents: each input row once per draw of the block containing its middle token."""
        midpoint_segments = self._pieces().filter(
            "size DIV 2 BETWEEN first_taken AND first_taken + n_taken - 1"
        )
        rows = self._distinct_documents().join(
            midpoint_segments.select(*_DOCUMENT_COLUMNS), _DOCUMENT_COLUMNS
        )
        return unpack_rows(rows)

    def _distinct_documents(self) -> DataFrame:
        return (
            to_keyed_rows(self.docs)
            .withColumn("stream", _hash_source("row.source"))
            .dropDuplicates(_DOCUMENT_COLUMNS)
        )

    def _pieces(self) -> DataFrame:
        """Return each overlap of a document and a sampled block: ``n_taken`` document tokens from ``first_taken``."""
        block_tokens = self.block_tokens
        blocks = f"explode(sequence(offset DIV {block_tokens}, (offset + size - 1) DIV {block_tokens})) AS block"
        return (
            self.placed.filter("size > 0")
            .selectExpr("*", blocks)
            .join(self.draws, ["stream", "block"])
            .selectExpr(
                "*", f"greatest(block * {block_tokens} - offset, 0) AS first_taken"
            )
            .selectExpr(
                "*",
                f"least(block * {block_tokens} + n_tokens - offset, size) - first_taken AS n_taken",
            )
            .filter("n_taken > 0")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus's token count, allocated across ``source`` values by ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. Each source is capped at ``max_epochs`` times its size, and any
    shortfall is redistributed to the others by weight. Each source's documents are concatenated in pseudorandom
    order and split into blocks. Each shard of about ``shard_blocks`` blocks samples multinomial counts of the sources,
    and a source's n-th draw takes the block at index n of a per-epoch permutation. As a result, every source meets
    its target to the nearest token, and none of its tokens is repeated until all have been used once.

    The plan is deterministic given the rows and ``seed``. A null source is treated as its own source. Sources without
    a positive weight and null or blank texts contribute nothing. Duplicate rows and rows with a null id count as usual.
    """
    doc_sizes = to_keyed_rows(docs).select(
        *KEY,
        "row.doc_id",
        "row.source",
        _hash_source("row.source").alias("stream"),
        F.coalesce(F.regexp_count("row.text", F.lit(TOKEN_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(seed), *KEY).alias("lot"),
    )
    doc_sizes = materialize(doc_sizes)
    doc_offsets = materialize(
        with_offset(doc_sizes.drop("source"), ["stream"], "size").drop("lot")
    )
    source_sizes = doc_sizes.groupBy("source", "stream").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_quotas(
        _with_targets(source_sizes, weights, budget, max_epochs), block_tokens
    )
    sources, metrics = materialize_with_metrics(sources, n_slots=F.sum("n_draws"))
    counts = _multinomial_counts(sources, metrics["n_slots"] or 0, shard_blocks, seed)
    return MixPlan(
        docs,
        sources,
        doc_offsets,
        materialize(_sample_blocks(counts, block_tokens, seed)),
        block_tokens,
    )


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 to ``n - 1`` determined by ``key``.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). It needs no lookup table or sort, for any n.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), n) - position, n)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)),
        index.cast("bigint"),
        swap_or_not,
    )


def _hash_source(source: str) -> Column:
    return F.xxhash64(source, F.isnull(source))


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: use the highest level over all k from capping the k lowest cap/weight sources.

    The unpartitioned windows here and in ``_with_quotas`` process only one row per source.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    order_by = "ORDER BY cap / weight NULLS LAST, stream"
    capped_tokens = f"coalesce(sum(cap) OVER ({order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    uncapped_weight = "sum(weight) OVER (ORDER BY cap / weight DESC NULLS FIRST, stream DESC ROWS UNBOUNDED PRECEDING)"
    return (
        lookup(source_sizes, positive_weights, ["source"])
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .selectExpr(
            "*",
            f"(double({budget}) * sum(source_size) OVER () - {capped_tokens}) / {uncapped_weight} AS level",
        )
        .selectExpr(
            *source_sizes.columns,
            "least(cap, coalesce(weight * max(level) OVER (), 0)) AS target",
        )
    )


def _with_quotas(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add the integer token ``quota``, ``n_blocks``, the ``n_draws`` needed to fill the quota, and ``first_ticket``.

    Each source gets a range of ``n_draws`` sampling indices (tickets), starting at ``first_ticket``.
    """
    full_epochs = "quota DIV greatest(source_size, 1)"
    remainder = "quota % greatest(source_size, 1)"
    return (
        sources.selectExpr("*", "bigint(round(target)) AS quota")
        .selectExpr(
            "*", f"(source_size + {block_tokens - 1}) DIV {block_tokens} AS n_blocks"
        )
        .selectExpr(
            "*",
            f"({full_epochs}) * n_blocks + ({remainder} + {block_tokens - 1}) DIV {block_tokens} AS n_draws",
        )
        .selectExpr(
            "*",
            "sum(n_draws) OVER (ORDER BY stream ROWS UNBOUNDED PRECEDING) - n_draws AS first_ticket",
        )
    )


def _multinomial_counts(
    sources: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the draw ``count`` per ``shard`` and source, with each slot sampling a source weighted by ``n_draws``."""
    active_sources = sources.filter("n_draws > 0")
    n_tickets = max(n_slots, 1)
    bucket_size = ceil(n_tickets / _TICKET_BUCKETS)
    buckets = f"explode(sequence(first_ticket DIV {bucket_size}, (first_ticket + n_draws - 1) DIV {bucket_size})) AS page"
    counts = (
        sources.sparkSession.range(n_slots)
        .selectExpr(
            f"int(id DIV {shard_blocks}) AS shard",
            f"pmod(xxhash64({seed}, id), {n_tickets}) AS ticket",
        )
        .selectExpr("*", f"ticket DIV {bucket_size} AS page")
        .join(
            active_sources.selectExpr("stream", "first_ticket", "n_draws", buckets),
            "page",
        )
        .filter("ticket - first_ticket BETWEEN 0 AND n_draws - 1")
        .groupBy("stream", "shard")
        .count()
    )
    # A small source may never be sampled, but its quota must still be met.
    fallback_shard = (
        f"int(pmod(xxhash64({seed}, stream), {ceil(n_tickets / shard_blocks)}))"
    )
    fallback = {
        "shard": F.expr(f"coalesce(shard, {fallback_shard})"),
        "count": F.expr("coalesce(count, 1)"),
    }
    return active_sources.join(counts, "stream", "left").withColumns(fallback)


def _sample_blocks(counts: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Sample one block per slot. Each source's counts are rescaled to sum to ``n_draws``, so its total is exact."""
    cumulative_count = (
        "CAST(sum(count) OVER (PARTITION BY stream ORDER BY shard) AS decimal(19))"
    )
    n_full_blocks = F.expr(f"source_size DIV {block_tokens}")
    permuted_index = permute_index(
        F.col("place"), n_full_blocks, F.xxhash64(F.lit(seed), "stream", "epoch")
    )
    return (
        counts.selectExpr(
            "*",
            f"{cumulative_count} AS so_far",
            "sum(count) OVER (PARTITION BY stream) AS total",
        )
        .selectExpr(
            "*",
            "(so_far - count) * n_draws DIV total AS first",
            "so_far * n_draws DIV total - 1 AS last",
        )
        .filter("first <= last")
        .repartition("shard")
        .selectExpr("*", "explode(sequence(first, last)) AS draw")
        .selectExpr("*", "draw DIV n_blocks AS epoch", "draw % n_blocks AS place")
        .withColumn(
            "block",
            F.when(F.col("place") < n_full_blocks, permuted_index).otherwise(
                F.col("place")
            ),
        )
        .selectExpr(
            "shard",
            f"row_number() OVER (PARTITION BY shard ORDER BY xxhash64({seed}, stream, draw)) - 1 AS slot",
            "stream",
            "block",
            f"least({block_tokens}, least(source_size, quota - epoch * source_size) - place * {block_tokens}) AS n_tokens",
        )
    )
