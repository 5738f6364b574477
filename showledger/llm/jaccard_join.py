"""Near-duplicate detection with no false negatives: a Jaccard self-join of word shingles using parity sketches.

Two similar sets differ in fewer shingles than their sketches have blocks, so at least one block matches exactly.

1. Prefilter documents that have too many unique blocks to match any other. This eliminates most of a corpus.
2. Bucket each remaining distinct set by its rarest blocks, using just enough for the pigeonhole principle to apply.
   Boilerplate blocks are frequent, so they do not create buckets.
3. Filter pairs of sets that share a bucket by the Hamming distance of their sketches, then verify them on shingles.

Shingles and whole sets are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showledger.llm.arrays import counts_to_bounds, to_list_array
from showledger.llm.parity_sketches import SKETCH_WORDS, build_shingle_sets
from showledger.llm.rows import (
    KEY,
    DOC_KEY_SCHEMA,
    to_keyed_rows,
    text_or_empty,
    unpack_rows,
)
from showledger.llm.shared_keys import SharedKeyPredicate, map_with_shared_keys
from showledger.llm.steps import frugally, run_with_cleanup
from showledger.operators.components import connected_components
from showledger.operators.joins import lookup
from showledger.storage.scratch import materialize, materialize_with_metrics

_SKETCH = [f"bits{word}" for word in range(SKETCH_WORDS)]
# Large buckets are salted across tasks, with about this many members per salt value (lane).
_LANE_MEMBERS = 1024
# In iteration t, about _PIVOTS ** t members of each bucket are compared with all the others.
_PIVOTS = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words is a single shingle.
    A null or blank text has no shingles and matches nothing. Duplicate rows are treated like any other duplicates.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component, to every row.

        Documents with a null id are matched as usual; a group of only such documents has a null ``component_id``.
        """
        rows = lookup(
            to_keyed_rows(docs),
            run_with_cleanup(docs.sparkSession, lambda: self._grouped(docs)),
            KEY,
        )
        return unpack_rows(
            rows, n_shingles=F.col("size"), component_id=F.col("leader.doc_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each group. Ties on id and text are broken arbitrarily."""
        canonical_keys = run_with_cleanup(
            docs.sparkSession,
            lambda: self._grouped(docs).select("leader.*").select(*KEY).distinct(),
        )
        return unpack_rows(
            to_keyed_rows(docs).dropDuplicates(KEY).join(canonical_keys, KEY, "semi")
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``doc_id`` to ``set_id`` mapping and all matching pairs of distinct shingle sets.

        Pairs have ``set_id``, ``other_set_id`` and ``similarity``. A cluster of n near-duplicates has up to n squared
        pairs, which ``groups`` avoids enumerating.
        """
        with frugally(docs.sparkSession):
            members, profiles, buckets = self._index(docs)
            bucket_members = lookup(
                buckets,
                buckets.groupBy("signature").agg(F.count("*").alias("n_members")),
                ["signature"],
            )
            pairs = self._screened(
                bucket_members.selectExpr("*", "node AS root", "true AS is_pivot"),
                profiles,
            )
            links = self._verified(pairs, profiles).selectExpr(
                "a AS set_id", "b AS other_set_id", "similarity"
            )
            return members.selectExpr("doc_id", "node AS set_id"), materialize(links)

    def _index(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build the mapping of documents to sets (``node``), the profiles of candidate sets, and their buckets."""
        similarity_params = self.shingle_words, self.threshold
        members = materialize(_prefilter_documents(docs, *similarity_params))
        candidates = (
            members.filter("text IS NOT NULL")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        profiles = run_with_cleanup(
            docs.sparkSession,
            lambda: _build_set_profiles(materialize(candidates), *similarity_params),
        )
        return (
            members.drop("text").distinct(),
            profiles,
            materialize(_assign_buckets(profiles)),
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        members, profiles, buckets = self._index(docs)
        members_with_roots = materialize(
            _with_roots(members, self._components(profiles, buckets))
        )
        canonical_docs = members_with_roots.groupBy("root").agg(
            F.min(F.struct(*KEY, "doc_id")).alias("leader")
        )
        return lookup(members_with_roots, canonical_docs, ["root"]).select(
            *KEY, "size", "leader"
        )

    def _components(self, profiles: DataFrame, buckets: DataFrame) -> DataFrame:
        """Compute connected components (``node``, ``root``) without comparing sets that are already connected.

        Each set is first compared with the most typical set that it shares a bucket with, which connects most of a
        cluster of any size. After that, only members outside a bucket's largest component need comparing. Each
        iteration uses a larger batch of them as pivots, then removes those pivots from the bucket.
        """
        roots = connected_components(
            self._verified(_pair_with_bucket_centres(buckets), profiles)
        )
        for turn in count(1):
            unresolved, metrics = materialize_with_metrics(
                _get_unresolved_bucket_members(
                    _with_roots(buckets.select("signature", "node"), roots), turn
                ),
                pivots=F.count_if("is_pivot"),
                outsiders=F.count_if("is_outsider"),
            )
            if metrics["pivots"]:
                links = self._verified(self._screened(unresolved, profiles), profiles)
                roots = connected_components(
                    links.select("a", "b").union(roots.select("node", "root"))
                )
            if metrics["pivots"] == metrics["outsiders"]:
                return roots
            buckets = unresolved.filter("NOT is_pivot")

    def _screened(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return unconnected pairs of bucket member ``a`` and pivot ``b`` that pass the size and sketch filters."""
        p, q = self.threshold.as_integer_ratio()
        member_profiles = members.join(
            profiles.select("node", "size", "n_shared", *_SKETCH), "node"
        )
        n_salts = f"n_members DIV {_LANE_MEMBERS} + 1"
        salted_members = member_profiles.selectExpr(
            "*", f"pmod(node, {n_salts}) AS lane"
        )
        pivots = member_profiles.filter("is_pivot").selectExpr(
            "*", f"explode(sequence(0, {n_salts} - 1)) AS lane"
        )
        hamming = " + ".join(f"bit_count(a.{word} ^ b.{word})" for word in _SKETCH)
        return (
            salted_members.alias("a")
            .join(pivots.alias("b"), ["signature", "lane"])
            .filter("a.root != b.root AND (NOT a.is_pivot OR a.node < b.node)")
            .filter(
                f"{p + q} * least(a.n_shared, b.n_shared) >= {p} * (a.size + b.size)"
            )
            .filter(f"{p + q} * ({hamming}) <= {q - p} * (a.size + b.size)")
            .selectExpr("a.node AS a", "b.node AS b")
            .distinct()
        )

    def _verified(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return pairs whose ``similarity`` meets the threshold. Side ``b`` may be skewed, so it is joined last."""
        p, q = self.threshold.as_integer_ratio()
        for side in "ab":
            side_profiles = profiles.selectExpr(
                f"node AS {side}",
                f"size AS {side}_size",
                f"shingles AS {side}_shingles",
            )
            pairs = lookup(pairs, side_profiles, [side])
        return (
            pairs.selectExpr(
                "a",
                "b",
                "a_size + b_size AS total",
                "size(array_intersect(a_shingles, b_shingles)) AS n",
            )
            .filter(f"{p + q}L * n >= {p} * total")
            .selectExpr("a", "b", "n / (total - n) AS similarity")
        )


def _prefilter_documents(
    docs: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return every document with its ``node`` and ``size``. ``text`` is null for documents that cannot have a match."""

    def extract_block_keys(batch: pa.RecordBatch) -> np.ndarray:
        return build_shingle_sets(batch["text"], n_words).signatures(threshold).keys

    def prefilter_batch(
        batch: pa.RecordBatch, is_shared: SharedKeyPredicate
    ) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], n_words)
        signatures = sets.signatures(threshold)
        row_indices = np.arange(len(batch))
        is_candidate = np.isin(
            row_indices,
            signatures.owners[signatures.n_telling(is_shared(signatures.keys)) > 0],
        )
        return (
            batch.select([*KEY, "doc_id"])
            .append_column("node", pa.array(sets.digests()))
            .append_column("size", pa.array(sets.sizes))
            .append_column(
                "text", batch["text"].take(pa.array(row_indices, mask=~is_candidate))
            )
        )

    doc_id = F.col("row.doc_id").cast("bigint").alias("doc_id")
    texts = to_keyed_rows(docs).select(
        *KEY, doc_id, text_or_empty("row.text").alias("text")
    )
    schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, node bigint, size bigint, text string"
    node_id = F.when(F.col("size") == 0, F.xxhash64(*KEY)).otherwise(F.col("node"))
    return map_with_shared_keys(
        texts, extract_block_keys, prefilter_batch, schema
    ).withColumn("node", node_id)


def _build_set_profiles(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Build a profile of each candidate set: its ``size``, folded sketch, and shared shingles and blocks."""
    p, q = threshold.as_integer_ratio()

    def extract_shingle_and_block_keys(batch: pa.RecordBatch) -> np.ndarray:
        sets = build_shingle_sets(batch["text"], n_words)
        return np.concatenate((sets.hashes, sets.signatures(threshold).keys))

    def profile_batch(
        batch: pa.RecordBatch, is_shared: SharedKeyPredicate
    ) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], n_words)
        signatures = sets.signatures(threshold)
        shared_keys = is_shared(signatures.keys)
        shared_shingles = is_shared(sets.hashes)
        n_shared = np.bincount(sets.owners()[shared_shingles], minlength=len(batch))
        key_bounds = counts_to_bounds(shared_keys)[counts_to_bounds(signatures.counts)]
        keys = to_list_array(signatures.keys[shared_keys].view(np.int64), key_bounds)
        bands = pa.StructArray.from_arrays(
            [signatures.n_telling(shared_keys), keys], ["n_telling", "keys"]
        )
        columns = {
            "node": batch["node"],
            "size": sets.sizes,
            "n_shared": n_shared,
            "shingles": to_list_array(
                sets.hashes[shared_shingles].view(np.int64), counts_to_bounds(n_shared)
            ),
            "bands": to_list_array(
                bands, np.searchsorted(signatures.owners, np.arange(len(batch) + 1))
            ),
            **dict(zip(_SKETCH, sets.folded_sketches().T.copy())),
        }
        return pa.record_batch(columns).filter(q * n_shared >= p * sets.sizes)

    schema = (
        "node bigint, size bigint, n_shared bigint, shingles array<bigint>, "
        f"bands array<struct<n_telling: bigint, keys: array<bigint>>>, {' bigint, '.join(_SKETCH)} bigint"
    )
    return map_with_shared_keys(
        texts, extract_shingle_and_block_keys, profile_batch, schema
    )


def _assign_buckets(profiles: DataFrame) -> DataFrame:
    """Bucket each ``node`` by its rarest blocks (``signature``). ``typicality`` is how frequent all its blocks are."""
    bands = profiles.select("node", "size", F.posexplode("bands").alias("band", "own"))
    signatures = bands.select(
        "node",
        "size",
        "band",
        "own.n_telling",
        F.explode("own.keys").alias("signature"),
    )
    signatures = signatures.filter("n_telling > 0")
    rank_window = Window.partitionBy("node", "band").orderBy("count", "signature")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lookup(signatures, signatures.groupBy("signature").count(), ["signature"])
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "commonness": F.sum(F.log("count")).over(full_window),
            }
        )
        .filter("rank <= n_telling AND count > 1")
        .selectExpr("signature", "node", "commonness / size AS typicality")
    )


def _pair_with_bucket_centres(buckets: DataFrame) -> DataFrame:
    centres = buckets.groupBy("signature").agg(
        F.max(F.struct("typicality", "node")).alias("centre")
    )
    non_centres = lookup(
        buckets.select("signature", "node"), centres, ["signature"]
    ).filter("node != centre.node")
    return (
        non_centres.groupBy("node")
        .agg(F.max("centre").alias("centre"))
        .selectExpr("node AS a", "centre.node AS b")
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup(rows, roots, ["node"]).withColumn("root", F.coalesce("root", "node"))


def _get_unresolved_bucket_members(members: DataFrame, turn: int) -> DataFrame:
    """Return members of buckets that span several components, with ``n_members``, ``is_outsider`` and ``is_pivot``."""
    unresolved_buckets = (
        members.groupBy("signature", "root")
        .count()
        .groupBy("signature")
        .agg(
            F.sum("count").alias("n_members"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .filter("largest.count < n_members")
    )
    sample_position = (
        f"pmod(xxhash64(node, {turn}), {2**40}) / {2**40} * (n_members - largest.count)"
    )
    return (
        lookup(members, unresolved_buckets, ["signature"], "inner")
        .selectExpr("*", "root != largest.root AS is_outsider")
        .selectExpr(
            "*",
            f"is_outsider AND {sample_position} < pow({_PIVOTS}, {turn}) AS is_pivot",
        )
        .drop("largest")
    )
