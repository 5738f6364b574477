"""Score document toxicity from abusive clauses, and fit the grammar's lexicon to labelled documents."""

from collections import Counter
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.llm.abuse_grammar import (
    Lexicon,
    find_abusive_clauses,
    build_grammar,
    normalize_words,
)
from showledger.llm.arrays import to_list_array, run_starts, iter_text_slices
from showledger.llm.rows import text_or_empty, unpack_rows
from showledger.llm.steps import frugally
from showledger.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Model features: the intercept, the total strength of the abusive clauses, and that strength per 200 words.
_FEATURE_EXPRESSIONS = [
    "1D",
    "log1p(found.strength)",
    "log1p(200 * found.strength / (found.n_words + 50))",
]
# Clauses below this strength are low-confidence matches.
_HIGH_CONFIDENCE_THRESHOLD = 0.95
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
# A stem must be this many times as frequent in toxic text as in clean text, and occur in this many uncovered documents.
_MIN_RATE_RATIO, _MIN_DOCUMENTS = 8, 3
# A toxic document is covered once this many of its words match a selected stem.
_MIN_STEM_SUPPORT = 3
# Regularization strength pulling calibration towards the initial coefficients.
_L2_PENALTY = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the coefficients that map its matches to a probability. The default supports English only."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = (-4.0, 3.0, 2.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` in [0, 1] and ``clauses``, the lowercased ``text`` and ``strength`` of each abusive clause.

        The score depends only on the full text, so ids may be null or duplicated. Null and empty texts score the same
        as any text without abuse.
        """
        logit = " + ".join(
            f"double({weight!r}) * {feature}"
            for weight, feature in zip(self.coefficients, _FEATURE_EXPRESSIONS)
        )
        rows = docs.select(
            F.struct("*").alias("row"),
            _match_abuse(text_or_empty(), self.lexicon).alias("found"),
        )
        return unpack_rows(
            rows,
            score=F.expr(f"1 / (1 + exp(-({logit})))"),
            clauses=F.col("found.clauses"),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_per_class: int = 10_000,
    max_stems: int = 1000,
) -> ToxicityModel:
    """Learn abusive word stems from a corpus in any language, and calibrate the model's scores.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Training uses a pseudorandom sample of up to
    ``max_per_class`` labelled documents per class and considers the ``max_stems`` most discriminative stems. Null ids
    and labels are ignored, conflicting labels resolve to toxic, and identical texts are deduplicated. If either class
    has no examples, the base model is returned unchanged.
    """
    base_model = base_model or ToxicityModel()
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    count_exprs = {
        "toxic": F.count_if(F.col("toxic") == 1),
        "clean": F.count_if(F.col("toxic") == 0),
    }
    with scratch_scope(), frugally(docs.sparkSession):
        doc_labels, n_labelled = materialize_with_metrics(doc_labels, **count_exprs)
        sampled_labels = F.broadcast(
            _sample_per_class(doc_labels, "doc_id", max_per_class)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
        sample, n_sampled = materialize_with_metrics(
            texts.groupBy("text").agg(F.max("toxic").alias("toxic")), **count_exprs
        )
        if not n_sampled["toxic"] or not n_sampled["clean"]:
            return base_model
        # Correct for per-class sampling: the weight of a clean example, where a toxic example has weight 1.
        clean_weight = (n_labelled["clean"] / n_sampled["clean"]) / (
            n_labelled["toxic"] / n_sampled["toxic"]
        )
        stems = {
            **base_model.lexicon.stems,
            **_learn_stems(sample, clean_weight, max_stems),
        }
        lexicon = replace(base_model.lexicon, stems=stems)
        features_df = sample.withColumn(
            "found", _match_abuse(F.col("text"), lexicon)
        ).selectExpr(
            "toxic",
            "xxhash64(text) AS digest",
            f"array({', '.join(_FEATURE_EXPRESSIONS)}) AS signals",
        )
        examples = sorted(
            _sample_per_class(
                materialize(features_df), "digest", max_per_class
            ).collect()
        )
    targets = np.array([row.toxic for row in examples])
    features = np.array([row.signals for row in examples])
    weights = np.where(targets == 1, 1, clean_weight)
    return ToxicityModel(
        lexicon,
        _calibrate(features, targets, weights, np.array(base_model.coefficients)),
    )


def _sample_per_class(df: DataFrame, key: str, max_per_class: int) -> DataFrame:
    clean, toxic = (
        df.filter(F.col("toxic") == label).orderBy(F.xxhash64(key)).limit(max_per_class)
        for label in (0, 1)
    )
    return clean.union(toxic)


def _match_abuse(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of the text's ``n_words``, its abusive ``clauses`` and their total ``strength``.

    Repeating a low-confidence clause does not make it more likely to be abusive, so it counts only once per text.
    """
    grammar = build_grammar()

    def match_slice(texts: pa.Array) -> pa.Array:
        words = normalize_words(texts)
        matches = find_abusive_clauses(words, lexicon, grammar)
        spans = zip(words.starts[matches.first_words], words.ends[matches.last_words])
        clause_texts = pa.array(
            [words.data[start:end] for start, end in spans], pa.string()
        )
        clauses = pa.StructArray.from_arrays(
            [clause_texts, matches.strengths], ["text", "strength"]
        )
        dedup_keys = (
            matches.rows << 32 | clause_texts.dictionary_encode().indices.to_numpy()
        )
        is_counted = matches.strengths >= _HIGH_CONFIDENCE_THRESHOLD
        is_counted[np.unique(dedup_keys, return_index=True)[1]] = True
        columns = {
            "n_words": words.counts,
            "strength": np.bincount(
                matches.rows, matches.strengths * is_counted, len(texts)
            ).astype(float),
            "clauses": to_list_array(
                clauses, np.searchsorted(matches.rows, np.arange(len(texts) + 1))
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(
        "n_words bigint, strength double, clauses array<struct<text: string, strength: double>>"
    )
    def match_clauses(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [match_slice(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return match_clauses(text)


def _distinct_words(text: Column) -> Column:
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        words = normalize_words(texts)
        vocabulary, word_ids = words.vocabulary()
        keys = np.sort(words.texts() << 32 | word_ids)
        keys = keys[run_starts(keys)]
        return to_list_array(
            vocabulary.take(keys & 0xFFFFFFFF),
            np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
        )

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                extract_distinct_words(text_slice)
                for text_slice in iter_text_slices(texts)
            ]
        )

    return distinct_words(text)


def _learn_stems(
    sample: DataFrame, clean_weight: float, max_stems: int
) -> dict[str, float]:
    """Return stems that predict toxicity, each mapped to the fraction of its occurrences that are in toxic documents."""
    doc_words = sample.select(
        "toxic",
        F.xxhash64("text").alias("digest"),
        _distinct_words(F.col("text")).alias("words"),
    )
    doc_words, totals = materialize_with_metrics(
        doc_words,
        uses=F.sum(F.size("words")),
        toxic=F.sum(F.size("words") * F.col("toxic")),
    )
    if not 0 < totals["toxic"] < totals["uses"]:
        return {}
    occurrences = doc_words.select("toxic", "digest", F.explode("words").alias("word"))
    word_counts = occurrences.groupBy("word").agg(
        F.expr("sum(toxic) AS n_toxic"), F.expr("sum(1 - toxic) AS n_clean")
    )
    base_rate = totals["toxic"] / totals["uses"]
    log_likelihood_ratio = (
        f"n_toxic * ln(n_toxic / (n_toxic + n_clean) / double({base_rate})) "
        f"+ n_clean * ln(greatest(n_clean, 1) / (n_toxic + n_clean) / double({1 - base_rate}))"
    )
    candidates = (
        _explode_stems(word_counts)
        .groupBy("stem")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .filter(
            F.col("n_toxic") * (1 - base_rate)
            >= F.col("n_clean") * base_rate * _MIN_RATE_RATIO
        )
        .withColumn("surprise", F.expr(log_likelihood_ratio))
        # Correct for multiple testing: a likelihood ratio below the number of stems tested can arise by chance.
        .filter(F.col("surprise") >= log(totals["uses"]))
        .orderBy(F.desc("surprise"), "stem")
        .limit(max_stems)
    )
    stem_matches = _explode_stems(occurrences.filter("toxic = 1")).join(
        F.broadcast(candidates), "stem"
    )
    counts_by_doc = F.map_from_entries(
        F.collect_list(F.struct("digest", "count"))
    ).alias("n_uses")
    stem_doc_counts = stem_matches.groupBy(*candidates.columns, "digest").count()
    stem_matches = (
        stem_doc_counts.groupBy(*candidates.columns).agg(counts_by_doc).collect()
    )

    # Rare words in a heavily duplicated toxic document also look predictive, but add no coverage beyond real insults.
    stems, coverage = {}, Counter()
    for row in sorted(
        stem_matches, key=lambda row: (-row.surprise, -len(row.stem), row.stem)
    ):
        n_uncovered = sum(coverage[digest] < _MIN_STEM_SUPPORT for digest in row.n_uses)
        if n_uncovered >= _MIN_DOCUMENTS and not any(
            row.stem.startswith(stem) or stem.startswith(row.stem) for stem in stems
        ):
            stems[row.stem] = row.n_toxic / (
                row.n_toxic + clean_weight * row.n_clean + 1
            )
            coverage.update(row.n_uses)
    return stems


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per prefix (``stem``). A trailing space marks a whole-word match."""
    lengths = f"explode(sequence({_SHORTEST_STEM}, least(length(word) + 1, {_LONGEST_STEM}))) AS length"
    rows = words.filter(f"length(word) >= {_SHORTEST_STEM - 1}").selectExpr(
        "*", lengths
    )
    return rows.selectExpr("*", "left(concat(word, ' '), length) AS stem")


def _calibrate(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards ``prior``, using damped Newton steps."""

    def loss(coefficients: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * targets) * (features @ coefficients))
        return (
            weights @ log_losses + _L2_PENALTY * np.sum((coefficients - prior) ** 2) / 2
        )

    coefficients = prior
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = (weights * (probs - targets)) @ features + _L2_PENALTY * (
            coefficients - prior
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        if gradient @ step < 1e-8:
            return tuple(coefficients.tolist())
        coefficients = coefficients - step
