"""A weighted grammar for detecting abusive clauses.

A lexicon tags each word, then each clause is run through a composition of five small transducers. Two detect insults
and threats, and three adjust the score depending on whether the clause is targeted, negated or reported speech.
Weights are in log space, so the strength of a clause is the product of its factors.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import reduce
from math import log
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showledger.llm.arrays import counts_to_bounds, run_starts
from showledger.llm.transducers import Arc, Transducer
from showledger.llm.words import NOT_ALPHANUMERIC, Words, split_words

Tag = IntEnum(
    "Tag",
    "WORD INSULT BOOSTER INTENT HARM TARGET SPEAKER NEGATION CONTRAST REPORT ABUSE END",
    start=0,
)

# English words grouped by tag and by the factor that each contributes to an abusive clause.
_ENGLISH_WORD_GROUPS = [
    (
        Tag.INSULT,
        1.0,
        "asshole bastard bitch cretin idiot idiots imbecile moron morons scum scumbag",
    ),
    (
        Tag.INSULT,
        0.3,
        "clown disgusting dumb fool garbage jerk loser losers pathetic stupid trash ugly worthless",
    ),
    (Tag.BOOSTER, 1.0, "absolute complete damn filthy fucking such total utter"),
    (Tag.INTENT, 1.0, "deserve deserves go going gonna hope must shall should will"),
    (Tag.HARM, 1.0, "behead kill lynch murder rape stab strangle"),
    (Tag.HARM, 0.5, "beat burn destroy die hang hurt punch shoot"),
    (Tag.TARGET, 1.0, "he her him she them they u ur you your yourself yourselves"),
    (Tag.SPEAKER, 1.0, "i we"),
    (Tag.NEGATION, 1.0, "cannot hardly neither never nobody nor not"),
    (Tag.CONTRAST, 1.0, "but however just only yet"),
    (
        Tag.REPORT,
        1.0,
        "called calls claimed claims posted quoted reported said says shouted told writes wrote yelled",
    ),
]
ENGLISH_LEXICON = {
    word: (tag, factor)
    for tag, factor, words in _ENGLISH_WORD_GROUPS
    for word in words.split()
}

# Applied in order to lowercased text: expand contractions, then replace non-ASCII punctuation with spaces.
_NORMALIZATION_RULES = [
    ("n['’]t\\b", " not"),
    ("['’]ll\\b", " will"),
    (
        "[\\x{A0}-\\x{BF}\\x{2000}-\\x{2BFF}\\x{3000}-\\x{303F}\\x{1F000}-\\x{1FAFF}]",
        " ",
    ),
]
# Maps leetspeak digits to the letters they stand for.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
# A word may be obfuscated if it mixes letters and leetspeak digits, or repeats a letter three times in a row.
_OBFUSCATION_PATTERN = "|".join(
    ["[a-z][013457]", "[013457][a-z]", *(3 * letter for letter in ascii_lowercase)]
)
_CLAUSE_DELIMITERS = b".!?;\n"
# Number of following words in the scope of an intent or negation word.
_SCOPE_WORDS = 4
_MAX_CLAUSE_STRENGTH = 8.0


def _insult_rule(state: tuple[bool, bool], tag: int) -> Arc:
    """Tag insults as abuse, with extra weight after a booster or another insult."""
    is_boosted, seen_insult = state
    if tag == Tag.INSULT:
        return (False, True), Tag.ABUSE, log(2) * (is_boosted + seen_insult)
    return (tag == Tag.BOOSTER, seen_insult and tag != Tag.END), tag, 0.0


def _threat_rule(reach: int, tag: int) -> Arc:
    """Tag a harm verb as abuse only in the scope of an intent word. It scores low unless the clause has a target."""
    if tag == Tag.HARM and reach:
        return 0, Tag.ABUSE, log(0.6)
    return _update_scope(reach, tag, Tag.INTENT), tag, 0.0


def _negation_rule(reach: int, tag: int) -> Arc:
    """Clear abuse tags in the scope of a negation."""
    return (
        _update_scope(reach, tag, Tag.NEGATION),
        Tag.WORD if tag == Tag.ABUSE and reach else tag,
        0.0,
    )


def _reported_speech_rule(state: str, tag: int) -> Arc:
    """Down-weight abuse after a reporting verb, unless that verb is in the first person."""
    if state == "reporting" and tag not in (Tag.END, Tag.CONTRAST):
        return state, tag, log(0.1) if tag == Tag.ABUSE else 0.0
    if tag == Tag.REPORT and state != "own voice":
        return "reporting", tag, 0.0
    return "own voice" if tag == Tag.SPEAKER else "plain", tag, 0.0


def _target_rule(state: tuple[bool, bool], tag: int) -> Arc:
    """Up-weight an abusive clause that refers to a person, before or after the abuse."""
    has_target, has_abuse = state
    if tag == Tag.END:
        return (False, False), tag, log(4) if has_target and has_abuse else 0.0
    return (has_target or tag == Tag.TARGET, has_abuse or tag == Tag.ABUSE), tag, 0.0


def _update_scope(reach: int, tag: int, trigger: int) -> int:
    return (
        _SCOPE_WORDS
        if tag == trigger
        else 0 if tag in (Tag.END, Tag.CONTRAST) else max(reach - 1, 0)
    )


def build_grammar() -> Transducer:
    start_states = {
        _insult_rule: (False, False),
        _threat_rule: 0,
        _negation_rule: 0,
        _reported_speech_rule: "plain",
        _target_rule: (False, False),
    }
    return reduce(
        Transducer.then,
        (
            Transducer.from_rule(rule, state, len(Tag))
            for rule, state in start_states.items()
        ),
    )


def normalize_words(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts, NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class Lexicon:
    """Maps ``words`` to their tags and factors, and ``stems`` (prefixes of additional insults) to their factors.

    A stem that ends in a space matches a whole word. The longest matching stem wins, even over an insult in ``words``.
    Insults and harm verbs in ``words`` also match when obfuscated with repeated letters or leetspeak.
    """

    words: Mapping[str, tuple[int, float]] = field(default_factory=ENGLISH_LEXICON.copy)
    stems: Mapping[str, float] = field(default_factory=dict)

    def tag(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tag and log weight of each word."""
        vocabulary = self._unmasked(vocabulary)
        tags, factors = np.array([*self.words.values(), (Tag.WORD, 1.0)])[
            _lookup_word_indices(vocabulary, self.words)
        ].T
        can_retag = np.isin(tags, (Tag.WORD, Tag.INSULT))
        padded = pc.binary_join_element_wise(vocabulary, "", " ")
        stem_factors = np.array(list(self.stems.values()))
        for length in sorted(set(map(len, self.stems))):
            stem_indices = _lookup_word_indices(
                pc.utf8_slice_codeunits(padded, 0, length), self.stems
            )
            matched = can_retag & (stem_indices >= 0)
            tags[matched], factors[matched] = (
                Tag.INSULT,
                stem_factors[stem_indices[matched]],
            )
        return tags.astype(np.int8), np.log(factors)

    def _unmasked(self, vocabulary: pa.Array) -> pa.Array:
        canonical = {
            _deobfuscate(word): word
            for word, (tag, _) in self.words.items()
            if tag in (Tag.INSULT, Tag.HARM)
        }
        is_candidate = pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN)
        replacements = [
            canonical.get(_deobfuscate(word), word)
            for word in vocabulary.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(
            vocabulary, is_candidate, pa.array(replacements, vocabulary.type)
        )


@dataclass(frozen=True)
class Clauses:
    """Abusive clauses as parallel arrays: source row, first and last word index, and strength."""

    rows: np.ndarray
    first_words: np.ndarray
    last_words: np.ndarray
    strengths: np.ndarray


def find_abusive_clauses(
    words: Words, lexicon: Lexicon, grammar: Transducer
) -> Clauses:
    vocabulary, vocab_ids = words.vocabulary()
    vocab_tags, vocab_weights = lexicon.tag(vocabulary)
    tags = vocab_tags[vocab_ids]
    is_delimiter = np.frombuffer(
        words.data.translate(bytes(code in _CLAUSE_DELIMITERS for code in range(256))),
        bool,
    )
    clause_ids = np.searchsorted(np.flatnonzero(is_delimiter), words.starts)

    # The grammar only emits abuse for an insult or a harm verb, so clauses without one can be skipped.
    candidates = np.flatnonzero(
        np.isin(clause_ids, clause_ids[(tags == Tag.INSULT) | (tags == Tag.HARM)])
    )
    lengths = np.diff(run_starts(clause_ids[candidates]), append=len(candidates))
    bounds = counts_to_bounds(lengths)
    starts = counts_to_bounds(lengths + 1)[:-1]
    output_tags, weights = grammar.run(
        np.insert(tags[candidates], bounds[1:], Tag.END).tolist()
    )
    # Each clause takes the maximum weight among its abusive words.
    word_weights = np.insert(vocab_weights[vocab_ids[candidates]], bounds[1:], 0)
    max_weights = np.maximum.reduceat(
        np.where(np.array(output_tags) == Tag.ABUSE, word_weights, -np.inf), starts
    )
    strengths = np.exp(
        np.minimum(
            np.add.reduceat(weights, starts) + max_weights, log(_MAX_CLAUSE_STRENGTH)
        )
    )

    matched = np.isfinite(max_weights)
    first_words = candidates[bounds[:-1]][matched]
    last_words = candidates[bounds[1:] - 1][matched]
    rows = np.searchsorted(words.bounds, first_words, "right") - 1
    return Clauses(rows, first_words, last_words, strengths[matched])


def _deobfuscate(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1", word.translate(_LEETSPEAK_TABLE))


def _lookup_word_indices(words: pa.Array, lookup: Mapping[str, object]) -> np.ndarray:
    """Return the index of each word among the keys of ``lookup``, or -1 if it is missing."""
    return (
        pc.index_in(words, pa.array(list(lookup), pa.string())).fill_null(-1).to_numpy()
    )
