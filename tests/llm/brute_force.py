"""Brute-force reference implementations of selected operators, run in memory over a whole corpus."""

import os
import re

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BPE_MODEL_FILE = "piece_bpe_32k.model"


def make_reference_encoder(tokenizer_file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    if tokenizer_file.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def compute_capped_targets(sizes, weights, total, max_epochs):
    """Allocate the total by weight, redistributing any excess until no source exceeds its epoch cap."""
    capped, caps = {}, {source: max_epochs * size for source, size in sizes.items()}
    while True:
        remaining, uncapped_weight = total - sum(capped.values()), sum(
            weights.values()
        ) - sum(map(weights.get, capped))
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in weights
            if source not in capped
        }
        over_cap = {
            source: caps[source] for source in targets if targets[source] > caps[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def deduplicate_substrings(rows, length):
    """Remove repeated substrings and map each (doc_id, text) to its retained bytes and removed spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                covered[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", covered)
        ]
        results[doc_id, text] = (
            bytes(byte for byte, is_covered in zip(data, covered) if not is_covered),
            spans,
        )
    return results
