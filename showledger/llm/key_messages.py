"""Shuffle fingerprints between many groups, batched into few rows.

A *code* holds a group id in its upper 32 bits and a fingerprint in its lower 32 bits. With one row per pair of
groups and millions of groups, no row would hold more than one fingerprint. So above ``MAX_FAN_OUT`` groups, adjacent
groups are combined into blocks. A group sends one row to each block, and a relay for each pair of blocks regroups
them into one row per receiver. Two extra bytes per fingerprint identify the group within its block.
"""

from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from showledger.llm.arrays import byte_lengths, run_starts

MAX_FAN_OUT = 4096
HALF = np.uint64(32)


@dataclass(frozen=True)
class KeyMessages:
    """Packs and routes rows of ``sender``, ``receiver`` and ``fingerprints`` between blocks of ``span`` groups."""

    span: int

    @classmethod
    def among(cls, n_groups: int) -> Self:
        return cls(ceil(n_groups / MAX_FAN_OUT))

    @property
    def schema(self) -> str:
        return "sender bigint, receiver bigint, fingerprints binary" + (
            ", members binary" if self.span > 1 else ""
        )

    def pack(self, codes: np.ndarray, sender: int) -> pa.Table:
        """Pack sorted ``codes`` into rows that route each code to the group in its upper 32 bits."""
        return self._rows(
            sender, *np.divmod((codes >> HALF).astype(np.uint32), self.span), codes
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Group packed rows by their final ``receiver``, relaying them between blocks if needed."""
        if self.span > 1:
            relays = messages.withColumn(
                "origin", F.expr(f"sender DIV {self.span}")
            ).groupBy("origin", "receiver")
            messages = relays.applyInArrow(lambda rows: self._relay(rows), self.schema)
        return messages.groupBy("receiver")

    def unpack(self, messages: pa.Table) -> np.ndarray:
        """Return every fingerprint that a group received, with its sender in the upper 32 bits."""
        senders = _expand_senders(messages)
        if self.span > 1:
            senders = senders * np.uint64(self.span) + _unpack_numbers(
                messages["members"], "<u2"
            )
        return senders << HALF | _unpack_numbers(messages["fingerprints"], "<u4")

    def _relay(self, messages: pa.Table) -> pa.Table:
        members = _unpack_numbers(messages["members"], "<u2")
        order = np.argsort(members, kind="stable")
        receivers = messages["receiver"][0].as_py() * self.span + members[order].astype(
            np.int64
        )
        senders = _expand_senders(messages)[order]
        fingerprints = _unpack_numbers(messages["fingerprints"], "<u4")[order]
        return self._rows(
            messages["origin"][0].as_py(),
            receivers,
            senders % np.uint64(self.span),
            fingerprints,
        )

    def _rows(
        self,
        sender: int,
        receivers: np.ndarray,
        members: np.ndarray,
        fingerprints: np.ndarray,
    ) -> pa.Table:
        starts = run_starts(receivers)
        columns = {
            "sender": np.full(len(starts), sender, np.int64),
            "receiver": receivers[starts].astype(np.int64),
            "fingerprints": _pack_numbers(fingerprints.astype("<u4"), starts),
        }
        return pa.table(
            columns
            | (
                {"members": _pack_numbers(members.astype("<u2"), starts)}
                if self.span > 1
                else {}
            )
        )


def _pack_numbers(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (numbers.itemsize * np.append(starts, len(numbers))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)]
    )


def _unpack_numbers(packed: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _expand_senders(messages: pa.Table) -> np.ndarray:
    return np.repeat(
        messages["sender"].to_numpy().astype(np.uint64),
        byte_lengths(messages["fingerprints"]) // 4,
    )
