import numpy as np
import pyarrow as pa
import pytest

from showledger.llm import key_messages, shared_keys
from showledger.llm.key_messages import KeyMessages
from tests.llm.corpus import documents


@pytest.mark.parametrize("fan_out", [4096, 5], ids=["direct", "relayed"])
def test_detects_shared_keys_within_and_across_batches_and_collapses_heavy_duplicates(
    spark, monkeypatch, fan_out
):
    def get_keys(batch):
        return batch["text"].cast(pa.uint64()).to_numpy()

    def flag_shared_keys(batch, is_shared):
        return pa.record_batch(
            {
                "key": get_keys(batch).astype(np.int64),
                "is_shared": is_shared(get_keys(batch)),
            }
        )

    monkeypatch.setattr(shared_keys, "_BATCH_BYTES", 10_000)
    monkeypatch.setattr(key_messages, "MAX_FAN_OUT", fan_out)
    keys = [*range(2000), *range(300), *[7] * 500]
    docs = documents(spark, [*map(str, keys), *[(None, "9999")] * 1000])
    actual = shared_keys.map_with_shared_keys(
        docs, get_keys, flag_shared_keys, "key bigint, is_shared boolean"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (key, key < 300) for key in [*keys, 9999]
    )


def test_message_count_and_size_stay_bounded_with_twelve_million_groups():
    n_groups = 12_000_000
    codes = np.sort(
        np.random.default_rng(1).integers(0, n_groups << 32, 500_000, np.uint64)
    )
    messages = KeyMessages.among(n_groups).pack(codes, sender=n_groups - 1)
    assert len(messages) <= key_messages.MAX_FAN_OUT and messages.nbytes < 6.5 * len(
        codes
    )
