from showledger.plans.history_repair import publish_repaired_history
from showledger.storage.store import Store
from tests.support import assert_same_rows, day, make_dataframe, version


def test_repair_closes_gaps_deduplicates_and_quarantines_rejected_rows(spark, work_dir):
    history = [
        *[version("gap", day(1), day(2)), version("gap", day(3), name="B")],
        *[version("back", day(1), day(2)), version("back", day(3), day(4))],
        *[version("overlap", day(1)), version("overlap", day(2), name="B")],
        *[
            version("tie", end=day(9), name="Z"),
            version("tie", name=None),
            version("tie"),
            version("tie"),
        ],
        *[version(None)] * 2,
    ]
    store = Store(spark, work_dir)
    repaired_df = publish_repaired_history(
        make_dataframe(spark, "event_history", history), store
    )
    expected = [
        *[version("gap", day(1), day(2)), version("gap", day(2), name="B")],
        *[version("overlap", day(1), day(2)), version("overlap", day(2), name="B")],
        *[version("back", day(1), day(4)), version("tie")],
    ]
    assert_same_rows(repaired_df, expected)
    assert dict(store.read("set_aside").groupBy("id").sum("n_rows").collect()) == {
        "tie": 3,
        None: 2,
    }
    assert_same_rows(publish_repaired_history(repaired_df, store), expected)
