import pytest

from showledger.llm.stages import run_stages, stage_report
from tests.llm.corpus import documents
from tests.support import SimulatedCrash


def test_resumes_after_last_completed_stage_unless_stages_or_input_changed(
    spark, tmp_path, work_dir
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise SimulatedCrash
            return docs.filter(docs.doc_id != doc_id)

        return f"without {doc_id}", stage

    def run_drop_stages(*doc_ids):
        result_df = run_stages(
            spark, list(map(make_drop_stage, doc_ids)), str(tmp_path), work_dir
        )
        return sorted(row.doc_id for row in result_df.collect())

    documents(spark, ["a", "é", None, "dd"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(SimulatedCrash):
        run_drop_stages(0, 1)
    assert (run_drop_stages(0, 1), run_drop_stages(0, 1), calls) == (
        [2, 3],
        [2, 3],
        [0, 1, 1],
    )
    assert list(map(tuple, stage_report(spark, work_dir).collect())) == [
        ("without 0", 3, 4),
        ("without 1", 2, 2),
    ]
    assert (run_drop_stages(3, 1), calls[3:]) == ([0, 2], [3, 1])
    documents(spark, [(9, "new")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (run_drop_stages(3, 1), calls[5:]) == ([0, 2, 9], [3, 1])
    with pytest.raises(ValueError, match="name of its own"):
        run_drop_stages(1, 1)
