import pytest

from showledger.llm import saved_models
from showledger.llm.abuse_grammar import Lexicon
from showledger.llm.quality import QualityModel
from showledger.llm.saved_models import load_model, save_model
from showledger.llm.toxicity import ToxicityModel

QUALITY_MODEL = QualityModel((0.1, -1 / 3), 0.8)


@pytest.mark.parametrize(
    "model",
    [QUALITY_MODEL, ToxicityModel(Lexicon(stems={"grü": 2 / 3}), (-5.1, 1.7, 4.3))],
)
def test_model_round_trips_and_is_never_overwritten(spark, tmp_path, model):
    path = f"{tmp_path}/models/model.json"
    save_model(spark, model, path)
    with pytest.raises(FileExistsError):
        save_model(spark, ToxicityModel(), path)
    assert load_model(spark, path) == model


def test_load_rejects_quality_model_with_mismatched_features(
    spark, tmp_path, monkeypatch
):
    save_model(spark, QUALITY_MODEL, f"{tmp_path}/model.json")
    monkeypatch.setattr(saved_models, "SHARES", ["digits"])
    with pytest.raises(ValueError, match="other text features"):
        load_model(spark, f"{tmp_path}/model.json")
