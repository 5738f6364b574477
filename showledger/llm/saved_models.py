"""Save and load fitted models as small JSON files, so that later crawls are scored with the same model."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from showledger.llm.abuse_grammar import Lexicon, Tag
from showledger.llm.quality import QualityModel
from showledger.llm.text_features import SHARES
from showledger.llm.toxicity import ToxicityModel
from showledger.storage.files import FileSystem


def save_model(
    spark: SparkSession, model: QualityModel | ToxicityModel, path: str
) -> None:
    """Write the model to a new file on any file system that Spark can access."""
    if isinstance(model, QualityModel):
        payload = {"kind": "quality", "shares": SHARES, **asdict(model)}
    else:
        words = {
            word: (Tag(tag).name, factor)
            for word, (tag, factor) in model.lexicon.words.items()
        }
        stems = dict(model.lexicon.stems)
        payload = {
            "kind": "toxicity",
            "words": words,
            "stems": stems,
            "coefficients": model.coefficients,
        }
    FileSystem(spark, path).publish_text(path, json.dumps(payload, ensure_ascii=False))


def load_model(spark: SparkSession, path: str) -> QualityModel | ToxicityModel:
    """Load a model written by ``save_model``. Raise ``ValueError`` for a quality model fitted on different features."""
    payload = json.loads(FileSystem(spark, path).read_text(path))
    if payload["kind"] == "toxicity":
        words = {
            word: (Tag[tag], factor) for word, (tag, factor) in payload["words"].items()
        }
        return ToxicityModel(
            Lexicon(words, payload["stems"]), tuple(payload["coefficients"])
        )
    if payload["shares"] != SHARES:
        raise ValueError(f"{path} was fitted on other text features")
    return QualityModel(tuple(payload["weights"]), payload["prior"])
