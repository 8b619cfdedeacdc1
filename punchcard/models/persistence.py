"""Persistence for fitted ML pipelines."""

from pyspark.ml import PipelineModel

from punchcard.sources.storage import child


def save_and_reload_model(model: PipelineModel, folder: str) -> PipelineModel:
    """Save a model to ``<folder>/model`` and reload it, so scoring uses the persisted model."""
    path = child(folder, "model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
