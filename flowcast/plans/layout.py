"""Output directory layout of a forecast run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RunFolder:
    """Paths within a run's output directory. Stages exchange data only through these paths."""

    history: str
    holdout: str
    model: str
    shapes: str
    training_summary: str
    candidate_metrics: str
    prediction_series: str
    validation_summary: str
    progress: str

    @classmethod
    def at(cls, root: str) -> "RunFolder":
        """Return the layout under `root`."""
        return cls(
            history=f"{root}/datasets/history",
            holdout=f"{root}/datasets/holdout",
            model=f"{root}/model",
            shapes=f"{root}/reports/preparation/shapes",
            training_summary=f"{root}/reports/training/summary",
            candidate_metrics=f"{root}/reports/training/candidates",
            prediction_series=f"{root}/reports/validation/series",
            validation_summary=f"{root}/reports/validation/summary",
            progress=f"{root}/progress.json",
        )
