"""Track a forecast run's completed stages and their settings in its output directory."""

from pyspark.sql import SparkSession

from flowcast.plans.layout import RunFolder
from flowcast.sources import files

STAGES = ("preparation", "training", "validation")


class RunCheckpoint:
    """Checkpoint that lets an interrupted run resume from its first incomplete stage."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.path = RunFolder.at(out_dir).progress

    def begin(self, stage: str) -> None:
        """Invalidate `stage` and all later stages: their output is stale even if it never finishes."""
        upstream_stages = STAGES[: STAGES.index(stage)]
        valid_stages = {
            name: settings
            for name, settings in self._finished().items()
            if name in upstream_stages
        }
        files.write_json(self.spark, self.path, valid_stages)

    def finish(self, stage: str, settings: dict) -> None:
        """Mark `stage` as completed with `settings`."""
        files.write_json(self.spark, self.path, self._finished() | {stage: settings})

    def has_finished(self, stage: str, settings: dict) -> bool:
        """Return whether `stage` completed with the same `settings`."""
        return self._finished().get(stage) == settings

    def _finished(self) -> dict[str, dict]:
        return (
            files.read_json(self.spark, self.path)
            if files.exists(self.spark, self.path)
            else {}
        )
