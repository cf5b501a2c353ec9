"""Track numbered model versions and which one is serving."""

from typing import Any

from pyspark.sql import SparkSession

from casetide.models.forecaster import Forecaster
from casetide.models.persistence import load_model, save_model
from casetide.sources.filesystem import Journal


class ModelRegistry:
    """Retains every registered version to allow rollback to any of them."""

    def __init__(self, spark: SparkSession, registry_dir: str):
        self._spark = spark
        self._folder = registry_dir
        self._journal = Journal(spark, f"{registry_dir}/history")

    @property
    def versions(self) -> list[dict[str, Any]]:
        """The metadata of each version, oldest first."""
        return self._journal.latest.get("versions", [])

    @property
    def serving_version(self) -> int | None:
        return self._journal.latest.get("serving")

    def model_dir(self, version: int) -> str:
        """Return the model directory of ``version``, to pass to a scoring job."""
        return f"{self._folder}/version-{version:06d}"

    def load_serving(self) -> Forecaster | None:
        version = self.serving_version
        return (
            None
            if version is None
            else load_model(self._spark, self.model_dir(version))
        )

    def register(self, forecaster: Forecaster, promote: bool, **metadata: Any) -> int:
        """Save a new version with its ``metadata``; make it the serving version if ``promote``."""
        version = len(self.versions) + 1
        save_model(self._spark, forecaster, self.model_dir(version))
        record = {"version": version, "promoted": promote, **metadata}
        serving = version if promote else self.serving_version
        self._journal.append({"versions": [*self.versions, record], "serving": serving})
        return version

    def roll_back(self, version: int) -> None:
        """Restore an earlier version as the serving version."""
        if not 1 <= version <= len(self.versions):
            raise ValueError(f"there is no version {version} in {self._folder}")
        self._journal.append({"versions": self.versions, "serving": version})
