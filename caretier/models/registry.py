"""Model registry: versioning, approval status, and production promotion and rollback."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from caretier.errors import ChecksFailed, NoModel
from caretier.models.risk_model import RiskModel
from caretier.operators.frames import create_local_df
from caretier.sources import files

PENDING = "PendingManualApproval"
APPROVED = "Approved"
REJECTED = "Rejected"

_VERSION_SCHEMA = """model_version int, run_name string, model_dir string, label_rule string,
                     metrics map<string, double>, approval_status string"""


@dataclass(frozen=True)
class ModelVersion:
    """A registered training run. ``model_dir`` is None for an externally hosted model."""

    model_version: int
    run_name: str
    model_dir: str | None
    label_rule: str
    metrics: dict[str, float | None]
    approval_status: str = PENDING


@dataclass(frozen=True)
class Registry:
    """Model registry in ``folder``. Versions are never deleted or reassigned to another model."""

    spark: SparkSession
    folder: str

    @classmethod
    def under(cls, spark: SparkSession, out_dir: str) -> "Registry":
        """Return the registry for an output directory."""
        return cls(spark, f"{out_dir}/registry")

    def versions(self) -> list[ModelVersion]:
        """List all versions, oldest first."""
        filenames = files.list_names(self.spark, self.folder)
        paths = (
            f"{self.folder}/{name}" for name in filenames if name.startswith("version-")
        )
        return [
            ModelVersion(**files.read_json_file(self.spark, path)) for path in paths
        ]

    def table(self) -> DataFrame:
        """Return all versions as a DataFrame."""
        rows = [tuple(asdict(version).values()) for version in self.versions()]
        return create_local_df(self.spark, rows, _VERSION_SCHEMA)

    def register(
        self,
        run_name: str,
        model_dir: str | None,
        label_rule: str,
        metrics: Mapping[str, float | None],
    ) -> ModelVersion:
        """Register a completed run as the next version, pending approval. Idempotent per run."""
        versions = self.versions()
        for version in versions:
            if (version.run_name, version.model_dir) == (run_name, model_dir):
                return version
        version = ModelVersion(
            len(versions) + 1, run_name, model_dir, label_rule, dict(metrics)
        )
        path = self._path(version.model_version)
        files.write_document(self.spark, path, asdict(version), replace=False)
        return version

    def attach_card(self, number: int, card: Mapping[str, Any]) -> None:
        """Save a model card alongside a version for reviewers."""
        files.write_document(self.spark, f"{self.folder}/card-{number:06d}.json", card)

    def decide(self, number: int, approved: bool) -> ModelVersion:
        """Record a manual approval or rejection. The production version can't be rejected."""
        if not approved and number == self.in_production():
            raise ChecksFailed(
                "review", [f"version {number} is in production; replace it first"]
            )
        version = replace(
            self.version(number), approval_status=APPROVED if approved else REJECTED
        )
        files.write_document(self.spark, self._path(number), asdict(version))
        return version

    def promote(self, number: int) -> None:
        """Promote an approved version to production. Nothing changes if validation fails."""
        if number != self.in_production():
            self._serve("promoted", [*self._production()["succession"], number])

    def roll_back(self) -> None:
        """Roll back to the previous production version."""
        previous_versions = self._production()["succession"][:-1]
        if not previous_versions:
            raise ChecksFailed("rollback", ["no earlier version was in production"])
        self._serve("rolled_back", previous_versions)

    def in_production(self) -> int | None:
        """Return the production version number, or None if no version has been promoted."""
        return next(reversed(self._production()["succession"]), None)

    def production_log(self) -> DataFrame:
        """Return all promotions and rollbacks in order, with timestamp and resulting version."""
        entries = enumerate(self._production()["log"], start=1)
        schema = "step int, action string, model_version int, changed_at string"
        return create_local_df(
            self.spark, ((step, *entry) for step, entry in entries), schema
        )

    def version(self, number: int | None = None) -> ModelVersion:
        """Return version ``number``, by default the latest non-rejected one with a saved model."""
        if number is not None:
            return ModelVersion(**files.read_json_file(self.spark, self._path(number)))
        for version in reversed(self.versions()):
            if version.model_dir and version.approval_status != REJECTED:
                return version
        raise NoModel(f"{self.folder} holds no usable model version")

    def load(self, number: int | None = None) -> RiskModel:
        """Load the saved model for ``version(number)``."""
        version = self.version(number)
        if version.model_dir is None:
            raise NoModel(f"the model of version {number} is hosted elsewhere")
        return RiskModel.load(self.spark, version.model_dir)

    def _serve(self, action: str, version_stack: list[int]) -> None:
        version = self.version(version_stack[-1])
        if version.approval_status != APPROVED or version.model_dir is None:
            status = (
                version.approval_status if version.model_dir else "hosted elsewhere"
            )
            raise ChecksFailed(
                "promotion", [f"version {version.model_version} is {status}"]
            )
        log_entry = action, version.model_version, datetime.now(UTC).isoformat()
        state = {
            "succession": version_stack,
            "log": [*self._production()["log"], log_entry],
        }
        files.write_document(self.spark, f"{self.folder}/production.json", state)

    def _production(self) -> dict[str, list]:
        if not files.exists(self.spark, f"{self.folder}/production.json"):
            return {"succession": [], "log": []}
        return files.read_json_file(self.spark, f"{self.folder}/production.json")

    def _path(self, number: int) -> str:
        return f"{self.folder}/version-{number:06d}.json"
