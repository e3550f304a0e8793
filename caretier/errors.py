"""Exceptions that abort a job."""

from collections.abc import Iterable


class ChecksFailed(RuntimeError):
    """Raised when data fails a quality gate. ``failures`` lists every failed check."""

    def __init__(self, subject: str, failures: Iterable[str]):
        self.failures = sorted(failures)
        super().__init__(f"{subject} failed: {'; '.join(self.failures)}")


class NoModel(LookupError):
    """Raised when the registry has no usable model version for scoring."""
