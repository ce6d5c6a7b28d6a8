"""Exceptions that callers may want to handle separately."""

from collections.abc import Sequence


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"required columns are absent: {', '.join(columns)}")
        self.columns = tuple(columns)


class NoTrainingRowsError(ValueError):
    """Raised when fitting a threshold, bin edge or model on an empty training set."""
