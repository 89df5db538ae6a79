"""User-facing exceptions for invalid input or configuration."""


class NoTrainingRowsError(ValueError):
    """Raised when there are no training rows with a non-null target."""

    def __init__(self, target: str):
        super().__init__(f"Nothing to fit: no training row has a value in {target}.")


class UnsafeOutputError(ValueError):
    """Raised when writing to the output path would overwrite data other than previous output."""


class NoCommittedDataError(LookupError):
    """Raised when a stored table or model is read before its first commit."""


class DuplicatePredictionError(ValueError):
    """Raised when a prediction file contains multiple rows for the same id."""

    def __init__(self, request_id: int):
        super().__init__(f"The id {request_id} is predicted more than once.")
