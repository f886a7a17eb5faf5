"""Named errors the jobs raise instead of returning wrong output."""


class DistrictflowError(Exception):
    """Base class of all errors raised by the jobs."""


class InvalidLookupError(DistrictflowError):
    """A lookup table holds an invalid or repeated code or an unknown value."""


class MissingCellError(DistrictflowError):
    """Selected population cells have no rows."""


class RepeatedCellError(DistrictflowError):
    """Several files hold the same kind, district and year."""


class NoPredecessorError(DistrictflowError):
    """A changed district has no predecessor in the crosswalk."""


class ValidationFailedError(DistrictflowError):
    """Merged cells break at least one rule; nothing was written.

    ``report`` holds every failing cell and rule as a DataFrame.
    """

    def __init__(self, message: str, report=None) -> None:
        super().__init__(message)
        self.report = report


class NoDistrictSourceError(DistrictflowError):
    """Neither an explicit district list nor a district table was given."""


class AuditFailedError(DistrictflowError):
    """The published output failed at least one audit check."""
