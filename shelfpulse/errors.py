"""Exceptions raised to abort a job."""


class JobError(RuntimeError):
    """A job aborted deliberately, leaving the stored tables in a consistent state."""


class NoDataError(JobError):
    """Required input data is missing or empty."""


class CheckFailedError(JobError):
    """A data integrity check failed, e.g. the data read back differs from what was written."""
