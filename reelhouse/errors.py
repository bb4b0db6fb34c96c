"""Exceptions that abort a job before it publishes invalid data."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class ReelhouseError(Exception):
    """Base class for all errors explicitly raised by this library."""


class EmptyInputError(ReelhouseError):
    """A job's required input is empty."""


class MalformedFileError(ReelhouseError):
    """A file read in strict mode is not a valid snapshot document."""


class QualityGateError(ReelhouseError):
    """A data quality suite failed and the caller chose to abort on failure."""


class IntegrityError(ReelhouseError):
    """The written rows violate a table constraint and were not published."""


class StaleRunError(ReelhouseError):
    """A run predates a completed run of the same job and would overwrite newer state."""


class WriteConflictError(ReelhouseError):
    """A concurrent writer committed to the table after this writer opened it."""


# Expected runtime failures. Jobs that must continue after a failed step catch only these exceptions.
JOB_ERRORS = (ReelhouseError, PySparkException, Py4JJavaError, OSError)
