"""Exceptions that fail a job with an actionable message."""


class JobError(Exception):
    """Base class for job failures caused by invalid inputs or settings."""


class MissingInputError(JobError):
    """A table, folder or saved model does not exist."""


class SchemaError(JobError):
    """A required column is missing or has the wrong type."""


class DataError(JobError):
    """The schema is valid but the data is unusable."""
