"""Exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """A required input is missing. The message names the input and the job that produces it."""


class DataCheckError(ValueError):
    """The data violates a constraint that the job relies on."""


class UsageError(ValueError):
    """The job was invoked with invalid or unsupported options."""
