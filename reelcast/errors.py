"""Exceptions for expected job failures."""


class ReelcastError(Exception):
    """Base error for a job that cannot proceed with the given data or configuration."""


class MissingInputError(ReelcastError):
    """A required input table or file does not exist."""


class MalformedInputError(ReelcastError):
    """A job in strict mode encountered a malformed value that it would otherwise have excluded."""


class EmptyFeatureTableError(ReelcastError):
    """The feature table has no rows to train on."""


class SizeLimitExceededError(ReelcastError):
    """An object that every task must hold in memory, such as a model, exceeds its size limit."""


class ModelNotFoundError(ReelcastError):
    """No model is available for scoring."""


class IncompletePublishError(ReelcastError):
    """Some expected files are missing or corrupt at the publish target."""


class UnmanagedOutputError(ReelcastError):
    """An output would overwrite a directory that this library did not write."""
