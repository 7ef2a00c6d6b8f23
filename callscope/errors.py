"""Exceptions that fail a job with an actionable error message."""


class JobError(Exception):
    """A job cannot run as requested."""


class MissingInputError(JobError):
    """A required table, file, column or saved result is missing."""


class SettingError(JobError):
    """A setting is missing or invalid."""
