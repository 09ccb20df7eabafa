"""Exceptions raised when a job's input is missing or invalid."""


class MissingInputError(FileNotFoundError):
    """A required input table does not exist."""


class MissingColumnError(ValueError):
    """A table is missing a required column."""


class MalformedRecordError(ValueError):
    """A file contains a record whose fields do not match its header."""
