"""Exceptions that fail a job."""


class VarloomError(Exception):
    """Base class for all errors raised by this package."""


class MissingInputError(VarloomError):
    """A required file, table or upstream stage is missing, incomplete or too small."""


class InvalidInputError(VarloomError):
    """An input is malformed or inconsistent, such as a FASTA file that does not match its index."""


class OutputCheckError(VarloomError):
    """A job's output failed validation before publishing."""


class ConfigurationError(VarloomError):
    """The Spark session is missing a required setting."""
