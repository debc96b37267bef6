"""Actionable errors and warnings for job operators."""


class TermwiseError(Exception):
    """Base class for errors raised by this library."""


class SourceError(TermwiseError):
    """A source table is missing or does not match its declared schema."""


class StoreError(TermwiseError):
    """A stored table is missing, has no output location, or failed read-back validation."""


class RosterConflictError(TermwiseError):
    """Strict publishing found students whose graduation or milestone is ambiguous."""


class UntrainedWarning(UserWarning):
    """A model had no training data, so its predictions do not reflect the input records."""
