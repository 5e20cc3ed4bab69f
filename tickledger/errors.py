"""Exceptions raised by tickledger jobs."""


class TickLedgerError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(TickLedgerError, ValueError):
    """A job parameter has an invalid value."""


class MissingInputError(TickLedgerError):
    """A required input is missing or empty."""


class AmbiguousInputError(TickLedgerError):
    """Multiple inputs match, so the caller must specify one."""


class ConvergenceError(TickLedgerError):
    """A model did not converge within the maximum number of iterations."""


class IntegrityError(TickLedgerError):
    """A job's output failed an integrity check and was not published."""


class SchemaError(TickLedgerError):
    """External data is missing a column or contains a value incompatible with the column's type."""
