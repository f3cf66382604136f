"""Exceptions raised by pricewright jobs."""


class PricewrightError(Exception):
    """Base class for this package's exceptions."""


class ParameterError(PricewrightError, ValueError):
    """A run parameter is malformed or out of range."""


class SchemaError(PricewrightError):
    """Input files do not match the declared schema."""


class StorageError(PricewrightError):
    """Data cannot be stored or dropped safely."""


class KeyViolationError(PricewrightError):
    """A primary key is null or duplicated."""


class FeatureLookupError(PricewrightError):
    """A feature lookup has an unresolved reference or would produce a duplicate column name."""


class ModelUnavailableError(PricewrightError):
    """The requested model is missing, corrupt or incompatible with the input data."""


class TrainingError(PricewrightError):
    """There is no training data, or training diverged."""
