"""Exceptions that jobs raise for expected failures."""


class FuelcastError(Exception):
    """Base class that lets an orchestrator distinguish expected failures from crashes."""


class ConfigurationError(FuelcastError):
    """An invalid path, setting or rule table prevents the job from running."""


class DataQualityError(FuelcastError):
    """A table failed a quality gate and was not published."""


class InsufficientDataError(FuelcastError):
    """There are too few rows to fit or apply a model."""
