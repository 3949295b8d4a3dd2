"""Errors that stop a job on purpose."""


class StaylineError(Exception):
    """Base class of every error that the library raises itself."""


class ConfigurationError(StaylineError):
    """The session lacks a setting without which a job would lose data."""


class SourceError(StaylineError):
    """An input, or a column that it must have, is missing."""


class ValidationError(StaylineError):
    """The data breaks a rule that later steps rely on."""


class ModelError(StaylineError):
    """A stored model is malformed or does not fit the rows that it should score."""


class SizeLimitError(StaylineError):
    """Something that must be model-sized, such as a vocabulary, is larger than its limit."""
