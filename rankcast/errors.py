"""Exceptions for expected job failures, with user-facing messages."""


class RankcastError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(RankcastError, FileNotFoundError):
    """An input path does not exist."""


class NotEnoughDataError(RankcastError, ValueError):
    """There are too few rows to create validation folds or fit a model."""
