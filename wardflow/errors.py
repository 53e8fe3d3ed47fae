"""Exceptions for problems with the input data rather than the code."""


class DataQualityError(ValueError):
    """Raised on an unrecoverable data quality violation. No output is published from the invalid input."""
