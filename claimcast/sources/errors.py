"""Exceptions for invalid job input. Individual malformed values or rows never raise an error."""


class InputError(ValueError):
    """The input as a whole is invalid for the job."""


class MissingTableError(InputError):
    """A required table is missing from the input folder."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""


class DuplicateKeyError(InputError):
    """A master table has duplicate keys, so a lookup join would duplicate claims."""


class IncompleteRunError(InputError):
    """A run stopped while overwriting its outputs, so the folder may hold data from two runs."""
