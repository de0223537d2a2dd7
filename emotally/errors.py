"""Exceptions that jobs raise to avoid writing incorrect results."""


class EmotallyError(Exception):
    """Base class for emotally exceptions."""


class MissingDictionaryError(EmotallyError):
    """No saved response contains the emote set, so counting would silently match nothing."""


class InconsistentTotalsError(EmotallyError):
    """The stored totals differ from the sums of the stored channel counts."""


class OutdatedWriteError(EmotallyError):
    """The table already has newer versions derived from the version being written."""


class StaleRowsError(EmotallyError):
    """The period being replaced contains stale rows that would not be overwritten and cannot be deleted."""


class SettingsError(EmotallyError):
    """A setting is missing or invalid."""
