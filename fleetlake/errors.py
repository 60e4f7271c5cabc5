"""Exceptions raised by fleetlake."""


class FleetlakeError(Exception):
    """Base class for all fleetlake errors."""


class SettingError(FleetlakeError, ValueError):
    """An argument or session setting is invalid."""


class UnboundedReadError(SettingError):
    """Raw readings were requested without a date or date range."""


class RunFailedError(FleetlakeError):
    """A day's input is invalid, so its summary rows were left unchanged."""


class VerificationError(FleetlakeError):
    """The written output does not match the input."""
