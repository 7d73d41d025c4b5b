"""Errors raised when an input breaks a table contract."""


class ContractError(ValueError):
    """An input table has the wrong columns, keys or values for a stage."""
