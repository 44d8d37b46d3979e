"""Errors raised for absent inputs and for rows that a job would have to drop or count twice."""


class MissingTablesError(FileNotFoundError):
    """One or more required input tables or files are absent."""


class MissingColumnsError(ValueError):
    """A present input table lacks required columns."""


class LateRowsError(RuntimeError):
    """A stream dropped rows that landed after their watermark had passed."""


class VanishedFilesError(RuntimeError):
    """Files whose rows were merged before are gone, so merged rows can no longer be told from new ones."""
