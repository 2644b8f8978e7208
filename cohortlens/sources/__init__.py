"""Table readers, current-version selection and result writers."""

from cohortlens.sources.tables import Cdm, SCHEMAS, latest_version, read_table

__all__ = ["Cdm", "SCHEMAS", "latest_version", "read_table"]
