"""Explicit schemas and readers of the market feeds."""

from bourse.sources.schemas import SCHEMAS
from bourse.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
