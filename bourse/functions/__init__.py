"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from bourse.functions.names import name_key, trim_trailing
from bourse.functions.numbers import coerce_number, direction_flag, nan_to_null, safe_ratio

__all__ = ["name_key", "trim_trailing", "coerce_number", "direction_flag", "nan_to_null", "safe_ratio"]
