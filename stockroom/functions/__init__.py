"""Column expressions built from Spark's own functions (no Python UDFs), so
they stay inside whole-stage code generation."""

from stockroom.functions import dates, money, text

__all__ = ["dates", "money", "text"]
