"""Column expressions shared by the operators."""
from batchlens.functions.strings import (
    integer_at_least,
    java_split,
    signed_long,
    tab_fields,
    text_lines,
)

__all__ = [
    "integer_at_least",
    "java_split",
    "signed_long",
    "tab_fields",
    "text_lines",
]
