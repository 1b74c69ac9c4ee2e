"""Readers that turn archive text into typed finals rows."""

from pennant.sources.finals import (
    FINALS_COLUMNS,
    classify_final_lines,
    read_finals,
    read_finals_text,
    valid_finals,
    validate_final_lines,
)
from pennant.sources.cleaned import read_cleaned, read_cleaned_text

__all__ = [
    "FINALS_COLUMNS",
    "classify_final_lines",
    "read_cleaned",
    "read_cleaned_text",
    "read_finals",
    "read_finals_text",
    "valid_finals",
    "validate_final_lines",
]
