"""Writers for cleaned text and for title counts."""

from pennant.sinks.text import write_cleaned, write_lines, write_named, write_partitioned

__all__ = ["write_cleaned", "write_lines", "write_named", "write_partitioned"]
