"""Readers for typed tables and landed text lines, and line parsers."""

from kudos.sources.tables import read_table
from kudos.sources.lines import read_lines_table, read_text_lines

__all__ = ["read_table", "read_lines_table", "read_text_lines"]
