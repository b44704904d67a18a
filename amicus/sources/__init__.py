"""Readers and writers: Parquet tables, the text uploads and the text reports."""

from amicus.sources.tables import TABLES, read_table
from amicus.sources.text import (
    parse_friend_list_lines,
    parse_profile_lines,
    read_lines,
)

__all__ = ["TABLES", "read_table", "parse_friend_list_lines", "parse_profile_lines", "read_lines"]
