"""Readers and writers: Parquet tables, delimited text, plain text and ORC."""

from tally.sources.delimited import read_delimited, write_delimited
from tally.sources.orc import read_orc, write_orc
from tally.sources.paths import fresh_dir, work_root
from tally.sources.tables import read_table
from tally.sources.text import read_lines, write_lines

__all__ = [
    "fresh_dir",
    "read_delimited",
    "read_lines",
    "read_orc",
    "read_table",
    "write_delimited",
    "write_lines",
    "write_orc",
    "work_root",
]
