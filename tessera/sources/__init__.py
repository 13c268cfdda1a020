"""Readers for project tables and landed text files, and the matching sinks."""

from tessera.sources.tables import read_table
