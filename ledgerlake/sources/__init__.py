"""Readers and writers at the edge of the warehouse."""

from ledgerlake.sources.extracts import extract_path, read_extract, read_entity
from ledgerlake.sources.routing import route_sources, list_files

__all__ = ["extract_path", "read_extract", "read_entity", "route_sources", "list_files"]
