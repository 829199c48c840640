"""Sources and sinks: scanning the raw extracts and writing warehouse tables."""

from almoner.sources.loader import Sources, SourceSchemaError, load_report, load_sources, load_table
from almoner.sources.schemas import SCHEMAS, TABLES

__all__ = [
    "SCHEMAS",
    "TABLES",
    "SourceSchemaError",
    "Sources",
    "load_report",
    "load_sources",
    "load_table",
]
