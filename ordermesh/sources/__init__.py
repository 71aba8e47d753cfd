"""Raw-table schemas, validated reads and the table store."""

from .reader import Sources, SourceSchemaError, read_source, source_path, stream_source_path, validate_source
from .schemas import ALL_SOURCES, SOURCE_SCHEMAS, UNVALIDATED_SOURCES
from .store import TableStore, default_store, new_build, scratch_root

__all__ = [
    "ALL_SOURCES",
    "SOURCE_SCHEMAS",
    "UNVALIDATED_SOURCES",
    "SourceSchemaError",
    "Sources",
    "TableStore",
    "default_store",
    "read_source",
    "new_build",
    "scratch_root",
    "source_path",
    "stream_source_path",
    "validate_source",
]
