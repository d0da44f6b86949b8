"""Declared schemas, readers and writers of the registers."""

from sitrep.sources.schemas import DDL, TABLES, schema_of
from sitrep.sources.readers import (read_register, read_delimited, read_delimited_checked, read_documents_json,
                                    read_country_series, read_sheets, read_boundaries,
                                    stack_by_name, table_path)

__all__ = ["DDL", "TABLES", "schema_of", "read_register", "read_delimited", "read_delimited_checked",
           "read_documents_json", "read_country_series", "read_sheets", "read_boundaries", "stack_by_name", "table_path",
           ]
