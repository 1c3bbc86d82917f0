"""Output sinks: keyed tables, schedule extracts, the catalogue and the SQL warehouse.

All are plain Parquet directories. Each write goes to a new directory that becomes visible only
once committed, so a job that fails midway leaves the previous state readable.
"""
