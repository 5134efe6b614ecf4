"""Landing-file bookkeeping: which source files the lake holds and which it lacks.

File identity is the exact name: case, blanks and extension case matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def source_files(*tables: DataFrame) -> DataFrame:
    """Distinct ``file_name`` values over tables that carry one."""
    names = None
    for t in tables:
        part = t.select("file_name")
        names = part if names is None else names.unionByName(part)
    return names.distinct()


def pending_files(sources: DataFrame, landed: DataFrame) -> DataFrame:
    """Source files whose exact name is not in the landed listing."""
    return sources.join(landed.select("file_name"), "file_name", "left_anti")


def orphan_landed_files(sources: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed objects whose exact name matches no current source file."""
    return landed.join(sources, "file_name", "left_anti").select("file_name", "size_bytes", "landed_at")
