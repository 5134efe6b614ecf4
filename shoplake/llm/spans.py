"""Spans found in texts: their common row type and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ``start`` and ``end`` count code points, the end is exclusive. ``strict``
#: marks the spans that the plain pattern of their kind finds by itself.
SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("strict", T.BooleanType()),
        ]
    )
)


def strict_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["strict"] & (s["kind"] == kind))).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans in their order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def strict_digest(spans: Column) -> Column:
    """SHA-256 of the strict spans, joined as by :func:`joined`."""
    return F.sha2(joined(F.filter(spans, lambda s: s["strict"])).cast("binary"), 256)
