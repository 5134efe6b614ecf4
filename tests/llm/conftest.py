from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("node", T.StringType()), T.StructField("row", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of texts; its other columns bear names that operators use inside."""
    return lambda texts: spark.createDataFrame([(i, text, None, 7) for i, text in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """A null, empty, blank, repeated, very long and oddly written texts."""
    return [None, "", " \n\t", "one word", "one word", "é" * 3, "ab " * 40_000, "x" * 50_000, "The end.\x00   中文 ½ 😀"]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
