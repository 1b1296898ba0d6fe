"""Python steps over documents that keep every id exact."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_documents(docs: DataFrame, function: Callable, columns: str) -> DataFrame:
    """``mapInPandas`` over ``doc_id`` and ``text``, to ``doc_id`` and ``columns``.

    Ids travel as text, because pandas holds whole numbers beside a null as floats
    and would round large ones.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(function, f"doc_id string, {columns}").withColumn("doc_id", F.col("doc_id").cast(kind))
