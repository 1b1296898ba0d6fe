"""Result tables behind ``read`` / ``write``.

A store is a format plus options; Parquet under a root folder is the default
and a document store connector (``format="mongodb"`` with ``database`` and
``collection`` options) plugs in the same way when its jar is on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Store:
    """Where result tables live: ``root/<table>`` for path formats, or
    connector options where ``table`` names the collection."""

    root: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def _opts(self, table: str) -> dict:
        if self.fmt == "mongodb":
            return {**self.options, "collection": table}
        return {**self.options, "path": f"{self.root.rstrip('/')}/{table}"}


def write_results(df: DataFrame, store: Store, table: str, mode: str = "overwrite") -> None:
    """Write one result table; ``overwrite`` replaces it, ``append`` adds rows
    (a rerun adds them again)."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    df.write.format(store.fmt).mode(mode).options(**store._opts(table)).save()


def write_batch(df: DataFrame, store: Store, table: str, number: int, key: list[str]) -> None:
    """Append the rows of micro-batch ``number``; a retry of that batch replaces
    them instead of adding them again.

    Path formats keep a folder ``batch=<number>`` per micro-batch, so every
    checkpoint needs a table of its own. A document store replaces documents that
    have the same ``key``.
    """
    if store.fmt == "mongodb":
        replace = {"operationType": "replace", "idFieldList": ",".join(key)}
        df.write.format(store.fmt).mode("append").options(**store._opts(table), **replace).save()
    else:
        options = {**store._opts(table), "path": f"{store._opts(table)['path']}/batch={number}"}
        df.write.format(store.fmt).mode("overwrite").options(**options).save()


def read_batches(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """Everything that :func:`write_batch` has put into a table."""
    return read_results(spark, store, table).drop("batch")


def read_results(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """Scan a whole result table."""
    return spark.read.format(store.fmt).options(**store._opts(table)).load()


def from_rows(spark: SparkSession, rows: list[tuple], columns) -> DataFrame:
    """A table from literal rows (for small lookup tables and checks)."""
    return spark.createDataFrame(rows, columns)
