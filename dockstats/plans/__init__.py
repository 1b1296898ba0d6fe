"""Queries over a folder of the project's tables, one function per query.

Each function takes ``(spark, root)`` where ``root`` holds
``station_snapshots.parquet``, ``landed_lines.parquet``,
``feed_payloads.parquet`` and ``window_documents.parquet``, and returns a lazy
DataFrame (jobs that must write first say so).  Beside several queries sits
an equivalent DuckDB SQL text (``*_SQL``) over the same tables, used by the
tests as an independent statement of the result.
"""
