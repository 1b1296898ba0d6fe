"""Recorded or live feed responses: one JSON body per contract and poll.

A body is landed only when its top level is a JSON array; every element then
becomes one snapshot under the declared schema and is stamped with the poll
time.  Bodies that are missing, not JSON, or JSON of another shape (an error
object) are rejected with a reason instead of silently becoming all-null rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats import schemas
from dockstats.functions.json_fields import is_array, parse_json, typed_fields
from dockstats.functions.stamps import format_stamp

REASON_NULL = "null"
REASON_INVALID_JSON = "invalid_json"
REASON_NOT_ARRAY = "not_array"


def with_payload_reason(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_v`` (the parsed body) and ``reason`` (null for landable arrays)."""
    v = parse_json(F.col(payload))
    return df.withColumn("_v", v).withColumn(
        "reason",
        F.when(F.col(payload).isNull(), F.lit(REASON_NULL))
        .when(F.col("_v").isNull(), F.lit(REASON_INVALID_JSON))
        .when(~is_array(F.col("_v")), F.lit(REASON_NOT_ARRAY)),
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Parse every body once: ``contract``, ``collected_at``, ``body_chars``,
    the parsed body ``_v`` and ``reason`` (null for landable arrays)."""
    return with_payload_reason(payloads).select(
        "contract",
        "collected_at",
        F.char_length("payload").cast("int").alias("body_chars"),
        "_v",
        "reason",
    )


def rejections(classified: DataFrame) -> DataFrame:
    """Rejected bodies of a classified frame, with reason and length."""
    return classified.where(F.col("reason").isNotNull()).select("contract", "collected_at", "reason", "body_chars")


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Bodies that cannot be landed, with the reason and their length."""
    return rejections(classify_payloads(payloads))


def elements(classified: DataFrame) -> DataFrame:
    """One typed row per element of every array body of a classified frame."""
    arrays = classified.where(F.col("reason").isNull())
    exploded = arrays.select(
        "contract",
        "collected_at",
        F.posexplode(F.variant_get("_v", "$", "array<variant>")).alias("_pos", "_e"),
    )
    return exploded.select(
        "contract",
        "collected_at",
        (F.col("_pos") + 1).cast("int").alias("element_no"),
        *typed_fields(F.col("_e"), schemas.SNAPSHOT),
    )


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """One typed row per element of every array body, with ``element_no``
    (1-based).  Element fields follow the declared schema; extra fields drop."""
    return elements(classify_payloads(payloads))


def stamp_polls(payloads: DataFrame) -> DataFrame:
    """One row per distinct poll with the stamp every snapshot of it carries."""
    return (
        payloads.select("contract", "collected_at")
        .distinct()
        .withColumn("collection_timestamp", format_stamp("collected_at"))
    )


def stamp(df: DataFrame, collected_at: str = "collected_at") -> DataFrame:
    """Give every row of a poll the poll's stamp, replacing any stamp it had."""
    return df.withColumn("collection_timestamp", format_stamp(collected_at))


def stamped_snapshots(classified: DataFrame) -> DataFrame:
    """Array bodies of a classified frame -> stamped snapshots in landing
    layout (11 fields + contract)."""
    return stamp(elements(classified)).select(*schemas.SNAPSHOT_FIELDS, "contract")


def snapshots_from_payloads(payloads: DataFrame) -> DataFrame:
    """Array bodies -> stamped snapshots in landing layout (11 fields + contract)."""
    return stamped_snapshots(classify_payloads(payloads))


_KEY_PARAM = re.compile(r"(?i)(apikey|api_key|key|token)=([^&\s]+)")


def redact(message: str, secret: str | None = None) -> str:
    """Remove access keys from a message (URL parameters and the key itself)."""
    out = _KEY_PARAM.sub(lambda m: f"{m.group(1)}=***", message)
    if secret:
        out = out.replace(secret, "***")
    return out
