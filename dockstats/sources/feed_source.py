"""A Spark data source that polls the station feed: one partition per contract.

    spark.dataSource.register(StationFeedSource)
    polls = (spark.read.format("stationfeed")
             .option("url", "https://feed.example/vls/v1/stations")
             .option("contracts", "Alpha,Beta")
             .option("api_key", key)
             .load())

Each partition performs one GET for its contract on an executor (with
``apiKey`` and ``contract`` query parameters for http(s) URLs, a 10-second
timeout) and yields ``(contract, collected_at, payload)``.  A failed request
fails the task with the access key removed from the message, so Spark's
task retry is the retry policy.  ``readStream`` polls every contract once per
micro-batch, so a trigger such as ``processingTime="1 minute"`` sets the pace.  ``url`` may also be a template containing
``{contract}``, for example ``file:///recorded/{contract}.json`` to replay
recorded responses.  The rows feed :func:`dockstats.plans.feed.ingest_payloads`.
"""

from __future__ import annotations

import time

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "contract string, collected_at timestamp, payload string"


class ContractPartition(InputPartition):
    def __init__(self, contract: str):
        super().__init__(contract)
        self.contract = contract


class StationFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stationfeed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return StationFeedReader(dict(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return StationFeedStreamReader(dict(self.options))


def _request_url(template: str, contract: str, api_key: str | None) -> str:
    from urllib.parse import urlencode

    url = template.replace("{contract}", contract)
    if url.startswith(("http://", "https://")):
        params = {"contract": contract}
        if api_key:
            params["apiKey"] = api_key
        url += ("&" if "?" in url else "?") + urlencode(params)
    return url


class StationFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url"]
        self.contracts = [c.strip() for c in options.get("contracts", "").split(",") if c.strip()]
        self.api_key = options.get("api_key")
        self.timeout = float(options.get("timeout", "10"))

    def partitions(self):
        return [ContractPartition(c) for c in self.contracts]

    def read(self, partition):
        from datetime import datetime, timezone
        from urllib.request import urlopen

        from dockstats.sources.feed import redact

        url = _request_url(self.template, partition.contract, self.api_key)
        collected_at = datetime.now(timezone.utc)
        try:
            with urlopen(url, timeout=self.timeout) as response:
                body = response.read().decode("utf-8")
        except Exception as exc:
            raise RuntimeError(redact(f"feed request for {partition.contract} failed: {exc}", self.api_key)) from None
        yield (partition.contract, collected_at, body)


class StationFeedStreamReader(StationFeedReader, DataSourceStreamReader):
    """Offsets are times, as the feed only ever tells the present state."""

    def initialOffset(self) -> dict:
        return {"polled": 0}

    def latestOffset(self) -> dict:
        return {"polled": time.time_ns()}

    def partitions(self, start: dict, end: dict):
        return super().partitions()
