"""The search index: one JSON document per transaction id, written in bulk requests.

Documents are sent from the executors, ``bulk_size`` per request; every pending request
is sent before a partition's task ends, so no document stays buffered after a batch.
Each action indexes the document under its id, replacing an older one.  The record's
broker time in microseconds is the external version, so the index keeps the latest record
whatever order batches arrive in, and a replayed batch changes nothing.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Documents per bulk request.
BULK_SIZE = 20


def arrival() -> Column:
    """Where a record stands in arrival order; the first field is its document's version."""
    return F.struct(F.unix_micros("timestamp").alias("micros"), F.col("partition").cast("long").alias("partition"),
                    F.col("offset").cast("long").alias("offset"))


def bulk_body(index: str, docs: Iterable[tuple[str, str, int | None]]) -> str:
    """NDJSON body of a bulk request indexing (id, document, version) triples."""
    lines = []
    for doc_id, document, version in docs:
        action = {"_index": index, "_id": doc_id}
        if version is not None:
            action.update({"version": int(version), "version_type": "external_gte"})
        lines.append(json.dumps({"index": action}))
        lines.append(document)
    return "\n".join(lines) + "\n"


class HttpTransport:
    """POSTs bulk bodies to ``<url>/_bulk``, retrying failed requests.

    The server compares broker times only: of two records of one id with the same
    microsecond, it keeps the one sent last.  Within a partition that is the later offset.
    """

    def __init__(self, url: str, retries: int = 5, timeout: float = 30.0):
        self.url = url.rstrip("/")
        self.retries = retries
        self.timeout = timeout

    def send(self, body: str) -> None:
        req = urllib.request.Request(f"{self.url}/_bulk", data=body.encode("utf-8"),
                                     headers={"Content-Type": "application/x-ndjson"}, method="POST")
        for attempt in range(self.retries):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    result = json.loads(resp.read())
                failed = [i for i in result.get("items", [])
                          if i.get("index", {}).get("status", 200) >= 300 and i["index"]["status"] != 409]
                if failed:
                    raise RuntimeError(f"{len(failed)} documents rejected by the index")
                return
            except Exception:
                if attempt == self.retries - 1:
                    raise
                time.sleep(min(2 ** attempt * 0.2, 5.0))

    def index(self, docs: DataFrame, index: str, bulk_size: int) -> None:
        def send(rows) -> None:
            for group in _groups(((r["id"], r["document"], r["arrival"]["micros"]) for r in rows), bulk_size):
                self.send(bulk_body(index, group))

        docs.foreachPartition(send)


class FileTransport:
    """Appends the bulk requests to text files in ``folder``, for runs without a server.

    Spark writes the files, so the folder may be on any store that the cluster reaches.
    Each line is one request: a JSON object with its ``body`` and the place in arrival
    order of each of its documents.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def index(self, docs: DataFrame, index: str, bulk_size: int) -> None:
        def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = (row for batch in batches for row in zip(batch["id"], batch["document"], batch["micros"].tolist(),
                                                            batch["partition"].tolist(), batch["offset"].tolist()))
            for group in _groups(rows, bulk_size):
                arrivals = [dict(zip(("micros", "partition", "offset"), row[2:])) for row in group]
                body = bulk_body(index, [row[:3] for row in group])
                yield pd.DataFrame({"value": [json.dumps({"body": body, "arrivals": arrivals})]})

        docs.select("id", "document", "arrival.*").mapInPandas(lines, "value string").write.mode("append").text(self.folder)


def _groups(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    group = []
    for row in rows:
        group.append(row)
        if len(group) == size:
            yield group
            group = []
    if group:
        yield group


def index_documents(docs: DataFrame, transport, index: str = "transactions", bulk_size: int = BULK_SIZE) -> None:
    """Send rows of ``id``, ``document`` and ``arrival`` (see :func:`arrival`) to the index in bulk requests."""
    transport.index(docs.select("id", "document", "arrival"), index, bulk_size)


def read_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index that the requests of a :class:`FileTransport` folder describe: per id, the
    document of the record that arrived last, by broker time, partition and offset."""
    request = F.from_json("value", "body string, arrivals array<struct<micros: long, partition: long, offset: long>>")
    sent = (spark.read.text(folder).select(request.alias("r"))
            .select(F.split("r.body", "\n").alias("lines"), F.posexplode("r.arrivals").alias("at", "arrival")))
    action, document = F.get("lines", 2 * F.col("at")), F.get("lines", 2 * F.col("at") + 1)
    return (sent.select(F.get_json_object(action, "$.index._id").alias("id"), document.alias("document"), "arrival")
            .groupBy("id").agg(F.max_by("document", "arrival").alias("document")))
