"""The state of a collection that a stream keeps current.

Structured Streaming runs each micro-batch through `foreachBatch`. A batch
appends its winning write of every key to a Parquet table, partitioned by batch;
the first batch adds the documents that were live before. Neither reads nor
rewrites what earlier batches wrote, so its cost follows from its own rows.

Readers use the collection name, a view that resolves the table: of all writes
to a key the winning one counts. A batch retried after a failure appends the
same writes again, which never changes a winner.

The view reads the batches up to the last refresh, which follows every batch or
comes once an interval has passed. A long-lived table is renewed by writing
`live_rows` as a generation and starting a new stream from it.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.sinks.generations import publish, qualified_name

COLUMNS = ("_id", "_version", "_source")


class StateSink:
    """A `foreachBatch` function that keeps the state of a collection.

    `writes(batch_df)` returns a batch's writes and `initial()` the documents
    live before, with the same columns. `winner` is the SQL aggregate that picks
    a key's winning row; `{}` stands for the row. `side_outputs(batch_df)` may
    return named DataFrames (quarantined rows, misses), which `side_output` reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        name: str,
        initial: Callable[[], DataFrame],
        writes: Callable[[DataFrame], DataFrame],
        winner: str,
        side_outputs: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
        refresh_interval_s: float | None = None,
    ) -> None:
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.name = name
        self.initial = initial
        self.writes = writes
        self.winner = winner
        self.side_outputs = side_outputs or (lambda batch: {})
        self.refresh_interval_s = refresh_interval_s
        self._last_publish = 0.0

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        for kind, rows in self.side_outputs(batch_df).items():
            self._append(rows, kind, batch_id)
        writes = self.writes(batch_df)
        if batch_id == 0:
            writes = self.initial().unionByName(writes)
        row = f"struct({', '.join(writes.columns)})"
        self._append(writes.groupBy("_id").agg(F.expr(self.winner.format(row)).alias("row")).select("row.*"), "writes", batch_id)
        if self.refresh_interval_s is None or time.monotonic() - self._last_publish >= self.refresh_interval_s:
            self.publish()

    def _append(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.mode("append").parquet(f"{self.work_dir}/{kind}/batch_no={batch_id}")

    def side_output(self, kind: str) -> DataFrame:
        """All rows of a side output, each once however often it was delivered."""
        return self.spark.read.parquet(f"{self.work_dir}/{kind}").drop("batch_no").distinct()

    def live_rows(self, up_to: int) -> str:
        """SQL for the live documents after batch `up_to`."""
        columns = ", ".join(COLUMNS)
        return (
            f"SELECT {', '.join(f'row.{c}' for c in COLUMNS)} FROM ("
            f"SELECT {self.winner.format(f'struct({columns}, _deleted)')} AS row "
            f"FROM parquet.`{self.work_dir}/writes` WHERE batch_no <= {up_to} GROUP BY _id) WHERE NOT row._deleted"
        )

    def publish(self) -> None:
        """Points the collection view at the live documents after the newest batch, of whatever run."""
        folder = f"{self.work_dir}/writes"
        try:
            newest = self.spark.read.parquet(folder).agg(F.max("batch_no")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        table = f"{self.name}__stream_{hashlib.sha1(self.work_dir.encode()).hexdigest()[:10]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name(self.spark, table)} USING parquet LOCATION '{folder}'")
        publish(self.spark, self.name, table, None, rows=self.live_rows(newest))
        self._last_publish = time.monotonic()
