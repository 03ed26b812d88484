"""A ledger of a job's runs: all that a run has written and counted becomes visible in one step, or not at all."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caremart.session import path_exists, write_text


class Ledger:
    """Numbered records of finished runs under ``folder``, with the rows that each has written.

    A run writes its rows to a folder of its own, which nobody reads until the run's record names it. The record is
    a single small file that is renamed into place when it is complete. A run that is killed before leaves nothing
    that counts, so the next one starts from the same state. One run of a job at a time is the scheduler's duty; a
    run that finds its number taken fails and leaves no trace either.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def records(self) -> list[dict]:
        """The records of all finished runs, oldest first."""
        if not path_exists(self.spark, f"{self.folder}/runs"):
            return []
        texts = self.spark.read.text(f"{self.folder}/runs", wholetext=True).collect()
        return sorted((json.loads(row.value) for row in texts), key=lambda record: record["run"])

    def new_rows(self) -> str:
        """A fresh folder for the rows of a run."""
        return f"{self.folder}/rows/part={uuid.uuid4().hex}"

    def commit(self, number: int, rows: str | None = None, **values) -> dict:
        """Makes run ``number`` (from 1) visible with its folder of ``rows``; times in ``values`` are kept as text."""
        record = {"run": number, "rows": rows, **values}
        write_text(self.spark, f"{self.folder}/runs/{number:08}.json", json.dumps(record, default=str, ensure_ascii=False))
        return record

    def read(self, schema: T.StructType, records: list[dict] | None = None) -> DataFrame:
        """The rows that runs have written: those of ``records``, or of all finished runs."""
        folders = [r["rows"] for r in (self.records() if records is None else records) if r["rows"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/rows").parquet(*folders).select(
            *schema.fieldNames())

    def table(self, schema: str) -> DataFrame:
        """The records as a table with the columns of ``schema``, oldest first."""
        schema = T._parse_datatype_string(schema)
        rows = [tuple(None if r.get(f.name) is None else str(r[f.name]) for f in schema) for r in self.records()]
        text = ", ".join(f"`{f.name}` string" for f in schema)
        frame = self.spark.createDataFrame(rows, text)
        return frame.select(*[frame[f.name].cast(f.dataType) for f in schema])
