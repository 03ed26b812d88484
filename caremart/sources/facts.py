"""Consultations once each, kept by load day beside the marts, so that a run reads only what has been loaded since."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.operators.marts import fact_tasks, loaded_facts
from caremart.session import list_folder
from caremart.sources.ledger import Ledger
from caremart.sources.warehouse import BaseTables


def _name(file: str) -> str:
    """A file's address in the one form that both listings and rows are compared in."""
    return re.sub("^file:/+", "file:/", file)


def file_versions(df: DataFrame) -> dict[str, str]:
    """The files that a stored table consists of, each with its size and change time."""
    spark, found = df.sparkSession, {}
    named = {(f.rpartition("/")[0], f) for f in df.inputFiles()}
    for folder in sorted({folder for folder, _ in named}):
        entries = {name: f"{size} {changed}" for name, size, changed in list_folder(spark, unquote(folder))}
        found |= {_name(file): entries[unquote(file.rpartition("/")[2])] for at, file in named if at == folder}
    return found


class FactStore:
    """Deduplicated consultations under ``folder``, with a ledger of the files that they come from.

    Copies of a consultation share its load day, so a day can be taken alone. Each run of ``refresh`` reads the files
    that are new, changed or gone, finds the load days they touch, and writes these days anew from all files that
    hold them. A day belongs to the last run that wrote it; other days stay where they are.
    """

    def __init__(self, base: BaseTables, folder: str):
        self.consultations, self.path = base.consultations, base.stored
        self.ledger = Ledger(base.consultations.sparkSession, folder)

    def _files(self, records: list[dict]) -> dict[str, dict]:
        """The files as last read, with their version and load days."""
        files = {}
        for record in records:
            files |= record["files"]
        return {name: file for name, file in files.items() if file["version"]}

    def _of(self, files: set[str], now: dict[str, str]) -> DataFrame:
        """The rows of some ``files`` of the table; others aren't opened."""
        if len(files) == len(now):
            return self.consultations
        reader = self.consultations.sparkSession.read.schema(self.consultations.schema).option("basePath", self.path)
        return reader.parquet(*[unquote(file) for file in sorted(files)]) if files else self.consultations.where("false")

    def refresh(self) -> list[dict]:
        """Takes over what has changed in the consultations since the last run; returns all runs' records."""
        records, now = self.ledger.records(), file_versions(self.consultations)
        known = self._files(records)
        changed = {name for name, version in now.items() if known.get(name, {}).get("version") != version}
        gone = known.keys() - now.keys()
        if records and not changed and not gone:
            return records
        days = {_name(row.file): row.days for row in self._of(changed, now).groupBy(F.col("_metadata.file_path").alias("file"))
                .agg(F.array_sort(F.collect_set("dt")).alias("days")).collect()}
        touched = {day for name in changed for day in days.get(name, [])}
        touched |= {day for name in changed | gone for day in known.get(name, {}).get("days", [])}
        holding = changed | {name for name in now.keys() - changed if touched.intersection(known[name]["days"])}
        rows = self._of(holding, now)
        if holding - changed:
            rows = rows.where(F.col("dt").isin(sorted(touched)))
        folder = self.ledger.new_rows()
        loaded_facts(rows, fact_tasks(rows)).write.parquet(folder)
        files = {name: {"version": now[name], "days": days.get(name, [])} for name in changed}
        files |= {name: {"version": None, "days": []} for name in gone}
        return [*records, self.ledger.commit(len(records) + 1, folder, days=sorted(touched), files=files)]

    def read(self, records: list[dict]) -> DataFrame:
        """The consultations of every load day, each from the run that wrote it last."""
        owner = {day: record["rows"] for record in records for day in record["days"]}
        facts = None
        for record in records:
            own = [day for day in record["days"] if owner[day] == record["rows"]]
            if own:
                part = self.ledger.read(loaded_facts(self.consultations).schema, [record])
                part = part if len(own) == len(record["days"]) else part.where(F.col("dt").isin(own))
                facts = part if facts is None else facts.unionByName(part)
        return loaded_facts(self.consultations.limit(0)) if facts is None else facts

    @staticmethod
    def version(records: list[dict], dt: str) -> str:
        """A checksum of the runs that the load days up to ``dt`` come from: it changes only if one of these days does."""
        owner = {day: record["run"] for record in records for day in record["days"] if day <= dt}
        return hashlib.sha1(repr(sorted(owner.items())).encode()).hexdigest()
