"""Parquet tables that keep every version of their rows.

A commit only adds files.  It stores what changed in a new folder of each table
and then writes one small file that lists the folders which now belong to the
tables.  Readers start from the newest such list, so they see the state before
or after a commit, of all tables alike, and never a mix.  What a stopped commit
left behind is not listed.

Every row says in ``since`` from which version on it holds: a day, a month or the
number of a micro-batch, as the caller likes.  One commit can hold many versions;
a backfill over years of daily batches is a single commit, and the tables can
still be read as they stood after each day.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurepanel.sources import files

PART = "_part"
COMMIT = "_commit"


class VersionedTables:
    """Tables under one ``path`` that change together.

    ``schemas`` gives the columns of each table, ``since int`` among them.  Files
    are stored by ``_part``, a number that the rows of a commit bring along and by
    which readers can leave out what they do not need.  Rows without it are part 0
    and are written where they are, without a shuffle.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]) -> None:
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), dict(schemas)

    def _last(self) -> dict:
        """The newest whole list of folders."""
        for name in reversed(files.list_names(self.spark, f"{self.path}/commits")):
            try:
                return json.loads(files.read_text(self.spark, f"{self.path}/commits/{name}") or "")
            except ValueError:
                continue  # a commit that stopped while it wrote its list
        return {"mark": None, "folders": {name: [] for name in self.schemas}}

    @property
    def mark(self) -> str | None:
        """What the last commit recorded as its progress."""
        return self._last()["mark"]

    def folders(self, table: str) -> int:
        """How many folders a reader of the table opens."""
        return len(self._last()["folders"][table])

    def _free_number(self) -> int:
        taken = [name.split(".")[0] for name in files.list_names(self.spark, f"{self.path}/commits")]
        for table in self.schemas:
            taken += [name.removeprefix(f"{COMMIT}=") for name in files.list_names(self.spark, f"{self.path}/{table}")]
        return max(map(int, taken), default=0) + 1

    def rows(self, table: str, parts: Sequence[int] | None = None) -> DataFrame:
        """All stored rows, with the number of their commit; with ``parts``, only
        those parts are read."""
        found = self._last()["folders"][table]
        schema = StructType.fromDDL(f"{self.schemas[table]}, {COMMIT} int, {PART} int")
        if not found:
            # The condition tells the optimizer that there are no rows.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        base = f"{self.path}/{table}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{COMMIT}={number}" for number in found])
        return rows if parts is None else rows.where(F.col(PART).isin(list(parts)))

    def latest(self, table: str, keys: Sequence[str], until: int | None = None, parts: Sequence[int] | None = None, deal_by: str | None = None) -> DataFrame:
        """The newest row of each key; with ``until``, as of that version.

        ``deal_by``, one of the keys, keeps its rows together, so that later steps
        by this column need no shuffle of their own."""
        rows = self.rows(table, parts).drop(PART)
        if until is not None:
            rows = rows.where(F.col("since") <= until)
        if deal_by is not None:
            rows = rows.repartition(deal_by)
        rest = [c for c in rows.columns if c not in keys and c != COMMIT]
        newest = F.max_by(F.struct(*rest), F.struct("since", COMMIT)).alias("_row")
        return rows.groupBy(*keys).agg(newest).select(*keys, "_row.*")

    def commit(self, changes: Mapping[str, DataFrame], mark: str | None) -> None:
        """Add rows to some of the tables and record ``mark``, all or nothing."""
        last, number = self._last(), self._free_number()
        for table, rows in changes.items():
            self._write(rows, table, number)
            last["folders"][table].append(number)
        self._list(last | {"mark": mark}, number)

    def compact(self, table: str, keys: Sequence[str]) -> None:
        """Put the rows of all folders into one, which changes no version.

        Where several commits wrote a key for the same version, the last one's
        row stays.  The old folders stay too, as somebody may be reading them."""
        last, number = self._last(), self._free_number()
        if len(last["folders"][table]) < 2:
            return
        whole = [*keys, "since", PART]
        rows = self.rows(table)
        rest = F.struct(*[c for c in rows.columns if c not in whole])
        kept = rows.groupBy(*whole).agg(F.max_by(rest, COMMIT).alias("_row")).select(*whole, "_row.*")
        self._write(kept, table, number)
        last["folders"][table] = [number]
        self._list(last, number)

    def _write(self, rows: DataFrame, table: str, number: int) -> None:
        columns = [field.name for field in StructType.fromDDL(self.schemas[table])]
        if PART in rows.columns:
            # Rebalancing splits a large part over several tasks and files.
            rows = rows.select(*columns, PART).hint("rebalance", PART)
        else:
            rows = rows.select(*columns, F.lit(0).alias(PART))
        rows.write.partitionBy(PART).parquet(f"{self.path}/{table}/{COMMIT}={number}")

    def _list(self, state: dict, number: int) -> None:
        files.write_text(self.spark, f"{self.path}/commits/{number:09d}.json", json.dumps(state))
