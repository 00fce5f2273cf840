"""Tables of keyed rows on plain files, changed together by one batch after another.

A table's rows lie in folders (a day, a hash bucket of the key, or both), so the
number of folders does not depend on how many keys there are.  A batch writes the
folders that it changes anew, under names of their own, and then one small commit
file that tells which version of each folder counts.  Readers and later batches
only see committed versions:

* a batch that breaks off before its commit has changed nothing and runs again;
* a batch that is delivered again after its commit is recognised by its number.

So a store belongs to one stream checkpoint, whose batch numbers only go up.
Folder versions that no commit needs any more are removed by the run that wrote them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class Table:
    """Columns, the key that an update replaces, and the folders as SQL expressions over the columns.

    With ``order`` every folder's highest value of that column is known, so reads can skip folders.
    """

    schema: str
    key: tuple[str, ...]
    folders: dict[str, str]
    order: str | None = None


def bucket(column: str, buckets: int = 4) -> str:
    """SQL for one of ``buckets`` folders by the hash of a column."""
    return f"cast(pmod(xxhash64({column}), {buckets}) as int)"


def utc_day(column: str) -> str:
    """SQL for the UTC date of a timestamp column."""
    return f"date_from_unix_date(cast(floor(unix_micros({column}) / 86400000000) as int))"


class TableStore:
    """The tables under ``root`` as of the last commit, and changes that wait for the next one."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table]):
        self.spark, self.root, self.tables = spark, root, tables
        self._written: list[str] = []
        self._previous: dict = {}
        self.marks: dict = {}
        self._folders: dict[str, dict[str, dict]] = {}
        self.refresh()

    def _files(self, path: str):
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop

    def refresh(self) -> None:
        """Forget changes that were not committed."""
        fs, commits = self._files(f"{self.root}/commits")
        names = sorted(s.getPath().getName() for s in fs.listStatus(commits)) if fs.exists(commits) else []
        names = [n for n in names if n.endswith(".json")]
        self._number = int(names[-1].removesuffix(".json")) if names else 0
        state = {"marks": {}, "folders": {}}
        if names:
            state = json.loads(self.spark.read.text(f"{self.root}/commits/{names[-1]}", wholetext=True).first()[0])
        self.marks, self._folders = state["marks"], {t: dict(state["folders"].get(t, {})) for t in self.tables}
        self._previous = state["folders"]

    def read(self, name: str, where=None) -> DataFrame:
        """A table's rows; ``where`` picks folders by their values and highest ``order``."""
        chosen = [f"{self.root}/{f['version']}/{path}" for path, f in sorted(self._folders[name].items())
                  if where is None or where(f)]
        if not chosen:
            return self.spark.range(0).select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in self._columns(name)])
        return self.spark.read.schema(self.tables[name].schema).parquet(*chosen)

    def staged(self, rows: DataFrame) -> DataFrame:
        """``rows`` written aside until the next commit, so that several updates can use them without computing them again."""
        path = f"staged/{uuid.uuid4().hex}"
        self._written.append(path)
        rows.write.option("compression", "zstd").parquet(f"{self.root}/{path}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{path}")

    def holds(self, name: str, folder: dict[str, str]) -> bool:
        """Whether a table has rows in a folder with these values."""
        return any(all(f[k] == v for k, v in folder.items()) for f in self._folders[name].values())

    def update(self, name: str, rows: DataFrame, removed: DataFrame | None = None, in_folders: bool = False) -> None:
        """Replace all rows that share a key with one of ``rows`` or ``removed`` by ``rows``.

        ``removed`` has the columns that the key and the folders are made from.  A key's
        old rows must lie in a folder that ``rows`` or ``removed`` point to.  With
        ``in_folders`` ``rows`` come from files that are parted like this table, so
        they are written where they are.
        """
        table = self.tables[name]
        placed = {f"in_{f}": F.expr(e) for f, e in table.folders.items()}
        columns = [*table.key, *placed]
        changed = rows.withColumns(placed).select(*columns, *([table.order] if table.order else []))
        if removed is not None:
            changed = changed.unionByName(removed.withColumns(placed).select(*columns), allowMissingColumns=True)
        top = F.max(table.order) if table.order else F.lit(None)
        # One row per folder that changes.
        touched = {self._path(r, placed): r for r in changed.groupBy(*placed).agg(top.alias("top")).collect()}
        if not touched:
            return
        known = self._folders[name]
        old = {path: known[path] for path in touched if path in known}
        content = rows.select(*[F.col(c.name) for c in self._columns(name)])
        if old:
            keep = self.read(name, where=lambda f: f["path"] in old)
            content = keep.join(changed.select(*table.key).distinct(), list(table.key), "left_anti").unionByName(content)
        version = f"{name}/{uuid.uuid4().hex}"
        self._written.append(version)
        content = content.withColumns(placed)
        if old or not in_folders:
            content = content.hint("rebalance", *placed)
        content.write.option("compression", "zstd").partitionBy(*placed).parquet(f"{self.root}/{version}")
        filled = self._filled(version)
        for path, row in touched.items():
            if path not in filled:
                known.pop(path, None)
                continue
            tops = [t for t in (row["top"], old.get(path, {}).get("top")) if t is not None]
            values = {f: str(row[f"in_{f}"]) for f in table.folders}
            known[path] = {"version": version, "path": path, "top": max(tops, default=None), **values}

    def _columns(self, name: str) -> list[StructField]:
        return StructType.fromDDL(self.tables[name].schema).fields

    @staticmethod
    def _path(row, placed: dict) -> str:
        return "/".join(f"{c}={row[c]}" for c in placed)

    def _filled(self, version: str) -> set[str]:
        """Folders of a version that have rows."""
        fs, root = self._files(f"{self.root}/{version}")
        found, files = set(), fs.listFiles(root, True)
        while files.hasNext():
            folder = files.next().getPath().getParent().toString()
            if "=" in folder.rsplit("/", 1)[-1]:
                found.add(folder.split(f"/{version}/", 1)[1])
        return found

    def commit(self, **marks) -> None:
        """Make all changes count, together with ``marks`` such as the batch's number."""
        self.marks = {**self.marks, **marks}
        self._number += 1
        text = json.dumps({"marks": self.marks, "folders": self._folders})
        fs, draft = self._files(f"{self.root}/commits/{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(draft, self._files(f"{self.root}/commits/{self._number:012d}.json")[1]):
            raise RuntimeError(f"another run has committed number {self._number} under {self.root}")
        # A reader may still hold the state before this one.
        needed = {f["version"] for state in (self._folders, self._previous) for t in state.values() for f in t.values()}
        for version in [v for v in self._written if v not in needed]:
            fs.delete(self._files(f"{self.root}/{version}")[1], True)
            self._written.remove(version)
        self._previous = json.loads(text)["folders"]
