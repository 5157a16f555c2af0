"""Tables that a stream keeps current.

A table consists of parts, and of small files that each list the parts of one version.
A batch is added by writing its part first and the next version's list last, in one
step.  Readers take the newest list, so they see all of a batch or nothing.  The list
also names the batch, so a batch that is replayed after a crash is not added again;
what a crash leaves behind is named in no list.

Rows of equal keys meet by a ``merge`` rule that may be applied in any order.  Whenever
``FOLDED`` parts of a size have gathered, they are folded into one.  A reader thus
merges few parts, and a row is written again only as often as the table has grown
``FOLDED``-fold.  Parts of former versions stay, as readers may still need them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists

FOLDED = 8


class CurrentTable:
    """A table under ``folder`` with one row per key, to which one stream adds batches."""

    def __init__(self, spark: SparkSession, folder: str, schema, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge = spark, folder.rstrip("/"), schema, merge

    def _path(self, *names: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> dict:
        """The newest version: its number, its last batch, and its parts with their sizes in folds."""
        if not path_exists(self.spark, f"{self.folder}/versions"):
            return {"number": 0, "batch": -1, "parts": []}
        newest = max(f.getPath().getName() for f in self._files().listStatus(self._path("versions")))
        return json.loads(self.spark.read.text(f"{self.folder}/versions/{newest}").first()[0])

    def _publish(self, version: dict) -> None:
        """Write the list beside the others and rename it, which takes effect at once."""
        files, draft = self._files(), self._path("drafts", uuid.uuid4().hex)
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(version), "utf-8"))
        out.close()
        files.mkdirs(self._path("versions"))
        if not files.rename(draft, self._path("versions", f"{version['number']:012d}")):
            raise RuntimeError(f"another writer has changed {self.folder}")

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/parts/{name}")
        return name

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/parts/{n}" for n in names])

    def add(self, batch: int, rows: DataFrame) -> None:
        """Add the rows of a batch, one per key, unless the table already has this batch."""
        now = self.version()
        if batch <= now["batch"]:
            return
        parts = [*now["parts"], [0, self._write(rows)]]
        while len(parts) >= FOLDED and len({size for size, _ in parts[-FOLDED:]}) == 1:
            tail = parts[-FOLDED:]
            folded = self._write(self.merge(self._read([name for _, name in tail])))
            parts[-FOLDED:] = [[tail[0][0] + 1, folded]]
        self._publish({"number": now["number"] + 1, "batch": batch, "parts": parts})

    def read(self, where: str = "true") -> DataFrame:
        """The current rows. ``where`` may only concern keys; it is applied before rows are merged."""
        return self.merge(self._read([name for _, name in self.version()["parts"]]).where(where))
