"""A table kept by key, to which merges append only what they change.

A merge writes its changed rows and deleted keys as a new version (see :mod:`sinks`), so it
costs in proportion to the batch and not to the table. Readers lay the changes over the
newest whole copy and take each key's newest row; they never see half a merge. Once the
changes are half as large as that copy, the merge that got them there writes a new whole
copy; so a row is rewritten a bounded number of times on average. Many small changes are
put together before that.

A merge can carry a tag, such as a stream's batch id. When the newest version already
carries it, the merge is skipped, which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwright.session import file_listing
from cohortwright.sources.sinks import complete_versions, latest_version, write_version

#: Changes of at most so many merges are read one by one.
MOST_CHANGES = 20

_MERGE, _DELETED = "__merge", "__deleted"


def keep_largest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` columns.

    Ties between different rows go to the larger remaining values, so the result never
    depends on arrival order. Rows are reduced before the shuffle.
    """
    first = [*order, *(c for c in rows.columns if c not in keys and c not in order)]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*first)).alias("__best"))
    return best.select(*(c if c in keys else F.col(f"__best.{c}").alias(c) for c in rows.columns))


class KeyedTable:
    """A stored table with one row per key."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)

    def _newest(self) -> dict:
        """What the newest version says about itself."""
        return next((meta for _, meta in complete_versions(self.spark, self.folder)), {})

    def _parts(self) -> tuple[str | None, list[str]]:
        """The newest whole copy, and the changes since then."""
        changes, joined = [], False
        for path, meta in complete_versions(self.spark, self.folder):
            if meta["whole"]:
                return path, changes
            if not joined:
                changes.append(path)
                joined = meta["joined"]
        return None, changes

    def _write(self, rows: DataFrame, tag: str | None, largest: str | None, whole: bool, joined: bool = False) -> str:
        number = self._newest().get("merge", 0) + 1
        meta = {"tag": tag, "keys": self.keys, "largest": largest, "merge": number, "whole": whole, "joined": joined}
        return write_version(rows, self.folder, meta=meta)

    def _changed(self, paths: list[str]) -> DataFrame:
        """The change that counts for every key; within one merge a deletion comes last."""
        largest = self._newest()["largest"]
        return keep_largest(self.spark.read.parquet(*paths), self.keys, [largest] if largest else [_MERGE, _DELETED])

    def read(self) -> DataFrame | None:
        whole, changes = self._parts()
        if whole is None:
            return None
        stored = self.spark.read.parquet(whole)
        if not changes:
            return stored
        changed, largest = self._changed(changes), self._newest()["largest"]
        if largest:  # the stored row may be the larger one
            old = stored.join(changed.select(*self.keys), self.keys, "left_semi")
            changed = keep_largest(changed.unionByName(old, True), self.keys, [largest])
        kept = stored.join(changed.select(*self.keys), self.keys, "left_anti").select(*stored.columns)
        present = changed.where(~F.coalesce(F.col(_DELETED), F.lit(False)))
        return kept.unionByName(present.select(*stored.columns))

    def latest_path(self) -> str | None:
        return latest_version(self.spark, self.folder)

    def last_tag(self) -> str | None:
        return self._newest().get("tag")

    def replace(self, df: DataFrame, tag: str | None = None) -> str:
        """Store ``df`` as the whole table (it must hold each key once)."""
        return self._write(df, tag, None, whole=True)

    def upsert(
        self, updates: DataFrame, deletes: DataFrame | None = None, tag: str | None = None, largest: str | None = None
    ) -> str | None:
        """Replace rows whose key is in ``updates``, insert new keys, drop keys in ``deletes``.

        ``updates`` must hold each key once.  With ``largest``, the same column in every
        merge, a row is replaced only by one with a larger value there, so merges may come
        in any order; nothing can be deleted then.  Returns the new version's path, or None
        when ``tag`` was already applied.
        """
        if tag is not None and self.last_tag() == tag:
            return None
        if deletes is not None and largest:
            raise ValueError("a table that keeps the largest rows takes no deletions")
        if self._parts()[0] is None:
            if deletes is not None:
                updates = updates.join(deletes.select(*self.keys), self.keys, "left_anti").select(*updates.columns)
            return self._write(updates, tag, largest, whole=True)
        number = F.lit(self._newest()["merge"] + 1).cast("long").alias(_MERGE)
        rows = updates.select("*", number, F.lit(False).alias(_DELETED))
        if deletes is not None:
            rows = rows.unionByName(deletes.select(*self.keys, number, F.lit(True).alias(_DELETED)), True)
        path = self._write(rows, tag, largest, whole=False)
        return self._compacted(tag, largest) or path

    def _compacted(self, tag: str | None, largest: str | None) -> str | None:
        """A new whole copy if changes are half as large as the last, or joined changes if they are many."""
        whole, changes = self._parts()

        def size(*paths: str) -> int:
            return sum(length for path in paths for _, length, _ in file_listing(self.spark, path))

        if 2 * size(*changes) > size(whole):
            return self._write(self.read(), tag, largest, whole=True)
        if len(changes) > MOST_CHANGES:
            return self._write(self._changed(changes), tag, largest, whole=False, joined=True)
        return None
