"""A device mirror kept current from a stream of changes.

The mirror holds the newest version of each device, all of them if several tie.
Which rows those are doesn't depend on the order in which versions arrive, on how
they are cut into batches, or on how often one is delivered. So a batch is merged
without looking at the mirror: its newest versions are appended to a table of
changes, and readers take the newest of both. A batch that is delivered again
after a restart appends rows that make no difference.

Changes are folded into the mirror's own table from time to time; only then is it
rewritten. A fold that dies half way leaves changes that are folded in already,
which does no harm either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stagehand.loads.mirror import DEVICE_KEYS, VERSION
from stagehand.operators.latest import latest_per_key
from stagehand.sinks.tables import Table


def newest_versions(rows: DataFrame, keys: Sequence[str] = DEVICE_KEYS, version: str = VERSION) -> DataFrame:
    """Distinct rows with their key's greatest version, or all distinct rows of a key
    without any. Rows with an incomplete key are left out. Copies go first, so that a
    change sent over and over is one row when keys are compared."""
    return latest_per_key(rows.distinct(), keys, version)


class StreamedMirror:
    """A mirror in two tables: ``base`` and the ``changes`` since it was last rewritten.

    Both have the same columns; ``changes`` is created if it doesn't exist. One stream
    writes to them.
    """

    def __init__(self, base: Table, changes: Table, keys: Sequence[str] = DEVICE_KEYS, version: str = VERSION):
        self.base, self.changes, self.keys, self.version = base, changes, list(keys), version
        if not changes.exists():
            changes.create(base.read().schema)

    def read(self) -> DataFrame:
        """The newest version of each device."""
        return newest_versions(self.base.read().unionByName(self.changes.read()), self.keys, self.version)

    def merge(self, batch: DataFrame) -> None:
        """Take in a batch of changes."""
        self.changes.append(newest_versions(batch.select(*self.base.read().columns), self.keys, self.version))

    def fold(self) -> None:
        """Rewrite the base with all changes, then start with none."""
        self.base.overwrite(self.read())
        self.changes.overwrite(self.changes.read().limit(0))

    def follow(self, stream: DataFrame, checkpoint: str, fold_every: int = 100):
        """Merge what ``stream`` brings until nothing new is there; returns the started query.

        ``checkpoint`` remembers what was read: after a stop the next call goes on
        there, or repeats the batch that was under way. Every ``fold_every`` batches
        the changes are folded in.
        """

        def take(batch: DataFrame, number: int) -> None:
            self.merge(batch)
            if number % fold_every == fold_every - 1:
                self.fold()

        return stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


STREAMED_MIRROR_SQL = """
WITH c AS (
  SELECT {columns} FROM device_mirror UNION SELECT {columns} FROM device_staging WHERE co_id IS NOT NULL AND cd_seqno IS NOT NULL)
SELECT * FROM c WHERE upd_timestamp IS NOT DISTINCT FROM (
  SELECT max(upd_timestamp) FROM c AS d WHERE d.co_id = c.co_id AND d.cd_seqno = c.cd_seqno)
""".format(columns="co_id, cd_seqno, cd_activ_date, cd_deactiv_date, port_id, cd_sm_num, cd_status, upd_timestamp, cd_userlastmod")
