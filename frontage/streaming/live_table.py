"""A table for streaming upserts whose write cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from frontage.sources.store import Store


@dataclass(frozen=True)
class LiveTable:
    """Merge-on-read table: each batch appends only its changed rows, and reads merge the change log.

    ``merge`` reduces any number of stored rows to one per key and must be associative and commutative, e.g.
    taking the latest row or summing counts. Once a tier has ``fan_in`` parts, they are compacted into one part
    in the next tier. Older, larger parts are left untouched, so a row is rewritten only once per tier.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    @property
    def _log(self) -> str:
        return f"{self.name}/changes"

    def upsert(self, store: Store, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently, skipping it if it was already committed before a restart."""
        metadata = store.notes(self._log)
        last_batch_id = metadata.get("batch_id", -1)
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.name} is ahead of its stream, whose saved progress must have been lost"
            )
        if last_batch_id == batch_id:
            return
        tiers = [*metadata.get("tiers", []), 0]
        store.append(self._log, changes, batch_id=batch_id, tiers=tiers)
        while tiers[-self.fan_in :] == [tiers[-1]] * self.fan_in:
            tiers[-self.fan_in :] = [tiers[-1] + 1]
            store.compact(
                self._log, self.fan_in, self.merge, batch_id=batch_id, tiers=tiers
            )

    def read(self, store: Store) -> DataFrame:
        return self.merge(store.read(self._log))
