"""A snapshot-based Parquet table with atomic merges.

An in-place partition overwrite deletes the old files before moving the new ones in, so a failure between
the two steps loses data. Instead, each merge writes its changed partitions to a new folder and then commits
a small snapshot file that maps every partition to its current folder.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.plans.frames import literal_frame
from tradeloom.plans.sizing import estimated_bytes
from tradeloom.sinks.partitions import unsorted_partitions
from tradeloom.sources.filesystem import Location

Combine = Callable[[DataFrame, DataFrame], DataFrame]
Reduce = Callable[[DataFrame], DataFrame]

# A layer is compacted once the layers appended after it reach this fraction of its size.
COMPACTION_RATIO = 0.5

# Larger writes are rebalanced by partition first; otherwise each of many tasks would write a file to every partition.
REBALANCE_BYTES = 4 << 30


@dataclass(frozen=True)
class _Snapshot:
    version: int
    batch_id: int
    partition_by: str
    schema: dict
    folders: dict[str, str]
    appended: dict[str, list[str]] = field(default_factory=dict)

    def layers(self) -> dict[str, list[str]]:
        """Return each partition's base and appended folders, oldest first."""
        return {
            part: [folder, *self.appended.get(part, [])]
            for part, folder in self.folders.items()
        }


class SnapshotTable:
    """A table that supports a single writer and any number of concurrent readers.

    ``append`` requires a ``reduce`` function that aggregates raw or already reduced rows into one row per key.
    """

    def __init__(
        self, spark: SparkSession, path: str, reduce: Reduce | None = None
    ) -> None:
        self._spark = spark
        self._reduce = reduce
        self._root = Location(spark, path)
        self._log = self._root / "snapshots"
        self._seen: _Snapshot | None = None

    def create(self, schema: StructType, partition_by: str = "0") -> None:
        """Create an empty table if none exists.

        ``partition_by`` is a SQL expression that must produce a non-null, low-cardinality integer.
        """
        if self._current() is None:
            self._publish(_Snapshot(0, -1, partition_by, schema.jsonValue(), {}))

    def read(self) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        snapshot = self._required()
        return self._read_reduced(snapshot, snapshot.layers())

    def merge(
        self, changes: DataFrame, combine: Combine, batch_id: int | None = None
    ) -> None:
        """Replace the partitions affected by ``changes`` with ``combine(existing, changes)``.

        ``changes`` is evaluated more than once. Streaming queries pass ``batch_id`` to keep the merge idempotent
        when a micro-batch is replayed after a restart.
        """
        snapshot = self._required()
        if batch_id is not None and batch_id <= snapshot.batch_id:
            return
        affected_partitions = set()
        if snapshot.folders:
            affected_partitions = {
                f"part={part}"
                for (part,) in changes.selectExpr(snapshot.partition_by)
                .distinct()
                .collect()
            }
        layers = snapshot.layers()
        existing = self._read_reduced(
            snapshot,
            {part: layers.pop(part) for part in affected_partitions & layers.keys()},
        )
        layers |= {
            part: [folder]
            for part, folder in self._write(
                snapshot, combine, existing, changes
            ).items()
        }
        self._commit(snapshot, layers, batch_id)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's reduced rows to their partitions as a new layer, skipping batches already committed.

        Older layers are compacted only once newer ones reach ``COMPACTION_RATIO`` of their size. Each row is
        therefore rewritten a logarithmic number of times, and a small batch does not rewrite the large files.
        """
        snapshot = self._required()
        if batch_id <= snapshot.batch_id:
            return
        layers, layers_to_compact = snapshot.layers(), {}
        for part, folder in self._write(snapshot, self._reduce, changes).items():
            folders = layers[part] = [*layers.get(part, []), folder]
            sizes = [(self._root / f"data/{layer}/{part}").size() for layer in folders]
            compactable_indices = [
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * size
            ]
            if compactable_indices:
                layers[part], layers_to_compact[part] = (
                    folders[: compactable_indices[0]],
                    folders[compactable_indices[0] :],
                )
        if layers_to_compact:
            for part, folder in self._write(
                snapshot, self._reduce, self._read(snapshot, layers_to_compact)
            ).items():
                layers[part].append(folder)
        self._commit(snapshot, layers, batch_id)

    def superseded(self) -> list[str]:
        """List the folders not referenced by the current snapshot, for a retention job to delete between merges."""
        current_layers = self._required().layers()
        data_dir = self._root / "data"
        return [
            f"{data_dir.path}/{folder}/{part}"
            for folder in data_dir.names()
            for part in (data_dir / folder).names()
            if part.startswith("part=") and folder not in current_layers.get(part, [])
        ]

    def _current(self) -> _Snapshot | None:
        """Return the latest snapshot, listing the log folder only if the cached snapshot is missing or stale."""
        if (
            self._seen is None
            or (self._log / _snapshot_file_name(self._seen.version + 1)).exists()
        ):
            file_names = [name for name in self._log.names() if name.endswith(".json")]
            self._seen = (
                _Snapshot(**json.loads((self._log / file_names[-1]).read_text()))
                if file_names
                else None
            )
        return self._seen

    def _required(self) -> _Snapshot:
        snapshot = self._current()
        if snapshot is None:
            raise FileNotFoundError(f"No table has been created in {self._root.path}")
        return snapshot

    def _read_reduced(
        self, snapshot: _Snapshot, layers: dict[str, list[str]]
    ) -> DataFrame:
        compacted_df = self._read(
            snapshot,
            {part: folders for part, folders in layers.items() if len(folders) == 1},
        )
        if not (
            uncompacted_layers := {
                part: folders for part, folders in layers.items() if len(folders) > 1
            }
        ):
            return compacted_df
        if self._reduce is None:
            raise ValueError(
                f"{self._root.path} has appended changes, and can only be read with its reduce function"
            )
        return compacted_df.unionByName(
            self._reduce(self._read(snapshot, uncompacted_layers))
        )

    def _read(self, snapshot: _Snapshot, layers: dict[str, list[str]]) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        paths = [
            f"{self._root.path}/data/{folder}/{part}"
            for part in sorted(layers)
            for folder in layers[part]
        ]
        if not paths:
            return literal_frame(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(
        self, snapshot: _Snapshot, transform: Combine | Reduce, *inputs: DataFrame
    ) -> dict[str, str]:
        """Write ``transform(*inputs)`` to a new folder and map each written partition to that folder."""
        folder = f"{snapshot.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        target = self._root / f"data/{folder}"
        df = transform(*inputs).withColumn("part", F.expr(snapshot.partition_by))
        if sum(map(estimated_bytes, inputs)) > REBALANCE_BYTES:
            df = df.hint("rebalance", "part")
        with unsorted_partitions(df) as output_df:
            output_df.write.partitionBy("part").parquet(target.path)
        return {part: folder for part in target.names() if part.startswith("part=")}

    def _commit(
        self, snapshot: _Snapshot, layers: dict[str, list[str]], batch_id: int | None
    ) -> None:
        base_folders = {part: folders[0] for part, folders in layers.items()}
        appended = {
            part: folders[1:] for part, folders in layers.items() if len(folders) > 1
        }
        batch_id = snapshot.batch_id if batch_id is None else batch_id
        self._publish(
            replace(
                snapshot,
                version=snapshot.version + 1,
                batch_id=batch_id,
                folders=base_folders,
                appended=appended,
            )
        )

    def _publish(self, snapshot: _Snapshot) -> None:
        self._log.publish(
            _snapshot_file_name(snapshot.version), json.dumps(asdict(snapshot))
        )
        self._seen = snapshot


def _snapshot_file_name(version: int) -> str:
    return f"{version:010d}.json"
