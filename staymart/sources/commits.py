"""Tables with partition-level updates and immutable data files.

Each write creates a new directory, `commit=<n>/<partition>=<value>/`. It becomes visible once its
manifest, which lists the commits of each partition, is in place. An incomplete write is never
visible to readers and is overwritten by the next write.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staymart.operators.ranking import max_row_per_key
from staymart.operators.repeats import resolve_duplicates
from staymart.sources.files import Location
from staymart.sources.store import Warehouse, empty_dataframe, overwrite

COMMIT = "commit"
# The empty table before the first write. Listing it in a manifest marks a partition as fragmented.
_INITIAL_COMMIT = 0


class PartitionedTable:
    """A table partitioned by its last column, either a month or a bucket number.

    Pass `rebalance=False` to avoid a shuffle when the input is already clustered by partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: StructType,
        rebalance: bool = True,
    ):
        self.spark = warehouse.spark
        self.path = f"{warehouse.root}/{layer}/{name}"
        self.schema = schema
        self.column = schema.names[-1]
        self._folder = Location(self.spark, self.path)
        self._rebalance = rebalance

    def is_started(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return self._latest()[0] > 0

    def fragmented(self) -> set[int]:
        """Return the partitions that span multiple commits."""
        return {
            partition for partition, commits in self._latest()[1].items() if commits[1:]
        }

    def stored(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the stored rows with their `commit` number, optionally limited to `partitions`."""
        _, commits = self._latest()
        return self._scan(
            {p: commits[p] for p in commits if partitions is None or p in partitions}
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is empty before the first write."""
        return self.stored(partitions).drop(COMMIT)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self.replace_partitions(df, self._latest()[1])

    def append(self, df: DataFrame, settled: bool = True) -> set[int]:
        """Append `df` without reading existing rows and return the partitions written.

        With `settled=False`, rows may supersede each other, so even a new partition is fragmented.
        """
        return self.replace_partitions(df, (), settled)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], settled: bool = True
    ) -> set[int]:
        """Atomically truncate `partitions` and append `df`. Return the partitions written."""
        last_commit, commits = self._latest()
        commit_dir = self._folder / f"{COMMIT}={last_commit + 1}"
        overwrite(
            df.select(*self.schema.names), str(commit_dir), self.column, self._rebalance
        )
        written_partitions = {
            int(name.partition("=")[2]) for name in commit_dir.children()
        }
        commits = {
            partition: commits[partition]
            for partition in commits.keys() - set(partitions)
        }
        for partition in written_partitions:
            commits.setdefault(partition, [] if settled else [_INITIAL_COMMIT]).append(
                last_commit + 1
            )
        (commit_dir / "_draft").write_note(json.dumps(sorted(commits.items())))
        (commit_dir / "_draft").move_to(commit_dir / "_manifest")
        return written_partitions

    def purge(self) -> list[str]:
        """Delete the obsolete files written by this application.

        Return the obsolete directories of earlier applications, which are left for their owner.
        """
        live_paths = set(self._parts(self._latest()[1]))
        all_paths = self._folder.matches(f"{COMMIT}=*/{self.column}=*")
        obsolete_dirs = [
            self._folder / path for path in all_paths if path not in live_paths
        ]
        return [
            str(directory)
            for directory in obsolete_dirs
            if not directory.remove_if_own()
        ]

    def _latest(self) -> tuple[int, dict[int, list[int]]]:
        """Return the latest completed commit number and the commits of each partition."""
        manifests = self._folder.matches(f"{COMMIT}=*/_manifest")
        last_commit = max(
            (int(path.split("/")[0].partition("=")[2]) for path in manifests), default=0
        )
        manifest = (self._folder / f"{COMMIT}={last_commit}/_manifest").read_note()
        return last_commit, dict(json.loads(manifest or "[]"))

    def _parts(self, commits: dict[int, list[int]]) -> list[str]:
        commit_partitions = (
            (n, p) for p in commits for n in commits[p] if n != _INITIAL_COMMIT
        )
        return [f"{COMMIT}={n}/{self.column}={p}" for n, p in commit_partitions]

    def _scan(self, commits: dict[int, list[int]]) -> DataFrame:
        schema = StructType(list(self.schema)).add(COMMIT, "integer")
        if not commits:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = (f"{self.path}/{subpath}" for subpath in self._parts(commits))
        return reader.parquet(*paths).select(*schema.names)


class MergeOnReadTable(PartitionedTable):
    """A table where appended rows may supersede existing ones and are merged at read time.

    `resolve` takes rows with their `commit` and returns the current versions. A commit written
    with `settled=True` must already be resolved, and conflicting rows must share a partition.
    Append cost depends only on the new rows, but reads slow with each commit until `compact` runs.

    If conflicting rows share `keys` and `resolve` leaves non-conflicting rows unchanged, pass
    `keys` so that reads avoid shuffling the non-conflicting rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
        keys: Sequence[str] = (),
    ):
        super().__init__(warehouse, layer, name, schema, rebalance)
        self._resolve, self._keys = resolve, keys

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the merged rows. Only partitions with multiple commits are shuffled."""
        compacted, fragmented = {}, {}
        for partition, commits in self._latest()[1].items():
            if partitions is None or partition in partitions:
                (compacted if len(commits) == 1 else fragmented)[partition] = commits
        df = self._scan(fragmented)
        if fragmented and self._keys:
            df = resolve_duplicates(df, self._keys, self._resolve)
        else:
            df = self._resolve(df)
        return self._scan(compacted).unionByName(df).drop(COMMIT)

    def compact(self) -> list[str]:
        """Rewrite the fragmented partitions as a single commit, then `purge`.

        Readers see the same rows before and after, even if compaction is interrupted and retried.
        """
        if fragmented := self.fragmented():
            self.replace_partitions(self._resolve(self.stored(fragmented)), fragmented)
        return self.purge()


def last_write_wins(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert `resolve` function that keeps the latest committed row per key."""
    return lambda df: max_row_per_key(df, keys, [COMMIT])
