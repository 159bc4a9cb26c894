"""Track loaded files so incremental loads can detect new, late-arriving and modified ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure, materialize
from skyledger.sources.folders import create_marker, glob
from skyledger.sources.landing import SnapshotKind
from skyledger.sources.listing import BATCH_FILES, FILE_COLUMNS, list_files
from skyledger.sources.stored import InsertOnlyTable


class FileLedger:
    """Track file versions by ``path``, ``modified_at`` and ``length``, without reading file contents.

    Pending files are yielded in batches, oldest first. A batch is marked as loaded only when the next one is requested,
    so a batch that fails to load is retried on the next run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self.loaded = InsertOnlyTable(spark, path, FILE_COLUMNS, list(FILE_COLUMNS))

    def waiting(
        self, folders: Sequence[str], batch_files: int = BATCH_FILES
    ) -> Iterator[DataFrame]:
        """Return batches of file versions under ``folders`` that have not been loaded, regardless of who wrote them."""
        return self._unseen(list_files(self.spark, folders), batch_files)

    def waiting_snapshots(
        self, kind: SnapshotKind, landing: str
    ) -> Iterator[DataFrame]:
        """Yield, in batches, the latest directory of each snapshot a collector has published since the last run.

        Snapshots are found in new publications' manifests rather than by listing. If none is new, no Spark job runs.
        """
        marker_dir = f"{self.loaded.path}-publications/{kind.sub_folder}"
        processed = {
            path.rpartition("/")[2] for path in glob(self.spark, f"{marker_dir}/[0-9]*")
        }
        if new_publications := [
            name
            for name in kind.publications(self.spark, landing)
            if name not in processed
        ]:
            yield from self._unseen(
                kind.latest_folders(self.spark, landing, new_publications), BATCH_FILES
            )
        for name in new_publications:
            create_marker(self.spark, f"{marker_dir}/{name}")

    def _unseen(
        self, file_versions: DataFrame, batch_files: int
    ) -> Iterator[DataFrame]:
        file_count = batch_files
        while file_count == batch_files:
            pending_df = file_versions.join(
                self.loaded.read(), list(FILE_COLUMNS), "left_anti"
            )
            batch_df = materialize(
                pending_df.orderBy("modified_at", "path").limit(batch_files),
                "waiting-files",
            )
            if file_count := batch_df.count():
                yield batch_df
                self.loaded.upsert(batch_df)


def get_star_ledger(spark: SparkSession, warehouse: str, star_name: str) -> FileLedger:
    """Return the ledger of files and snapshots loaded into the given star schema."""
    return FileLedger(spark, f"{warehouse}/{star_name}/loaded_files")
