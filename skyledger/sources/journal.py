"""Load journal for a star schema, recording which loads succeeded and how many fact rows each added.

Each attempt creates a numbered directory before writing any data, and a journal entry after all writes complete.
Entries hold running totals, so the current state is read from one small file regardless of the length of the history.
A load can also detect whether a failed attempt may have left partial writes.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import empty_frame, to_ddl
from skyledger.sources.folders import (
    create_marker,
    is_committed,
    new_version,
    read_marker,
    list_all_versions,
)

JOURNAL_COLUMNS = {
    "load_no": "INT",
    "attempts": "INT",
    "facts_added": "BIGINT",
    "facts": "BIGINT",
    "finished_at": "TIMESTAMP",
}

_STARTED, _ENTRY = "_STARTED", "entry.json"


@dataclass(frozen=True)
class JournalEntry:
    """A successful load and the number of ``attempts`` it took. Defaults represent the state before the first load."""

    load_no: int = -1
    attempts: int = 0
    facts_added: int = 0
    facts: int = 0
    finished_at: str | None = None


@dataclass(frozen=True)
class LoadJournal:
    """A log of loads, numbered from 0. A failed load keeps its number on retry and has no entry until it succeeds."""

    spark: SparkSession
    path: str

    def last(self) -> JournalEntry:
        """Return the entry for the last successful load."""
        return self._state()[0]

    def record(self, load_fn: Callable[[int, bool], int]) -> None:
        """Run the next load and record it in the journal.

        ``load_fn`` receives the load number and whether this is a retry of a failed attempt. It must return the total
        number of fact rows added by all attempts with that load number.
        """
        last_entry, failed_attempts = self._state()
        with new_version(
            self.spark, self.path, f"load{last_entry.load_no + 1}"
        ) as attempt_dir:
            create_marker(self.spark, f"{attempt_dir}/{_STARTED}")
            added = load_fn(last_entry.load_no + 1, failed_attempts > 0)
            now = datetime.now(timezone.utc).isoformat()
            entry = JournalEntry(
                last_entry.load_no + 1,
                failed_attempts + 1,
                added,
                last_entry.facts + added,
                now,
            )
            create_marker(
                self.spark, f"{attempt_dir}/{_ENTRY}", json.dumps(asdict(entry))
            )

    def read(self, since: int = -1) -> DataFrame:
        """Return the entries for loads after ``since``, ordered by load number. Other entry files are not read."""
        newer_dirs = (
            path
            for path in list_all_versions(self.spark, self.path)
            if int(path.rpartition("-load")[2]) > since
        )
        if not (
            entry_paths := [
                f"{path}/{_ENTRY}"
                for path in newer_dirs
                if is_committed(self.spark, path)
            ]
        ):
            return empty_frame(self.spark, JOURNAL_COLUMNS)
        return self.spark.read.json(
            entry_paths, to_ddl(JOURNAL_COLUMNS), mode="FAILFAST"
        ).orderBy("load_no")

    def _state(self) -> tuple[JournalEntry, int]:
        """Return the last committed entry and the number of failed attempts since then."""
        attempt_dirs = list_all_versions(self.spark, self.path)
        for failed_attempts, attempt_dir in enumerate(reversed(attempt_dirs)):
            if is_committed(self.spark, attempt_dir):
                return (
                    JournalEntry(
                        **json.loads(read_marker(self.spark, f"{attempt_dir}/{_ENTRY}"))
                    ),
                    failed_attempts,
                )
        return JournalEntry(), len(attempt_dirs)
