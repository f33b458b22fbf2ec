"""An append-only Parquet table with idempotent writes keyed by batch name."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from hazeflow.sources.files import Folder
from hazeflow.sources.tables import read_parquet_paths

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_METADATA_FILE = "_label.json"


class StoredBatch(NamedTuple):
    """A committed batch: its sequence number, folder, and writer-supplied name and metadata."""

    number: int
    name: str
    folder: Folder
    notes: dict


def generate_batch_name() -> str:
    """Generate a unique batch name, for writes that should not be deduplicated."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Journal:
    """A folder with one subfolder per batch, readable by any Parquet reader.

    Batches are committed by atomic rename, and appending under an existing name is a no-op, so a
    retry after a crash neither loses nor duplicates rows. Empty marker folders index the batches by
    number and name, so an append never lists the journal.

    Only one writer at a time is supported. Old batches may be expired, but the latest must be kept.
    """

    folder: Folder
    schema: str

    def create(self) -> Self:
        """Create the folder if missing, so the journal is readable before its first batch."""
        self.folder.create()
        return self

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_parquet_paths(self.folder.spark, [self.folder.path], self.schema)

    def place(self, number: int) -> Folder:
        """Return the folder for the given batch number."""
        return self.folder / f"batch={number:010}"

    def batch(self, number: int) -> StoredBatch:
        """Return the committed batch with the given number."""
        metadata = (self.place(number) / _METADATA_FILE).read_json()
        return StoredBatch(
            number, metadata["name"], self.place(number), metadata["notes"]
        )

    def latest(self) -> StoredBatch | None:
        """Return the most recently committed batch, if any."""
        return self.batch(number - 1) if (number := self.next_number()) else None

    def find(self, name: str) -> StoredBatch | None:
        """Return the batch committed under ``name``, if any."""
        attempts = map(int, self._attempts(name).names())
        committed = (
            self.batch(number) for number in attempts if self.place(number).exists()
        )
        return next((batch for batch in committed if batch.name == name), None)

    def next_number(self) -> int:
        """Return the sequence number of the next batch."""
        n_started = (self.folder / "_numbers").count_numbered()
        return (
            n_started - 1
            if n_started and not self.place(n_started - 1).exists()
            else n_started
        )

    def append(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        annotate: Callable[[Folder], dict] = lambda staging: {},
    ) -> StoredBatch:
        """Append ``df`` as batch ``name``, unless that batch is already committed.

        ``annotate`` receives the staging folder before the commit and returns the batch's ``notes``.
        """
        if existing := self.find(name):
            return existing
        number, notes = self.next_number(), {}

        def write_metadata(staging: Folder) -> None:
            notes.update(annotate(staging))
            (staging / _METADATA_FILE).write_json({"name": name, "notes": notes})
            (self._attempts(name) / str(number)).create()
            (self.folder / "_numbers" / str(number)).create()

        folder = self.folder.publish(
            self.place(number).name, df, partition_by, write_metadata
        )
        return StoredBatch(number, name, folder, notes)

    def _attempts(self, name: str) -> Folder:
        if not _BATCH_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a batch name holds only letters, digits, '_', '.' and '-': {name!r}"
            )
        return self.folder / "_names" / f"batch-{name}"
