"""A Parquet table that can be overwritten or upserted while it is being read."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from hazeflow.functions.times import utc_day
from hazeflow.sources.files import Folder
from hazeflow.sources.journal import Journal, generate_batch_name
from hazeflow.sources.tables import read_parquet, read_parquet_paths

# Hidden, so that a plain Parquet reader does not read the union of all versions as the table.
_VERSIONS_DIR = "_versions"
_DAY_PARTITION_COLUMN = "day"
_ALL_DAYS = "all"

# Number of recent versions retained for readers that are still scanning them.
RETAINED_VERSIONS = 3


class StoredTable:
    """A copy-on-write table stored as a journal of versions.

    If ``day_column`` is set, rows are partitioned by that timestamp's UTC date. Each version then
    stores only the partitions it changed, plus a manifest pointing to the versions that hold the
    rest, so the cost of an upsert depends on the affected partitions rather than the full history.
    Only writers need to specify the column.
    """

    def __init__(self, folder: Folder, schema: str, day_column: str | None = None):
        self._spark = folder.spark
        self._schema = schema
        self._day_column = day_column
        self._versions = Journal(folder / _VERSIONS_DIR, schema)
        self._own_parts: dict[tuple[str, int], Folder] = {}

    def read(
        self, days: Collection[str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the latest or ``as_of`` version, optionally limited to ``days`` (``YYYY-MM-DD``)."""
        manifest = self._holders(
            self._versions.next_number() - 1 if as_of is None else as_of
        )
        selected_days = manifest.keys() if days is None else manifest.keys() & days
        folders = (
            _partition_folder(self._versions.place(manifest[day]), day)
            for day in sorted(selected_days)
        )
        return read_parquet_paths(
            self._spark, [folder.path for folder in folders], self._schema
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, generate_batch_name(), kept={})

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_name: str,
    ) -> int:
        """Upsert ``changes`` once per ``batch_name`` and return the version that contains them.

        ``combine`` receives the union of the changes and the existing rows of the affected
        partitions, and reduces it to one row per key.
        """
        if committed := self._versions.find(batch_name):
            return committed.number
        manifest = (
            self._holders(self._versions.next_number() - 1) if self._day_column else {}
        )
        existing = self.read(
            _collect_utc_days(changes, self._day_column) if manifest else None
        )
        return self._write(combine(existing.unionByName(changes)), batch_name, manifest)

    def drop_superseded(self) -> None:
        """Delete files written by this instance that no retained version references."""
        retained = range(self._versions.next_number())[-RETAINED_VERSIONS:]
        referenced = {
            entry for version in retained for entry in self._holders(version).items()
        }
        for entry in self._own_parts.keys() - referenced:
            folder = self._own_parts.pop(entry)
            for name in folder.names():
                (folder / name).discard()

    def _holders(self, version: int) -> dict[str, int]:
        """Return the manifest of ``version``, mapping each day to the version with its rows."""
        return self._versions.batch(version).notes if version >= 0 else {}

    def _write(self, df: DataFrame, batch_name: str, kept: dict[str, int]) -> int:
        number = self._versions.next_number()
        partition_by = [_DAY_PARTITION_COLUMN] if self._day_column else []
        if partition_by:
            # Rebalancing coalesces small partitions and splits large ones into evenly sized files.
            df = df.withColumn(_DAY_PARTITION_COLUMN, utc_day(self._day_column)).hint(
                "rebalance", _DAY_PARTITION_COLUMN
            )

        def build_manifest(staging: Folder) -> dict[str, int]:
            days = (
                [name.partition("=")[2] for name in staging.names()]
                if partition_by
                else [_ALL_DAYS]
            )
            return kept | dict.fromkeys(days, number)

        version = self._versions.append(df, batch_name, partition_by, build_manifest)
        for day, partition_version in version.notes.items():
            if partition_version == number:
                self._own_parts[day, number] = _partition_folder(version.folder, day)
        return number


def read_any_table(folder: Folder, schema: str) -> DataFrame:
    """Read ``folder``, whether it contains a versioned table or plain Parquet files."""
    if (folder / _VERSIONS_DIR).exists():
        return StoredTable(folder, schema).read()
    return read_parquet(folder, schema)


def _collect_utc_days(df: DataFrame, ts_column: str) -> set[str]:
    """Collect the distinct UTC dates of ``ts_column``. Bounded by date range, not row count."""
    days = (
        df.select(utc_day(ts_column).alias(_DAY_PARTITION_COLUMN))
        .distinct()
        .selectExpr(f"string({_DAY_PARTITION_COLUMN})")
    )
    return {day for (day,) in days.collect()}


def _partition_folder(version_folder: Folder, day: str) -> Folder:
    return (
        version_folder
        if day == _ALL_DAYS
        else version_folder / f"{_DAY_PARTITION_COLUMN}={day}"
    )
