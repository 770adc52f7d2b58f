"""Commit protocol for all-or-nothing writes to file-based tables, even if a run is interrupted.

Spark's own writer moves files into a table one by one, and clears the table first on overwrite.
An interruption would leave a partial write, and a later delta load would treat the remaining rows
as already loaded. Spark therefore writes to a staging folder, and a commit receipt marks the write
as complete before any file is moved.

The table folder contains these entries, which readers ignore because of the leading underscore::

    _schema.json   the schema, which CSV, JSON, partition folders and empty tables do not preserve,
                   and the table's hash metadata
    _incoming/     staged writes that have not been published yet
    _loads/        the commit receipt of each published write, keyed by label
    _replaced/     archived files that were replaced by later writes
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.hashing import HashMetadata
from tableferry.storage import FileSystem, ManagedFolder, join_uri

SCHEMA_FILE = "_schema.json"
_RECEIPT_FILE = "_receipt.json"


@dataclass(frozen=True)
class CommitReceipt:
    """Metadata for a complete write: its row count, JSON schema and the table entries it replaces."""

    label: str
    rows: int
    schema: str
    replaces: Sequence[str] = ()


def serialize_schema(
    schema: StructType, hash_metadata: HashMetadata | None = None
) -> str:
    """Serialize the schema and hash metadata to JSON for the table's schema file."""
    return json.dumps(
        {
            **schema.toNullable().jsonValue(),
            "hashes": hash_metadata and asdict(hash_metadata),
        }
    )


class TableFolder:
    """Manages commits to one table's folder. Assumes a single writer."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri
        self.files = FileSystem(spark, uri)

    def declared_schema(self) -> StructType | None:
        """Return the stored schema, or None if the table is missing or another tool wrote it."""
        schema_dict = self._declared()
        return StructType.fromJson(schema_dict) if schema_dict else None

    def hash_record(self) -> HashMetadata | None:
        metadata = self._declared().get("hashes")
        return HashMetadata(**metadata) if metadata else None

    def leftovers(self) -> list[str]:
        """List the folders containing replaced files or uncommitted writes."""
        staging_names = self.files.visible_names(self._at("_incoming"))
        pending = {
            name
            for name in staging_names
            if self.files.exists(self._receipt_in_stage(name))
        }
        return [
            self._at(f"{parent}/{name}")
            for parent in ("_replaced", "_incoming")
            for name in self.files.visible_names(self._at(parent))
            if name not in pending
        ]

    def aside(self, staging_name: str) -> str:
        """Return the URI of the archive folder for the files that a write replaces."""
        return self._at(f"_replaced/{staging_name}")

    def has_loaded(self, label: str) -> bool:
        return self.files.exists(self._receipt_folder(label))

    def new_stage(self) -> ManagedFolder:
        """Return a new staging folder that is hidden from readers of the table."""
        return ManagedFolder(self._spark, self._at("_incoming"))

    def commit(self, staging: ManagedFolder, receipt: CommitReceipt) -> None:
        """Commit and publish a staged write. The commit is durable once its receipt is written."""
        self.files.write_text(
            join_uri(staging.uri, _RECEIPT_FILE), json.dumps(asdict(receipt))
        )
        self._publish(staging.name, receipt)

    def finish_interrupted(self) -> None:
        """Finish publishing any committed writes left by an interrupted run."""
        for name in self.files.visible_names(self._at("_incoming")):
            receipt_uri = self._receipt_in_stage(name)
            if self.files.exists(receipt_uri):
                self._publish(
                    name, CommitReceipt(**json.loads(self.files.read_text(receipt_uri)))
                )

    def move_in(self, staging_uri: str, names: Sequence[str]) -> None:
        self.files.merge(
            {join_uri(staging_uri, name): self._at(name) for name in names}
        )

    def _publish(self, staging_name: str, receipt: CommitReceipt) -> None:
        """Move a committed write into the table. Safe to retry after a failure at any step."""
        staging_uri = self._at(f"_incoming/{staging_name}")
        archive_uri = self.aside(staging_name)
        # Without this marker, a retry would mistake a new partition for the one it replaced.
        marker_uri = join_uri(archive_uri, "_complete")
        if receipt.replaces and not self.files.exists(marker_uri):
            self.files.merge(
                {
                    self._at(name): join_uri(archive_uri, name)
                    for name in receipt.replaces
                }
            )
            self.files.make_folder(marker_uri)
        if not self.files.exists(self._at(SCHEMA_FILE)):
            self.files.write_text(self._at(SCHEMA_FILE), receipt.schema)
        if receipt.rows:
            self.move_in(staging_uri, self.files.visible_names(staging_uri))
        self.files.move(staging_uri, self._receipt_folder(receipt.label))

    def _declared(self) -> dict:
        uri = self._at(SCHEMA_FILE)
        return json.loads(self.files.read_text(uri)) if self.files.exists(uri) else {}

    def _receipt_in_stage(self, staging_name: str) -> str:
        return self._at(f"_incoming/{staging_name}/{_RECEIPT_FILE}")

    def _receipt_folder(self, label: str) -> str:
        return self._at(f"_loads/load-{quote(label, safe='')}")

    def _at(self, relative_path: str) -> str:
        return join_uri(self.uri, relative_path)
