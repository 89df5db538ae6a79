"""Atomic commits for a single writer.

Data is written to a new directory and becomes visible only once a manifest or success marker
commits it. Partial output from failed writes is never read, and committed data is immutable.
"""

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple, TypeVar

from pyspark.sql import SparkSession

from shelfcast import files
from shelfcast.errors import NoCommittedDataError

M = TypeVar("M")


class Layer(NamedTuple):
    """The data added to one partition by a single write."""

    path: str
    n_rows: int


class Manifest(NamedTuple):
    """Table snapshot after batch ``version``: layers per partition and newly ``added`` layers."""

    version: int
    schema: dict
    partition_by: str
    partitions: dict[str, list[Layer]]
    added: list[Layer]


class ManifestLog:
    """A table's commit log of consecutively numbered manifests.

    A pointer file tracks the latest manifest to avoid directory listings. It is only a hint: a
    crash may leave it stale or partially written, so later manifests are found by probing forward.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._pointer = f"{root}/log/newest"

    def newest_first(self) -> Iterator[Manifest]:
        for sequence_no in reversed(range(self._length())):
            manifest = Manifest(
                **json.loads(files.read_text(self.spark, self._path(sequence_no)))
            )
            yield manifest._replace(
                partitions={
                    key: _parse_layers(layers)
                    for key, layers in manifest.partitions.items()
                },
                added=_parse_layers(manifest.added),
            )

    def commit(self, manifest: Manifest) -> None:
        sequence_no = self._length()
        temp_path = f"{self._path(sequence_no)}.{uuid.uuid4().hex[:8]}"
        files.write_text(self.spark, temp_path, json.dumps(manifest._asdict()))
        files.rename(self.spark, temp_path, self._path(sequence_no))
        files.write_text(self.spark, self._pointer, str(sequence_no))

    def _length(self) -> int:
        has_pointer = files.is_file(self.spark, self._pointer)
        sequence_no = (
            int(files.read_text(self.spark, self._pointer) or 0) if has_pointer else 0
        )
        while files.is_file(self.spark, self._path(sequence_no)):
            sequence_no += 1
        return sequence_no

    def _path(self, sequence_no: int) -> str:
        return f"{self.root}/log/{sequence_no:010d}.json"


def _parse_layers(raw_layers: list[list]) -> list[Layer]:
    return [Layer(*fields) for fields in raw_layers]


class ModelStore:
    """Versioned store for objects with ``save(path)`` and ``load(path)``. Retains old versions."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def is_empty(self) -> bool:
        return not self._folders()

    def save(self, model) -> None:
        """Save ``model`` as a new version."""
        version = max(self._folders(), default=0) + 1
        version_dir = f"{self._root}/{version:010d}-{uuid.uuid4().hex[:8]}"
        model.save(version_dir)
        files.touch(self._spark, f"{version_dir}/_SUCCESS")

    def load(self, model_class: type[M]) -> M:
        """Load the latest committed version."""
        version_dirs = self._folders()
        if not version_dirs:
            raise NoCommittedDataError(f"No model has been stored under {self._root}.")
        return model_class.load(version_dirs[max(version_dirs)])

    def _folders(self) -> dict[int, str]:
        markers = files.glob(self._spark, f"{self._root}/[0-9]*-*/_SUCCESS")
        paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {int(path.rsplit("/", 1)[-1].split("-")[0]): path for path in paths}
