"""Metadata cache for a registry table's files, providing schemas and snapshot dates without opening them."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

from sector_signals.sources.files import HadoopFiles, is_hidden

SNAPSHOT_MARKER = "_COMPLETE_"
RELEASE_MARKER = "_SUCCESS"

_PART_NUMBER_PATTERN = re.compile(r"^part-\d+|[-.]c\d{3}\b")


@dataclass
class ReleaseFile:
    """Metadata for a data file. ``schema`` and ``days`` are ``None`` until the file has been read."""

    path: str
    # File size and modification time.
    version: str
    # Grouping key for files that probably came from the same write.
    batch: str
    # Base path for partition discovery.
    base: str | None
    # Whether the file's release has its own success marker.
    marked: bool
    schema: str | None = None
    days: list[str] | None = None


class ReleaseIndex:
    """Lists the current ``files`` at a location, reusing metadata cached in ``index_file`` for unchanged files."""

    def __init__(
        self, storage: HadoopFiles, location: str, index_file: str | None = None
    ):
        self._storage = storage
        self._index_file = index_file
        self._recorded = (
            json.loads(storage.read(index_file))
            if index_file and storage.is_file(index_file)
            else {}
        )
        listing = sorted(storage.walk(location))
        existing_paths = {(root, parts) for root, parts, _ in listing}
        markers = [
            parts[0] for _, parts, _ in listing if parts[0].startswith(SNAPSHOT_MARKER)
        ]
        self.marked_days = {marker.removeprefix(SNAPSHOT_MARKER) for marker in markers}
        self.files: list[ReleaseFile] = []
        for root, (*subdirs, name), version in listing:
            if is_hidden(name):
                continue
            path = "/".join([root, *subdirs, name])
            base_path = None
            if subdirs:
                base_path = root if "=" in subdirs[0] else f"{root}/{subdirs[0]}"
            batch_key = "/".join(
                [root, *(subdirs or [_PART_NUMBER_PATTERN.sub("", name)])]
            )
            has_marker = (
                bool(subdirs) and (root, (subdirs[0], RELEASE_MARKER)) in existing_paths
            )
            file = ReleaseFile(path, version, batch_key, base_path, has_marker)
            if path in self._recorded and self._recorded[path][0] == version:
                _, file.schema, file.days = self._recorded[path]
            self.files.append(file)

    def save(self) -> None:
        """Persist the index if it changed. Each entry applies to one file version only, so concurrent runs are safe."""
        entries = {
            file.path: [file.version, file.schema, file.days] for file in self.files
        }
        if self._index_file and entries != self._recorded:
            self._storage.replace(self._index_file, json.dumps(entries))
            self._recorded = entries


def group_files(
    files: Iterable[ReleaseFile], key: Callable[[ReleaseFile], Hashable]
) -> list[list[ReleaseFile]]:
    groups = defaultdict(list)
    for file in files:
        groups[key(file)].append(file)
    return list(groups.values())
