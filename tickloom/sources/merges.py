"""Track file compactions (merges) for tables written by a stream.

Each merge is a subdirectory of the table's hidden ``_merged`` directory, holding the compacted files and a manifest
of the files they replace. A single rename commits it atomically. Streams and plain Parquet readers skip hidden
directories and continue to read the original files.
"""

import json
from collections.abc import Iterable

from tickloom.sources.files import Folder

MERGED_DIR = "_merged"
_REPLACED_FILES_MANIFEST = "_replaces.json"


def is_merged(name: str) -> bool:
    """Return whether the file at the table-relative path ``name`` was written by a merge."""
    return name.startswith(f"{MERGED_DIR}/")


def list_active_files(table: Folder, landed_uris: Iterable[str]) -> list[str]:
    """Return the relative paths of the files that hold each row exactly once, given the URIs of all landed files."""
    all_files = set(table.relative_names(landed_uris))
    replaced_files = set()
    for merge_dir in (
        f"{MERGED_DIR}/{merge_id}" for merge_id in (table / MERGED_DIR).names("[0-9]*")
    ):
        all_files.update(
            f"{merge_dir}/{name}" for name in (table / merge_dir).names("*.parquet")
        )
        replaced_files.update(
            json.loads((table / merge_dir / _REPLACED_FILES_MANIFEST).read_text())
        )
    return sorted(all_files - replaced_files)


def next_merge_folder(table: Folder) -> Folder:
    """Return the next merge directory. Call before selecting files, so the merge fails if another commits first."""
    return table / MERGED_DIR / str(len((table / MERGED_DIR).names("[0-9]*")))


def publish_merge(
    table: Folder,
    staging_dir: Folder,
    replaced_files: Iterable[str],
    target_dir: Folder,
) -> None:
    """Commit a merge, switching the table's readers from ``replaced_files`` to the files in ``staging_dir``."""
    (staging_dir / _REPLACED_FILES_MANIFEST).write_text(
        json.dumps(sorted(replaced_files))
    )
    (table / MERGED_DIR).create()
    staging_dir.move_to(target_dir)
