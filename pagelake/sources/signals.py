"""Signal chunk failures between the workers of a scan."""

from __future__ import annotations

from functools import cached_property

from pyarrow.fs import FileSelector, FileSystem

from pagelake.storage.paths import get_task_filesystem


class StopSignals:
    """Empty marker files for failed chunks, in a shared directory with one subdirectory per group.

    A signal only makes workers defer a chunk. The landed responses determine whether it is dropped,
    so a stale signal from a lost task that succeeded on retry is harmless.
    """

    def __init__(self, folder: str):
        self._folder = folder

    def send(self, group: int, chunk_index: int) -> None:
        """Mark the chunk at `chunk_index` in `group` as failed."""
        filesystem, root = self._location
        filesystem.create_dir(f"{root}/{group}")
        filesystem.open_output_stream(f"{root}/{group}/{chunk_index}").close()

    def came_before(self, group: int, chunk_index: int) -> bool:
        """Return whether an earlier chunk in the group has failed."""
        filesystem, root = self._location
        markers = filesystem.get_file_info(
            FileSelector(f"{root}/{group}", allow_not_found=True)
        )
        return any(int(marker.base_name) < chunk_index for marker in markers)

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return get_task_filesystem(self._folder)
