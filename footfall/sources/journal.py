"""A durable progress log that lets jobs resume after a restart."""

import json
from typing import Any

from footfall.sources.paths import SharedPath


class Journal:
    """An append-only log of small, numbered JSON files. Appends are atomic; concurrent writers are not supported."""

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def latest(self) -> dict[str, Any] | None:
        filenames = self._folder.names()
        return (
            json.loads((self._folder / filenames[-1]).read_text())
            if filenames
            else None
        )

    def append(self, entry: dict[str, Any]) -> None:
        filenames = self._folder.names()
        sequence_number = (
            int(filenames[-1].removesuffix(".json")) + 1 if filenames else 1
        )
        (self._folder / f"{sequence_number:010d}.json").create(json.dumps(entry))
