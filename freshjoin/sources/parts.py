"""A folder-based commit protocol for updating a Parquet table with concurrent readers.

Parquet files are immutable, and overwriting a folder breaks its active readers. Each change is
therefore a regular Spark write to a new subfolder, a *part*, which is committed once its `.done`
marker exists. A part is named after its commit range and supersedes other parts within that range:

    0000000000-0000000007-0/      a rebuild as commit 7, or a compaction of commits 0 to 7
    0000000000-0000000007-0.done
    0000000008-0000000008-0/      an append or an upsert as commit 8
    0000000008-0000000008-0.done
    0000000009-0000000009-0/      an in-progress or failed write; ignored by readers

In a partitioned table, each part has one subfolder per partition, such as `section=202506`. A
marker like `0000000008-0000000008-0.replaces.202506` invalidates that partition in earlier parts.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from freshjoin.sources.folder import Folder

DONE_SUFFIX = ".done"
SECTION_COLUMN = "section"
_REPLACES = ".replaces."


class Part(NamedTuple):
    """A subfolder covering commits `first` through `last`."""

    first: int
    last: int
    attempt: int = 0
    replaces: frozenset[str] = frozenset()
    """The partitions (`section` values) that this part fully overwrites."""

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.attempt}"


class PartFolder(Folder):
    """A table's root folder, containing its parts and commit markers."""

    def current(self) -> list[Part]:
        """Return the table's active parts, oldest first."""
        names = self.names()
        replaced = defaultdict(set)
        for part, _, section in (
            name.partition(_REPLACES) for name in names if _REPLACES in name
        ):
            replaced[part].add(section)
        return [
            part._replace(replaces=frozenset(replaced[part.name]))
            for part in _current(names)
        ]

    def sections(self, part: Part) -> list[str]:
        """Return the partitions (`section` values) present in `part`."""
        prefix = f"{SECTION_COLUMN}="
        return [
            name[len(prefix) :]
            for name in self.names(part.name)
            if name.startswith(prefix)
        ]

    def paths(
        self, parts: Sequence[Part], section: str | None = None
    ) -> dict[Part, str]:
        """Map `parts` to relative paths or globs of their live data, optionally for one `section`."""
        paths, overwritten = {}, set()
        for part in reversed(parts):
            if section is not None:
                if section not in overwritten and self.has(
                    path := f"{part.name}/{SECTION_COLUMN}={section}"
                ):
                    paths[part] = path
            elif not overwritten:
                paths[part] = part.name
            elif live_sections := [
                name for name in self.sections(part) if name not in overwritten
            ]:
                paths[part] = (
                    f"{part.name}/{SECTION_COLUMN}={{{','.join(live_sections)}}}"
                )
            overwritten |= part.replaces
        return paths

    def new_commit(self, replaces_all: bool = False) -> Part:
        """Return a part for the next commit. Numbers are not reused, even after a failed write."""
        commit = 1 + max(
            (part.last for part in _parse_part_names(self.names(), ".*")), default=0
        )
        return Part(0 if replaces_all else commit, commit)

    def stand_in_for(self, parts: Sequence[Part]) -> Part:
        """Return the target part for compacting consecutive `parts`. Commits made during the
        compaction are ordered after it, so they are not lost."""
        commit_range = (parts[0].first, parts[-1].last)
        attempts = [
            p.attempt
            for p in _parse_part_names(self.names(), ".*")
            if p[:2] == commit_range
        ]
        return Part(*commit_range, 1 + max(attempts, default=-1))

    def publish(self, part: Part) -> None:
        """Commit `part` by writing its markers. Call only after all its data files are written."""
        for section in part.replaces:
            self.create_text(part.name + _REPLACES + section)
        self.create_text(part.name + DONE_SUFFIX)

    def unused(self) -> list[str]:
        """Return the paths of superseded parts, whether or not they were committed."""
        names = self.names()
        active_parts = _current(names)
        return [
            self.child(part.name)
            for part in _parse_part_names(names, "")
            if any(
                active.first <= part.first
                and _part_sort_key(active) > _part_sort_key(part)
                for active in active_parts
            )
        ]


def _current(names: Sequence[str]) -> list[Part]:
    parts: list[Part] = []
    for part in sorted(
        _parse_part_names(names, re.escape(DONE_SUFFIX)),
        key=_part_sort_key,
        reverse=True,
    ):
        if not parts or part.last < parts[-1].first:
            parts.append(part)
    return parts[::-1]


def _part_sort_key(part: Part) -> tuple[int, int, int]:
    return part.last, -part.first, part.attempt


def _parse_part_names(names: Sequence[str], suffix_regex: str) -> list[Part]:
    matches = (
        re.fullmatch(r"(\d{10})-(\d{10})-(\d+)" + suffix_regex, name) for name in names
    )
    return [Part(*map(int, match.groups())) for match in matches if match]
