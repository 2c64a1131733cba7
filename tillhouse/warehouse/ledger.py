"""Commit log of completed loads, which prevents a delivery from being loaded twice."""

from __future__ import annotations

import hashlib
import json

from tillhouse.sources.files import Location


class Ledger:
    """A directory with one small JSON file per committed load, numbered consecutively from 0.

    A hidden index maps delivery names to load numbers, so neither finding the next number nor
    looking up a delivery requires listing all loads. Concurrent writers are not supported.
    """

    def __init__(self, location: Location):
        self.location = location
        self._known = 0

    def next_number(self) -> int:
        """Return the next load number. An interrupted load does not consume its number."""
        load_number = self._known
        while self._entry(load_number).exists():
            step = 1
            while self._entry(load_number + 2 * step - 1).exists():
                step *= 2
            load_number += step
        self._known = load_number
        return load_number

    def record(self, load_number: int) -> dict | None:
        """Return the record of a load, or None if it has not been committed."""
        entry = self._entry(load_number)
        return json.loads(entry.read_text()) if entry.exists() else None

    def last(self) -> dict | None:
        """Return the record of the latest load, or None if the ledger is empty."""
        return self.record(self.next_number() - 1)

    def find(self, delivery: str) -> dict | None:
        """Return the load record for ``delivery``, or None if it has not been loaded."""
        candidates = (
            self.record(int(load_number))
            for load_number in self._index(delivery).names()
        )
        return next(
            (
                record
                for record in candidates
                if record and record["delivery"] == delivery
            ),
            None,
        )

    def commit(self, record: dict) -> None:
        """Commit a completed load. ``record`` must include its ``number`` and ``delivery``."""
        load_number = record["number"]
        index = self._index(record["delivery"])
        if load_number != self.next_number():
            raise RuntimeError(
                f"Another job finished load {load_number} in {self.location.path} first."
            )
        if not (index / str(load_number)).exists():
            index.add_file(str(load_number))
        self.location.add_file(_format_entry_filename(load_number), json.dumps(record))

    def copy_to(self, other: Ledger) -> None:
        """Copy missing load records to ``other``, which must not have diverged from this ledger."""
        for load_number in range(other.next_number(), self.next_number()):
            other.commit(self.record(load_number))

    def continues(self, other: Ledger) -> bool:
        """Return whether the load history of ``other`` is a prefix of this ledger's history."""
        other_latest = other.last()
        return other_latest is None or other_latest == self.record(
            other_latest["number"]
        )

    def _entry(self, load_number: int) -> Location:
        return self.location / _format_entry_filename(load_number)

    def _index(self, delivery: str) -> Location:
        return (
            self.location
            / "_deliveries"
            / hashlib.sha256(delivery.encode()).hexdigest()[:32]
        )


def _format_entry_filename(load_number: int) -> str:
    return f"{load_number:010d}.json"
