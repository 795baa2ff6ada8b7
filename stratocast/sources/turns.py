"""Turns at what only one job may rewrite at a time.

Jobs that share a warehouse can run at once, also from several Spark
applications.  Where two of them would read a table and write it back, each
waits for its turn.  A turn is a numbered file: whoever creates the next number
has it, and a second file says when it is over.  During the turn the first file
is written again and again, so a job that died doesn't block the others: they
go on once that file has stayed as it is for the whole of ``patience``, by their
own clock.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from .journal import Files, Journal


class TurnLost(RuntimeError):
    """Another job took this one for dead and began its own turn; what both wrote has to be loaded again."""


class Turns:
    """The turns of one warehouse, by name."""

    def __init__(self, files: Files, patience: float = 300.0):
        self.files = files
        self.patience = patience
        self._thread = threading.local()

    @contextmanager
    def at(self, name: str) -> Iterator[None]:
        """Wait for a turn and keep it; a thread that has it already goes on at once."""
        held = self._thread.__dict__.setdefault("held", set())
        if name in held:
            yield
            return
        journal = Journal(self.files, f"turns/{name}")
        number = self._wait(journal)
        over = threading.Event()
        threading.Thread(target=self._show_life, args=(f"{journal.name}/{number}", over), daemon=True).start()
        held.add(name)
        try:
            yield
            if journal.last() != number:
                raise TurnLost(f"turn {number} at {name} took longer than it showed life")
        finally:
            held.discard(name)
            over.set()
            self.files.create(f"{journal.name}/{number}-over", {})

    def _wait(self, journal: Journal) -> int:
        seen, since, pause = None, time.monotonic(), 0.05
        while True:
            last = journal.last()
            if last and not self.files.exists(f"{journal.name}/{last}-over"):
                sign = last, self.files.changed(f"{journal.name}/{last}")
                if sign != seen:
                    seen, since = sign, time.monotonic()
                if time.monotonic() - since < self.patience:
                    time.sleep(pause)
                    pause = min(2 * pause, 2.0)
                    continue
            if self.files.create(f"{journal.name}/{last + 1}", {}):
                return last + 1

    def _show_life(self, name: str, over: threading.Event) -> None:
        while not over.wait(self.patience / 10):
            self.files.replace(name, {})
