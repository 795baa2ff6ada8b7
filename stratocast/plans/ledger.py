"""The ledger of a raw log: one entry for each load that wrote to it.

An entry names the load and says what it delivered (a digest of its
documents), which raw ids its rows got, and how many rows the log has with it.
So a load finds free ids without reading the log, and a load that is repeated
finds its own ids again: the same documents can't win a tie that they lost
before.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ..sources.journal import Journal
from ..sources.warehouse import Warehouse


class LoadLedger:
    """Loads of one raw log, by number and by name."""

    def __init__(self, wh: Warehouse, raw_table: str, raw_id: str):
        self.wh, self.raw_table, self.raw_id = wh, raw_table, raw_id
        self.journal = Journal(wh.files, f"load_ledger/{raw_table}")

    def _name(self, load: str) -> str:
        if not re.fullmatch(r"[\w.-]+", load):
            raise ValueError(f"a load's name consists of letters, digits, '_', '.' and '-': {load!r}")
        return f"load_ledger/{self.raw_table}/by_name/{load}"

    def find(self, load: str) -> dict | None:
        """What is known of a load; ``stored`` says whether its rows were written to the end."""
        return self.wh.files.read(self._name(load))

    def _first(self, load: str = "") -> dict:
        """What a log that is older than its ledger holds besides ``load``: the only time that the log is read for it."""
        stored = self.wh.read(self.raw_table)
        if stored is None:
            return {"last_id": 0, "log_rows": 0}
        stored = stored.where(F.col("load_batch") != load)
        top, rows = stored.agg(F.max(self.raw_id), F.count(F.lit(1))).first()
        return {"last_id": top or 0, "log_rows": rows}

    def open(self, load: str, content: str, counts: dict[str, int], last_id: int | None = None) -> dict:
        """The entry for a load's documents: its own if it delivered the same before, else one with new ids.

        ``counts`` has the load's numbers of rows, ``accepted`` among them.  Rows
        that bring their ids along say which is the largest (``last_id``).
        """
        known = self.find(load)
        if known is not None and known["content"] == content:
            return known

        def following(before: dict | None) -> dict:
            before = before or self._first(load)
            rows = counts["accepted"]
            return {
                "load": load, "content": content, "counts": counts, "stored": False, "first_id": before["last_id"] + 1,
                "last_id": before["last_id"] + rows if last_id is None else max(before["last_id"], last_id),
                "log_rows": before["log_rows"] + rows - (known["counts"]["accepted"] if known else 0),
            }

        entry = self.journal.add(following)
        self.wh.files.replace(self._name(load), entry)
        return entry

    def close(self, entry: dict) -> None:
        """Record that a load's rows are stored."""
        self.wh.files.replace(self._name(entry["load"]), entry | {"stored": True})

    def rows(self) -> int:
        """The number of rows in the log."""
        last = self.journal.last()
        return (self.journal.entry(last) if last else self._first())["log_rows"]
