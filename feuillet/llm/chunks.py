"""Texts cut at blanks into chunks that tokenizers treat alone, and what a worker remembers of them."""

from __future__ import annotations

import re
import sys

# A blank that neither starts nor ends its run of white space.
INNER_BLANK = re.compile(r"\s \s|\s \Z")
BEFORE_BLANK = re.compile(r"(?<=\S)(?= )")


def blank_chunks(text: str) -> list[str]:
    """The chunks of ``" " + text``, each without the blank that begins it.

    No token of a byte-level or a piece vocabulary spans the border between a
    visible character and a blank, so a chunk has the same tokens wherever it occurs.
    """
    if INNER_BLANK.search(text) or text.startswith(" ") or text == "":
        return [chunk[1:] for chunk in BEFORE_BLANK.split(" " + text)]
    return text.split(" ")


def run_chunks(text: str) -> list[str]:
    """The same chunks, but with runs of blanks left whole, as a piece vocabulary has pieces for such runs."""
    if "  " in text:
        return [chunk[1:] for chunk in BEFORE_BLANK.split(" " + text)]
    return blank_chunks(text)


class Remembered(dict):
    """A dictionary that takes no more entries once they fill ``room`` bytes.

    Frequent chunks come early, so those that are turned away are mostly rare.
    ``keep`` returns the value either way.
    """

    def __init__(self, room: int = 64 << 20):
        super().__init__()
        self.room = room

    def keep(self, key, value, size: int | None = None):
        size = 120 + sys.getsizeof(key) + (sys.getsizeof(value) if size is None else size)
        if size <= self.room:
            self.room -= size
            self[key] = value
        return value
