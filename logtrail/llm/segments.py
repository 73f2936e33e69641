"""A bounded store of values worked out once per text segment.

Tokenizers never merge across certain boundaries (white space, for most), so the
tokens of a text are the tokens of its segments in order. Natural text repeats
its words, so looking a segment up is many times cheaper than encoding it again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class SegmentStore(dict):
    """segment -> ``encode(segment)``, worked out at the first look-up.

    Starts afresh once it holds ``limit`` segments, so a task's memory stays
    bounded however many different words its texts have. Segments longer than
    ``longest`` characters are encoded each time and not kept.
    """

    def __init__(self, encode: Callable[[str], Any], limit: int = 500_000, longest: int = 64):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def __missing__(self, segment: str) -> Any:
        value = self.encode(segment)
        if len(segment) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[segment] = value
        return value
