"""A cache for the token ids of words, bounded by bytes."""

from __future__ import annotations

from sys import getsizeof

# What an entry takes in the table, besides the word and its ids.
ENTRY_BYTES = 100
# Longer entries are rare to return and would fill the cache.
LONGEST_ENTRY = 1_000


class Remembered(dict):
    """Maps words to ids, in two generations that together stay below ``limit`` bytes.

    When the young generation is full it becomes the old one, and words still in
    use move over on their next visit.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.old: dict[str, bytes] = {}
        self.limit = limit // 2
        self.used = 0

    def remember(self, word: str, ids: bytes) -> None:
        size = ENTRY_BYTES + getsizeof(word) + getsizeof(ids)
        if size > LONGEST_ENTRY:
            return
        if self.used + size > self.limit:
            self.old = dict(self)
            self.clear()
            self.used = 0
        self[word] = ids
        self.used += size
