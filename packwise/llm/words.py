"""Encoding each distinct word of a worker's texts once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

# Words a worker remembers; with their ids they take some 60 MB, which an idle
# worker keeps.
LIMIT = 300_000


class WordMemory:
    """Encoded words, kept for as long as they fit.

    ``encode`` turns a list of distinct words into their encodings.  When the
    memory is full it keeps only words in use; results never depend on it.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[bytes]], limit: int = LIMIT):
        self._encode = encode
        self._limit = limit
        self._known: dict[str, bytes] = {}

    def encodings(self, words: list[str]) -> list[bytes]:
        """The encoding of each of these distinct words."""
        new = sorted(word for word in words if word not in self._known)
        if len(self._known) + len(new) > self._limit:
            self._known = {word: self._known[word] for word in words if word in self._known}
        self._known.update(zip(new, self._encode(new), strict=True))
        return [self._known[word] for word in words]


def in_portions(texts: list[str], chars: int = 4_000_000) -> list[tuple[int, int]]:
    """Ranges of texts of about ``chars`` characters, to bound memory."""
    ranges, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            ranges.append((start, i + 1))
            start, size = i + 1, 0
    return [*ranges, (start, len(texts))] if start < len(texts) else ranges
