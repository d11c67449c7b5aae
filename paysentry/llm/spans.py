"""Spans of characters found in texts, and their digests.

A span is (start, kind, end): code points, end exclusive, with the kind as its
place in a list of names. Spans sort by start and then by kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

Span = tuple[int, int, int]


def joined(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """The spans in order, as ``kind:start:end`` with commas between."""
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def digest(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    return hashlib.sha256(joined(spans, kinds).encode()).hexdigest()
