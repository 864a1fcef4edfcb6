"""Cutting UTF-8 text into words inside Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Digits, a-z and every byte of a non-ASCII character stay, A-Z become a-z and
# all other bytes a space.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) runs of letters, digits and non-ASCII characters."""
    return text.translate(_PLAIN).split()


def values(column: pa.Array) -> Iterator[bytes]:
    """The values one at a time, null as empty, so that only one text is a
    Python object at any time."""
    return (value.as_py() or b"" for value in column)
