"""Words of a text as bytes: ASCII letters in lower case, every other ASCII character but digits a separator."""

from __future__ import annotations

SPACE = ord(" ")
# For each byte what it becomes: itself in lower case, or a space. Bytes from 128 up belong to longer characters and stay.
PLAIN = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else SPACE for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text`` in order; null has none."""
    return text.translate(PLAIN).split() if text else []
