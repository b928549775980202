"""Terms of texts: maximal runs of letters, and digits if wanted, with A-Z in lower case.

Every character outside ASCII counts as a letter. In UTF-8 such characters
consist of bytes from 0x80, so a byte table splits texts exactly.
"""

from __future__ import annotations


def _table(signs: bytes) -> bytes:
    return bytes(c if c >= 0x80 or c in signs else 0x20 for c in range(256))


_LETTERS = bytes(range(ord("a"), ord("z") + 1))
_LOWER = bytes.maketrans(_LETTERS.upper(), _LETTERS)
LETTERS = _LOWER.translate(_table(_LETTERS))
LETTERS_AND_DIGITS = _LOWER.translate(_table(_LETTERS + b"0123456789"))


def terms_of(text: str | None, table: bytes) -> list[bytes]:
    """All terms of a text in order, in UTF-8. NULL and empty texts have none."""
    return text.encode().translate(table).split() if text else []
