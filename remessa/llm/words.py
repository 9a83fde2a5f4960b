"""Words of a text: maximal runs without a space, tab, newline or other ASCII white space."""

from __future__ import annotations

# The same words for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def byte_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for a missing text.

    ``bytes.split`` cuts at exactly the ASCII white space that WORD_PATTERN excludes.
    """
    return text.split() if text else []


def words(text: bytes | None) -> list[str]:
    """The words of a UTF-8 text, decoded."""
    found = byte_words(text)
    return b" ".join(found).decode("utf-8", "replace").split(" ") if found else []
