"""Search terms of a text: runs of letters and digits."""

from __future__ import annotations

import re

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and characters beyond ASCII in a UTF-8 text, with
    A-Z in lower case (``bytes.lower`` leaves all other letters alone). None has none."""
    return _TERM.findall((text or b"").lower())
