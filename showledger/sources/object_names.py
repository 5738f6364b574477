"""Encode arbitrary object names as file paths.

Object stores allow names that file systems do not: ``archive/``, ``a:b``, ``../x``, or both ``x`` and ``x/y``. Unsafe
characters are escaped as ``%%`` plus their hex code, and long names are split across subfolders ending in ``%%``.
"""

import re
from collections.abc import Sequence
from itertools import batched

# Hadoop and Spark treat files with a leading dot or underscore as hidden.
_UNSAFE = re.compile(r"[/:\x00-\x1f]|^[._]|%(?=%|$)")
_ESCAPE = re.compile("%%([0-9A-F]{2})")
_MAX_SEGMENT_BYTES = 200
_CONTINUATION_MARKER = "%%/+"
_EMPTY_MARKER = "%%"


def encode_object_name(name: str, subfolders: Sequence[str]) -> str:
    """Encode an object name as a relative path. Slashes are escaped, except in a prefix listed in ``subfolders``."""
    prefix = next(
        (folder for folder in subfolders if name.startswith(folder) and name != folder),
        "",
    )
    encoded = _UNSAFE.sub(
        lambda match: _escape_character(match[0]), name.removeprefix(prefix)
    )
    if f"{encoded}/" in subfolders:
        encoded = _escape_character(encoded[0]) + encoded[1:]
    if len(encoded.encode()) > _MAX_SEGMENT_BYTES:
        # Split from the end to keep the file extension intact.
        segments = [
            "".join(chunk)[::-1]
            for chunk in batched(encoded[::-1], _MAX_SEGMENT_BYTES // 4)
        ]
        encoded = _CONTINUATION_MARKER.join(reversed(segments))
    return prefix + (encoded or _EMPTY_MARKER)


def decode_object_name(path: str) -> str:
    """Invert ``encode_object_name``. Unencoded paths, such as those written by other programs, are unchanged."""
    return (
        ""
        if path == _EMPTY_MARKER
        else _ESCAPE.sub(
            lambda match: chr(int(match[1], 16)), path.replace(_CONTINUATION_MARKER, "")
        )
    )


def _escape_character(character: str) -> str:
    return f"%%{ord(character):02X}"
