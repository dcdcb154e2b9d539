"""Decode response bodies and file contents to text."""

from __future__ import annotations

import codecs
import re
import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHARSET_PARAMETER = re.compile(r""";\s*charset\s*=\s*["']?([\w.:-]*)""", re.IGNORECASE)
XML_ENCODING = re.compile(rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.:-]*)""")

# Common charset labels mapped to their Python codec names.
CHARSET_ALIASES = {"windows-874": "cp874", "x-windows-874": "cp874", "dos-874": "cp874"}


def decode_body(body: bytes, content_type: str | None = None) -> str | None:
    """Decode ``body`` using its declared charset, or return None if the bytes are invalid in that charset.

    The charset is taken from the content type, then from the XML declaration. Falls back to UTF-8 if
    neither declares one or the declared charset is unknown.
    """
    if match := CHARSET_PARAMETER.search(content_type or ""):
        charset = match[1].lower()
    else:
        charset = (
            match[1].decode().lower()
            if (match := XML_ENCODING.match(body))
            else "utf-8"
        )
    try:
        try:
            return body.decode(
                codecs.lookup(CHARSET_ALIASES.get(charset, charset)).name
            )
        except LookupError:
            return body.decode()
    except UnicodeError:
        return None
