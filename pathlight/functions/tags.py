"""Normalization of raw UTM tag values.

Decoding percent escapes while leaving invalid ones exactly as written has no
built-in Spark equivalent (``url_decode`` fails or substitutes U+FFFD), so it
is an Arrow-batched pandas UDF.  Callers apply it to distinct raw values
after aggregation, so it runs once per distinct tag, not once per view.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")


def _utf8_length(lead: int) -> int:
    if lead < 0x80:
        return 1
    if 0xC2 <= lead <= 0xDF:
        return 2
    if 0xE0 <= lead <= 0xEF:
        return 3
    if 0xF0 <= lead <= 0xF4:
        return 4
    return 0


def decode_escapes(text: str) -> str:
    """Percent-decode ``text`` as UTF-8; an escape that does not start a valid
    UTF-8 sequence of escapes is kept as written."""
    out = []
    i = 0
    n = len(text)
    while i < n:
        if text[i] == "%" and _ESCAPE.match(text, i):
            size = _utf8_length(int(text[i + 1:i + 3], 16))
            if size:
                raw = bytearray()
                j = i
                for _ in range(size):
                    if not _ESCAPE.match(text, j):
                        break
                    raw.append(int(text[j + 1:j + 3], 16))
                    j += 3
                if len(raw) == size:
                    try:
                        out.append(raw.decode("utf-8"))
                        i = j
                        continue
                    except UnicodeDecodeError:
                        pass
            out.append(text[i:i + 3])
            i += 3
            continue
        out.append(text[i])
        i += 1
    return "".join(out)


def normalize_tag(text: str | None) -> str | None:
    """'+' read as space, percent escapes decoded, outer white space trimmed, lower-cased."""
    if text is None:
        return None
    return decode_escapes(text.replace("+", " ")).strip().lower()


@F.pandas_udf(StringType())
def _normalize_batch(values: pd.Series) -> pd.Series:
    return values.map(normalize_tag, na_action="ignore")


def normalized_tag(col: Column | str) -> Column:
    """Column form of :func:`normalize_tag`."""
    return _normalize_batch(F.col(col) if isinstance(col, str) else col)
