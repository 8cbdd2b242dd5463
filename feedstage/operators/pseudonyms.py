"""Replace ids by stand-ins that still join but tell nothing without the key.

A stand-in is a keyed hash (HMAC-SHA-256) of the trimmed id, so equal ids have
equal stand-ins in every file and run with one key. Ids of different kinds never
share one, even where their text is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstage.functions.parse import blank_to_null

#: Ids to replace, by kind, and free text that can name people.
IDENTIFIERS = {"provideraccountid": "account", "consolidationid": "client", "proprietaryid": "record"}
FREE_TEXT = ("comment", "trandescription")
BLOCK = 64  # bytes that SHA-256 takes at once


def keyed_hash(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 of a text column as hex digits; keys are at most 64 bytes long."""
    if not 16 <= len(key) <= BLOCK:
        raise ValueError("a key has 16 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def pseudonymise(lines: DataFrame, key: bytes) -> DataFrame:
    """Cleaned lines with stand-ins for accounts, clients and records, and without free text; blank ids become NULL."""
    replaced = {c: keyed_hash(key, F.concat(F.lit(f"{kind}:"), blank_to_null(c))) for c, kind in IDENTIFIERS.items()}
    return lines.withColumns(replaced | {c: F.lit(None).cast("string") for c in FREE_TEXT if c in lines.columns})
