"""Delimited files as the bytes that were delivered, split into records.

Providers write in UTF-8 or Windows-1252, end lines with LF or CRLF and separate
fields by commas or semicolons. All of that is told from the file itself, with
native expressions: one regular expression finds the records, another one a
record's fields. Both are possessive, so they never backtrack and a field may be
of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTED = r'"[^"]*+(?:""[^"]*+)*+'  # up to the closing quote
# Windows-1252 is ISO-8859-1 but for these 32 places, five of which it leaves undefined.
CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
PRINTED = "".join(bytes([ord(c)]).decode("cp1252", "ignore") or c for c in CONTROLS)
#: The last bytes of a text, as hex digits, where its last UTF-8 character lacks a byte or more.
CUT_OFF = r"^(?:..)*?((?:C[2-9A-F]|D.|E.|F[0-4])|(?:E.|F[0-4])[89AB].|F[0-4][89AB].[89AB].)$"


def _field(separator: str) -> str:
    plain = rf"[^{separator}\r\n]*+(?:\r(?!\n)[^{separator}\r\n]*+)*+"
    return rf'(?:{QUOTED}(?:"|\z))?+{plain}'


def _record(separator: str) -> str:
    field = _field(separator)
    return rf"(?!\r?\n|\z){field}(?:{separator}{field})*+"


def decoded(content: Column) -> Column:
    """A file's text without its byte order mark: UTF-8 if it is valid but for a cut-off last character, else Windows-1252."""
    marked = F.hex(F.substring(content, 1, 3)) == "EFBBBF"
    body = F.when(marked, F.substring(content, F.lit(4), F.length(content))).otherwise(content)
    cut = F.length(F.regexp_extract(F.hex(F.substring(body, -3, 3)), CUT_OFF, 1)) / 2
    whole = F.substring(body, F.lit(1), (F.length(body) - cut).cast("int")).cast("string")
    return F.when(F.is_valid_utf8(whole), whole).otherwise(F.translate(F.decode(body, "ISO-8859-1"), CONTROLS, PRINTED))


def _split(record: Column, separator: Column) -> Column:
    """A record's fields as written, quotes included."""
    def by(mark: str) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(mark), record), F.lit(f"{mark}({_field(mark)})"), F.lit(1))

    return F.when(separator == ";", by(";")).otherwise(by(","))


def _value(field: Column) -> Column:
    """What a field says: without its quotes, doubled ones made single; NULL when empty."""
    inner = F.regexp_extract(field, rf'(?s)^({QUOTED})"(.*)$', 1)
    rest = F.regexp_extract(field, rf'(?s)^({QUOTED})"(.*)$', 2)
    value = F.when(field.startswith('"'), F.concat(F.replace(F.substr(inner, F.lit(2)), F.lit('""'), F.lit('"')), rest)).otherwise(field)
    return F.nullif(value, F.lit(""))


def records_of(files: DataFrame, keep: tuple[str, ...], content: str = "content") -> DataFrame:
    """(keep, record_number, fits, raw, header, fields): every record after the header of every file.

    A record fits when it has as many fields as the header and no quote that is
    never closed; such a quote takes in the rest of its file. Empty lines are no
    records. NULL and empty files, and those with a header only, have none.
    ``header`` holds the column names in lower case.
    """
    text = files.select(*keep, decoded(F.col(content)).alias("text"))
    first = F.regexp_extract("text", _record(","), 0)
    # A header split at commas holds a semicolon exactly when its first line does.
    text = text.withColumn("separator", F.when(first.contains(";"), ";").otherwise(","))
    found = F.when(F.col("separator") == ";", F.regexp_extract_all("text", F.lit(_record(";")), F.lit(0))).otherwise(
        F.regexp_extract_all("text", F.lit(_record(",")), F.lit(0))
    )
    split = text.select(*keep, "separator", found.alias("records"))
    names = F.transform(_split(F.get("records", F.lit(0)), F.col("separator")), lambda f: F.lower(F.trim(_value(f))))
    # Named before the records are taken apart; in one step with that, every record would carry all others along for its header.
    headed = split.select(*keep, "separator", names.alias("header"), "records")
    rows = headed.select(*keep, "separator", "header", F.posexplode("records").alias("record_number", "raw")).where("record_number > 0")
    rows = rows.withColumn("fields", _split(F.col("raw"), F.col("separator")))
    last = F.element_at("fields", -1)
    closed = ~last.startswith('"') | last.rlike(f'^{QUOTED}"')
    return rows.select(
        *keep, F.col("record_number").cast("long").alias("record_number"), ((F.size("fields") == F.size("header")) & closed).alias("fits"),
        "raw", "header", F.transform("fields", _value).alias("fields"),
    )


def bound(records: DataFrame, names: list[str], keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` and one for each of ``names``, taken by header name; NULL where the header lacks it."""
    def field(name: str) -> Column:
        return F.get("fields", (F.array_position("header", name.lower()) - 1).cast("int")).alias(name)

    return records.select(*keep, *map(field, names))
