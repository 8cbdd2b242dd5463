"""Find texts that are equal once white space is removed, hashing as little as possible.

Three passes, each over what the one before could not tell apart: texts are
grouped by length, those of a shared length by a hash of their first
characters, and only those that share both are hashed in full. Between passes
travels a bitmap of fixed size with a bit for every repeated group, which is
small enough to send to every task; two groups on one bit cost a needless hash
and never a wrong answer, since the last grouping is by SHA-256. Texts
themselves are not shuffled to find the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstage.session import run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 64
BITMAP_BITS = 1 << 25  # 4 MB, whatever the size of the table

#: What ``duplicate_groups`` returns with every hash, as DuckDB SQL over a table ``documents`` with distinct ids.
DUPLICATE_GROUPS_SQL = r"""
WITH plain AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), grouped AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM plain
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""


def _bit(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITMAP_BITS))


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """(bucket, bits): the bitmap of all keys that more than one row has."""
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_bit(*key).alias("bit"))
    return repeated.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )


def _marked(rows: DataFrame, bitmap: DataFrame, name: str, *key: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether the bitmap holds the row's key."""
    place = F.bitmap_bit_position(_bit(*key))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    held = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(_bit(*key)) == F.col("bucket"), "left")
    return found.select(*rows.columns, held.alias(name))


def _candidates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(row, id, points, plain, candidate): every document, and whether it shares its length and beginning with another."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), F.length(text).alias("points"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("plain"),
    ).withColumn("size", F.length("plain"))
    sized = _marked(rows, _repeated(rows, "size"), "shares_size", "size")
    start = F.when(F.col("shares_size"), F.xxhash64(F.left("plain", F.lit(PREFIX_CHARS))))
    begun = sized.withColumn("start", start)
    repeated = _repeated(begun.where("shares_size"), "size", "start")
    return _marked(begun, repeated, "held", "size", "start").select(
        "row", "id", "points", "plain", (F.col("shares_size") & F.col("held")).alias("candidate")
    )


def _first_choice() -> Column:
    """Orders the rows of a group: most code points first, then the smallest id, rows without an id last."""
    return F.struct((-F.col("points")).alias("a"), F.col("id").isNull().alias("b"), F.col("id").alias("c"))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", hash_all: bool = False) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): the group of equal texts each document belongs to.

    Texts are equal when identical without their spaces, tabs and line breaks;
    null counts as empty. Of each group the row with the most code points
    stays, ties to the smallest id. ``text_sha256`` is the hash of the text
    without white space; it is null for texts that nothing can equal, unless
    ``hash_all`` asks for every hash. Repeated rows count in ``group_size`` and
    carry the same ``kept``; rows without an id stay only where no row with an
    id and as many code points does.
    """
    hashed = F.when(F.col("candidate") | F.lit(hash_all), F.sha2("plain", 256))
    folder = run_folder(docs.sparkSession, "text-hashes")
    _candidates(docs, id_column, text_column).select("id", "points", "candidate", hashed.alias("text_sha256")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = rows.where("candidate").groupBy(F.col("text_sha256").alias("hash")).agg(
        F.count(F.lit(1)).alias("n"), F.min(_first_choice()).alias("keep")
    ).where("n > 1")
    alone = F.col("n").isNull()
    return rows.join(groups, F.col("text_sha256") == F.col("hash"), "left").select(
        F.col("id").alias(id_column),
        F.when(alone, F.col("id")).otherwise(F.col("keep.c")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | _first_choice().eqNullSafe(F.col("keep"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their duplicates: of equal texts exactly one row stays, chosen as in ``duplicate_groups``.

    Only texts that may have an equal are shuffled.
    """
    rows = _candidates(docs, id_column, text_column)
    chosen = rows.where("candidate").groupBy(F.sha2("plain", 256).alias("hash")).agg(F.min_by("row", _first_choice()).alias("row"))
    return rows.where("NOT candidate").select("row.*").unionByName(chosen.select("row.*"))
