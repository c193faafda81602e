"""Exact duplicate documents by progressive refinement.

Texts can only be equal if their lengths are, then if the hashes of their first
characters are, and only then is the whole text hashed.  The first two levels
keep one bit of knowledge per bucket (does it hold two rows or more?) in tables
of a fixed largest size, which are broadcast; so texts are never shuffled, and
two texts sharing a bucket by chance cost one needless hash and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kudos.session import cut_lineage

LENGTH_BUCKETS = 1 << 16
PREFIX_BUCKETS = 1 << 20


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 128, hash_all: bool = False
) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_hash)`` per row of ``docs``.

    Rows with identical texts form a group; the one with the largest id is kept.
    ``text_hash`` is the SHA-256 of the text, or null where length or first
    characters already showed that no other text is equal; with ``hash_all`` it is
    never null, at the price of hashing every text.  A null text counts
    as empty.  Rows that repeat an id are judged one by one, and each row with
    the largest id is kept.  Other columns are neither read nor returned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    length = F.octet_length("text")
    length_bucket = F.pmod(length, LENGTH_BUCKETS)
    prefix_bucket = F.pmod(F.xxhash64(length, F.substring("text", 1, prefix_chars)), PREFIX_BUCKETS)

    def repeated(table: DataFrame, bucket: str) -> DataFrame:
        """The buckets with two rows or more, at most as many as there are buckets."""
        return table.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(bucket)

    by_length = rows.withColumn("length_bucket", length_bucket)
    lengths = cut_lineage(repeated(by_length, "length_bucket"))
    same_length = by_length.join(F.broadcast(lengths), "length_bucket", "left_semi")
    prefixes = cut_lineage(
        repeated(same_length.select(prefix_bucket.alias("prefix_bucket")), "prefix_bucket")
    ).withColumn("survives", F.lit(True))
    hashes = cut_lineage(
        rows.withColumn("prefix_bucket", prefix_bucket)
        .join(F.broadcast(prefixes), "prefix_bucket", "left")
        .select("id", "survives", F.when(F.lit(hash_all) | F.col("survives"), F.sha2("text", 256)).alias("text_hash"))
    )
    groups = cut_lineage(
        hashes.where("survives")
        .groupBy("text_hash")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    # Other rows have no partner; kept apart, they do not meet as one null key.
    alone = hashes.where("survives IS NULL").select(
        "id", "text_hash", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    judged = hashes.where("survives").join(groups, "text_hash", "left").select(
        "id",
        "text_hash",
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
    return judged.unionByName(alone).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_hash",
    )
