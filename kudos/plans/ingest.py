"""Ingest jobs: landed lines -> typed tables plus a quarantine of bad lines.

``(spark, folder)`` functions read the lines tables ``post_lines`` and
``rating_lines`` from a folder.  ``run_ingest_*`` write the typed table and
the quarantine table to given paths; with ``strict`` nothing is written if
any line is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kudos.sources import ingest as ing
from kudos.sources.lines import read_lines_table


def ingest_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed post row per well-formed post line."""
    return ing.ingest_post_lines(read_lines_table(spark, folder, "post_lines"))


def quarantine_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines that cannot be parsed, with the first failing reason."""
    return ing.quarantine_post_lines(read_lines_table(spark, folder, "post_lines"))


def ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed rating row per well-formed rating line (bad dates become null)."""
    return ing.ingest_rating_lines(read_lines_table(spark, folder, "rating_lines"))


def quarantine_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rating lines that cannot be parsed, with the first failing reason."""
    return ing.quarantine_rating_lines(read_lines_table(spark, folder, "rating_lines"))


def _run(classified: DataFrame, typed_of, table_path: str, quarantine_path: str, strict: bool):
    if strict:
        bad = ing.quarantine(classified).limit(1).collect()
        if bad:
            row = bad[0]
            raise ValueError(
                f"malformed line {row['file_name']}:{row['line_no']} ({row['reason']})"
            )
    typed_of(ing.well_formed(classified)).write.mode("overwrite").parquet(table_path)
    ing.quarantine(classified).write.mode("overwrite").parquet(quarantine_path)


def run_ingest_posts(
    lines: DataFrame, table_path: str, quarantine_path: str, strict: bool = False
) -> None:
    """Write typed posts and the post-line quarantine as Parquet tables."""
    _run(ing.classify_post_lines(lines), ing.typed_posts, table_path, quarantine_path, strict)


def run_ingest_ratings(
    lines: DataFrame, table_path: str, quarantine_path: str, strict: bool = False
) -> None:
    """Write typed ratings and the rating-line quarantine as Parquet tables."""
    _run(ing.classify_rating_lines(lines), ing.typed_ratings, table_path, quarantine_path, strict)


# --- SQL statements of the exact results -------------------------------------


def _int_ok(f: str) -> str:
    return (
        f"coalesce(regexp_full_match(trim({f}, ' '), '[+-]?[0-9]+') "
        f"AND TRY_CAST(trim({f}, ' ') AS BIGINT) IS NOT NULL, false)"
    )


def _dec_ok(f: str) -> str:
    return f"coalesce(regexp_full_match(trim({f}, ' '), '[+-]?[0-9]+([.][0-9]+)?'), false)"


def _unquote(f: str) -> str:
    return (
        f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
        f"THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END"
    )


def _classified(table: str, min_fields: int, checks: str) -> str:
    return f"""
(SELECT *, CASE WHEN quotes % 2 = 1 THEN 'odd_quotes'
                WHEN len(f) < {min_fields} THEN 'too_few_fields'
                WHEN NOT ({checks}) THEN 'bad_number' END AS reason
 FROM (SELECT file_name, line_no, value,
              regexp_extract_all(value || ',', '((?:[^,"]|"[^"]*")*),', 1) AS f,
              length(value) - length(replace(value, '"', '')) AS quotes
       FROM {table}))
"""


_POSTS = _classified(
    "post_lines", 7, " AND ".join(_int_ok(f"f[{i + 1}]") for i in (0, 1, 4, 5, 6))
)
_RATINGS = _classified(
    "rating_lines", 3, f"{_int_ok('f[1]')} AND {_int_ok('f[2]')} AND {_dec_ok('f[3]')}"
)

QUARANTINE_POST_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM {_POSTS} WHERE reason IS NOT NULL
"""

QUARANTINE_RATING_LINES_SQL = f"""
SELECT file_name, line_no, value, reason FROM {_RATINGS} WHERE reason IS NOT NULL
"""

INGEST_POST_LINES_SQL = f"""
SELECT file_name, line_no,
       CAST(trim(f[1], ' ') AS BIGINT) AS photo_id,
       CAST(trim(f[2], ' ') AS BIGINT) AS unix_time,
       {_unquote('f[3]')} AS title,
       {_unquote('f[4]')} AS board,
       CAST(trim(f[5], ' ') AS BIGINT) AS upvotes,
       CAST(trim(f[6], ' ') AS BIGINT) AS downvotes,
       CAST(trim(f[7], ' ') AS BIGINT) AS comments
FROM {_POSTS} WHERE reason IS NULL
"""

INGEST_RATING_LINES_SQL = f"""
SELECT file_name, line_no,
       CAST(trim(f[1], ' ') AS BIGINT) AS movie_id,
       CAST(trim(f[2], ' ') AS BIGINT) AS customer_id,
       CAST(trim(f[3], ' ') AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(f[4], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(f[4] AS DATE) END AS rated_on
FROM {_RATINGS} WHERE reason IS NULL
"""
