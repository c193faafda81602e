"""Customer-graph jobs over a folder of tables.

Co-rating jobs read ``movie_ratings``; predecessor-graph jobs read the landed
``rating_lines`` (their result depends on line order).  ``*_SQL``
constants state exact results in plain SQL (DuckDB dialect) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kudos.operators import graph, graph_algos
from kudos.plans.jobs import graph_lines
from kudos.sources.lines import read_lines_table
from kudos.sources.tables import read_table


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.co_rating_graph(_ratings(spark, folder), min_weight=2)


def co_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Customer pairs per shared (movie, rating)."""
    return graph.co_rating_pairs(_ratings(spark, folder))


def co_rating_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Unfiltered co-rating weights."""
    return graph.co_rating_weights(_ratings(spark, folder))


def co_rating_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Co-rating edges of weight >= 2."""
    return _edges(spark, folder)


def co_rating_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Degree and strength per customer."""
    return graph_algos.degree(_edges(spark, folder))


def co_rating_top_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Five heaviest neighbours per customer."""
    return graph_algos.top_neighbors(_edges(spark, folder), k=5)


def co_rating_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each customer."""
    return graph_algos.triangles(_edges(spark, folder))


def customer_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of linked customers."""
    ratings = _ratings(spark, folder)
    sizes = (
        graph.rating_triples(ratings)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    return graph_algos.jaccard(graph.co_rating_graph(ratings, 2), sizes)


def co_rating_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the co-rating graph."""
    return graph_algos.connected_components(_edges(spark, folder))


def co_rating_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Steps from the customer with the most links to every customer that can be reached."""
    return graph_algos.distances(_edges(spark, folder))


def co_rating_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of customers."""
    return graph_algos.pagerank(_edges(spark, folder))


def co_rating_kcore(spark: SparkSession, folder: str) -> DataFrame:
    """Core number of each customer."""
    return graph_algos.core_numbers(_edges(spark, folder))


def co_rating_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities by weighted label propagation."""
    return graph_algos.label_propagation(_edges(spark, folder))


def _rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return graph_lines(read_lines_table(spark, folder, "rating_lines"))


def predecessor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating line's predecessor pair."""
    return graph.predecessor_pairs(_rating_lines(spark, folder))


def predecessor_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Unfiltered predecessor-graph weights."""
    return graph.predecessor_weights(_rating_lines(spark, folder))


def predecessor_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Predecessor pairs yielded by at least two lines, sentinel included."""
    return graph.predecessor_graph(_rating_lines(spark, folder), min_weight=2)


def customer_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the predecessor graph."""
    edges = graph.predecessor_graph(_rating_lines(spark, folder), min_weight=2).where(
        ~((F.col("src") == 0) & (F.col("dst") == 0))
    )
    return graph_algos.connected_components(edges)


# --- SQL statements of the exact results -------------------------------------

_TRIPLES = """
(SELECT DISTINCT movie_id, rating, customer_id FROM movie_ratings WHERE rating IS NOT NULL)
"""

CO_RATING_PAIRS_SQL = f"""
SELECT a.movie_id, a.rating, a.customer_id AS src, b.customer_id AS dst
FROM {_TRIPLES} a JOIN {_TRIPLES} b
  ON a.movie_id = b.movie_id AND a.rating = b.rating AND a.customer_id < b.customer_id
"""

CO_RATING_WEIGHTS_SQL = f"""
SELECT src, dst, count(*) AS weight FROM ({CO_RATING_PAIRS_SQL}) GROUP BY src, dst
"""

CO_RATING_GRAPH_SQL = f"""
SELECT src, dst, weight FROM ({CO_RATING_WEIGHTS_SQL}) WHERE weight >= 2
"""

_ADJ = f"""
(SELECT src AS node, dst AS neighbor, weight FROM ({CO_RATING_GRAPH_SQL})
 UNION ALL
 SELECT dst AS node, src AS neighbor, weight FROM ({CO_RATING_GRAPH_SQL}))
"""

CO_RATING_DEGREE_SQL = f"""
SELECT node AS customer_id, count(*) AS degree, CAST(sum(weight) AS BIGINT) AS strength
FROM {_ADJ} GROUP BY node
"""

CO_RATING_TOP_NEIGHBORS_SQL = f"""
SELECT node AS customer_id,
       CAST(row_number() OVER (PARTITION BY node ORDER BY weight DESC, neighbor) AS INTEGER)
         AS rank,
       neighbor AS neighbor_id, weight
FROM {_ADJ} QUALIFY rank <= 5
"""

CO_RATING_TRIANGLES_SQL = f"""
WITH e AS ({CO_RATING_GRAPH_SQL}),
     t AS (SELECT e1.src AS a, e1.dst AS b, e2.dst AS c
           FROM e e1 JOIN e e2 ON e1.dst = e2.src
           JOIN e e3 ON e3.src = e1.src AND e3.dst = e2.dst),
     corners AS (SELECT a AS n FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t),
     nodes AS (SELECT DISTINCT node FROM {_ADJ})
SELECT nodes.node AS customer_id, count(corners.n) AS triangles
FROM nodes LEFT JOIN corners ON corners.n = nodes.node GROUP BY nodes.node
"""

CUSTOMER_JACCARD_SQL = f"""
WITH s AS (SELECT customer_id, count(*) AS size FROM {_TRIPLES} GROUP BY customer_id)
SELECT g.src, g.dst, g.weight,
       g.weight / CAST(a.size + b.size - g.weight AS DOUBLE) AS jaccard
FROM ({CO_RATING_GRAPH_SQL}) g JOIN s a ON a.customer_id = g.src JOIN s b ON b.customer_id = g.dst
"""

_LINE_FIELDS = """
(SELECT file_name, line_no, value,
        regexp_extract_all(value || ',', '((?:[^,"]|"[^"]*")*),', 1) AS f,
        length(value) - length(replace(value, '"', '')) AS quotes
 FROM rating_lines)
"""

_GOOD_LINES = f"""
(SELECT file_name, line_no, CAST(trim(f[2], ' ') AS BIGINT) AS customer_id
 FROM {_LINE_FIELDS}
 WHERE quotes % 2 = 0 AND len(f) >= 3
   AND regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
   AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL
   AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
   AND TRY_CAST(trim(f[2], ' ') AS BIGINT) IS NOT NULL
   AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+([.][0-9]+)?'))
"""

PREDECESSOR_PAIRS_SQL = f"""
WITH good AS {_GOOD_LINES},
     last AS (SELECT customer_id, max((file_name, line_no)) AS pos FROM good GROUP BY customer_id),
     pred AS (SELECT a.customer_id, arg_max(b.customer_id, b.pos) AS p
              FROM last a LEFT JOIN last b ON b.customer_id < a.customer_id
              GROUP BY a.customer_id)
SELECT g.file_name, g.line_no, g.customer_id,
       coalesce(p.p, 0) AS src, CASE WHEN p.p IS NULL THEN 0 ELSE g.customer_id END AS dst
FROM good g JOIN pred p ON p.customer_id = g.customer_id
"""

PREDECESSOR_WEIGHTS_SQL = f"""
SELECT src, dst, count(*) AS weight FROM ({PREDECESSOR_PAIRS_SQL}) GROUP BY src, dst
"""

PREDECESSOR_GRAPH_SQL = f"""
SELECT src, dst, weight FROM ({PREDECESSOR_WEIGHTS_SQL}) WHERE weight >= 2
"""
