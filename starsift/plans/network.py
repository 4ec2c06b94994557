"""Queries on the bipartite graph of users and the businesses they reviewed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import graph, similarity
from starsift.plans import sql_terms as sql
from starsift.plans.defaults import CORE_MIN_DEGREE, TOP
from starsift.sources.tables import Tables

_OVERLAPS = f"""(
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM {sql.LINKS})
    SELECT a.business_id, b.business_id AS other_business_id, least(a.size, b.size) AS fewest,
           count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b USING (user_id) WHERE a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size)"""


def similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's nearest neighbors by Jaccard similarity of their user sets."""
    return similarity.similar_businesses(Tables(spark, folder).reviews, TOP)


SIMILAR_BUSINESSES_SQL = f"""
    SELECT business_id,
           row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_business_id)
               ::INTEGER AS rank,
           other_business_id, n_shared, similarity
    FROM {_OVERLAPS} WHERE n_shared >= 2 QUALIFY rank <= {TOP}"""


def approx_similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Find business pairs with user-set Jaccard similarity >= 0.5, with no false negatives."""
    return similarity.find_similar_business_pairs(Tables(spark, folder).reviews)


APPROX_SIMILAR_BUSINESSES_SQL = f"""
    SELECT business_id AS business_a, other_business_id AS business_b, n_shared, similarity
    FROM {_OVERLAPS} WHERE business_id < other_business_id AND fewest >= 3 AND similarity >= 0.5"""


def review_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the user-business graph."""
    return graph.connected_components(Tables(spark, folder).reviews)


def business_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each business's PageRank in the user-business graph."""
    return graph.business_pagerank(Tables(spark, folder).reviews)


def dense_review_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the k-core of the user-business graph, where k is ``CORE_MIN_DEGREE``."""
    return graph.k_core(Tables(spark, folder).reviews, CORE_MIN_DEGREE)
