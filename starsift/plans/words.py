"""Query plans for review text analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.jobs.search import ReviewIndex
from starsift.operators import words as operators
from starsift.plans import sql_terms as sql
from starsift.plans.defaults import (
    BUSY_THRESHOLD,
    SEARCHES,
    TOP,
    TOP_KEYWORDS,
    TOP_PHRASES,
)
from starsift.sources.tables import Tables
from starsift.workspace import new_folder

_YEARLY_COUNTS = f"""(
    SELECT {sql.YEAR} AS review_year, word, count(*) AS n FROM {sql.occurrences()}
    WHERE review_year IS NOT NULL GROUP BY ALL)"""


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each non-letter character in the review text with a space."""
    cleaned = text.clean_text("text").alias("text")
    return Tables(spark, folder).review_texts.select("review_id", cleaned)


CLEAN_TEXT_SQL = (
    r"SELECT review_id, regexp_replace(text, '\PL', ' ', 'g') AS text FROM reviews"
)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize the review text and count occurrences of each case-sensitive token."""
    token = F.explode(text.tokenize("text")).alias("token")
    tokens = Tables(spark, folder).review_texts.select(token)
    return tokens.groupBy("token").agg(F.count("*").alias("n_occurrences"))


TOKENIZE_SQL = f"""
    SELECT token, count(*) AS n_occurrences
    FROM (SELECT unnest({sql.TOKENS}) AS token FROM reviews) GROUP BY token"""


def lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Return token counts with each token's lowercase form in the ``word`` column."""
    return tokenize(spark, folder).withColumn("word", text.lowercase("token"))


LOWERCASE_SQL = f"SELECT *, lower(token) AS word FROM ({TOKENIZE_SQL})"


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each review into one row per word occurrence, excluding stopwords."""
    tables = Tables(spark, folder)
    return operators.explode_words(tables.review_texts, tables.stopwords, "review_id")


REMOVE_STOPWORDS_SQL = f"SELECT review_id, word FROM {sql.occurrences()}"


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's token count and its lowercase words with stopwords removed."""
    tables = Tables(spark, folder)
    return operators.tokenize_reviews(tables.review_texts, tables.stopwords)


REVIEW_TOKENS_SQL = f"""
    SELECT review_id, len({sql.TOKENS})::INTEGER AS n_tokens,
           [word FOR word IN {sql.WORDS} IF NOT list_contains(ignored, word)] AS words
    FROM (
        SELECT *, (SELECT coalesce(list(word), []) FROM {sql.STOPWORDS}) AS ignored
        FROM reviews)"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each word's occurrences and the reviews that contain it."""
    tables = Tables(spark, folder)
    return operators.word_counts(tables.review_texts, tables.stopwords)


WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS n_occurrences, count(DISTINCT row_no) AS n_reviews
    FROM {sql.occurrences("(SELECT text, row_number() OVER () AS row_no FROM reviews)")}
    GROUP BY word"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent words."""
    tables = Tables(spark, folder)
    return operators.top_words(tables.review_texts, tables.stopwords, TOP)


TOP_WORDS_SQL = f"""
    SELECT word, count(*) AS n_occurrences,
           row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS rank
    FROM {sql.occurrences()} GROUP BY word QUALIFY rank <= {TOP}"""


def stopword_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of tokens removed by each stopword, including unused stopwords."""
    tables = Tables(spark, folder)
    return operators.stopword_audit(tables.review_texts, tables.stopword_entries)


STOPWORD_AUDIT_SQL = f"""
    WITH tokens AS (SELECT unnest({sql.WORDS}) AS token FROM reviews)
    SELECT word AS stopword, n_lines, count(token) AS n_removed,
           count(token) / (SELECT nullif(count(*), 0) FROM tokens) AS share
    FROM (SELECT word, count(*) AS n_lines FROM {sql.STOPWORDS} GROUP BY word)
    LEFT JOIN tokens ON token = word GROUP BY word, n_lines"""


def word_star_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average rating and the low and high rating counts for each frequent word."""
    tables = Tables(spark, folder)
    return operators.word_star_average(
        tables.review_texts, tables.stopwords, BUSY_THRESHOLD
    )


WORD_STAR_AVERAGE_SQL = f"""
    SELECT word, count(*) AS n_reviews, avg(stars) AS avg_stars,
           count(*) FILTER (stars <= 2) AS n_low, count(*) FILTER (stars >= 4) AS n_high
    FROM (SELECT stars, unnest(list_distinct({sql.WORDS})) AS word FROM {sql.RATED_REVIEWS})
    WHERE word NOT IN {sql.STOPWORDS} GROUP BY word HAVING count(*) > {BUSY_THRESHOLD}"""


def top_words_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent words in each category's reviews."""
    tables = Tables(spark, folder)
    inputs = tables.review_texts, tables.businesses, tables.stopwords
    return operators.top_words_per_category(*inputs, TOP)


TOP_WORDS_PER_CATEGORY_SQL = f"""
    SELECT category,
           row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word)::INTEGER AS rank,
           word, count(*) AS n_occurrences
    FROM {sql.occurrences()} JOIN {sql.MEMBERSHIPS} USING (business_id)
    GROUP BY category, word QUALIFY rank <= {TOP}"""


def yearly_top_users_and_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most active users and most frequent words for each year."""
    tables = Tables(spark, folder)
    return operators.yearly_top_users_and_words(
        tables.review_texts, tables.stopwords, TOP
    )


YEARLY_TOP_USERS_AND_WORDS_SQL = f"""
    SELECT review_year, section,
           row_number() OVER (
               PARTITION BY review_year, section ORDER BY amount DESC, item NULLS FIRST
           )::INTEGER AS rank,
           item, amount
    FROM (
        SELECT {sql.YEAR} AS review_year, user_id AS item, count(*) AS amount, 'users' AS section
        FROM reviews WHERE review_year IS NOT NULL GROUP BY review_year, user_id
        UNION ALL SELECT *, 'words' FROM {_YEARLY_COUNTS})
    QUALIFY rank <= {TOP}"""


def rising_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words with the highest year-over-year frequency growth for each year."""
    tables = Tables(spark, folder)
    return operators.rising_words(tables.review_texts, tables.stopwords, TOP)


RISING_WORDS_SQL = f"""
    WITH counts AS (FROM {_YEARLY_COUNTS}), compared AS (
        SELECT now.review_year, now.word, now.n AS n_occurrences, coalesce(past.n, 0) AS n_before,
               (n_occurrences + 1) / (n_before + 1) AS ratio,
               (SELECT sum(n) FROM counts WHERE review_year = now.review_year) AS size,
               (SELECT sum(n) FROM counts WHERE review_year = now.review_year - 1) AS size_before
        FROM counts now LEFT JOIN counts past
          ON past.word = now.word AND past.review_year = now.review_year - 1)
    SELECT review_year,
           row_number() OVER (PARTITION BY review_year ORDER BY ratio DESC, word)::INTEGER AS rank,
           word, n_occurrences, n_before, ratio * size_before / size AS growth
    FROM compared WHERE size_before IS NOT NULL QUALIFY rank <= {TOP}"""


def top_phrases_by_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent bigrams in each rating band (low, middle and high)."""
    tables = Tables(spark, folder)
    return operators.top_phrases_by_stars(
        tables.review_texts, tables.stopwords, TOP_PHRASES
    )


TOP_PHRASES_BY_STARS_SQL = f"""
    SELECT band,
           row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, one || ' ' || two)
               ::INTEGER AS rank,
           one || ' ' || two AS phrase, count(*) AS n_occurrences
    FROM (
        SELECT CASE WHEN stars <= 2 THEN 'low' WHEN stars >= 4 THEN 'high' ELSE 'middle' END
                   AS band,
               unnest({sql.WORDS}) AS one, unnest({sql.WORDS}[2:]) AS two
        FROM {sql.RATED_REVIEWS})
    WHERE two IS NOT NULL AND one NOT IN {sql.STOPWORDS} AND two NOT IN {sql.STOPWORDS}
    GROUP BY band, one, two QUALIFY rank <= {TOP_PHRASES}"""


def business_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top keywords in each business's reviews, ranked by TF-IDF."""
    tables = Tables(spark, folder)
    return operators.business_keywords(
        tables.review_texts, tables.stopwords, TOP_KEYWORDS
    )


BUSINESS_KEYWORDS_SQL = f"""
    SELECT business_id,
           row_number() OVER (PARTITION BY business_id ORDER BY round(score, 6) DESC, word)
               ::INTEGER AS rank,
           word, n_occurrences, n_businesses, score
    FROM (
        SELECT business_id, word, count(*) AS n_occurrences,
               count(*) OVER (PARTITION BY word) AS n_businesses,
               n_occurrences * ln(count(DISTINCT business_id) OVER () / n_businesses) AS score
        FROM {sql.occurrences()} WHERE business_id IS NOT NULL GROUP BY business_id, word)
    QUALIFY rank <= {TOP_KEYWORDS}"""


def review_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index the latest version of each review and return the top BM25 matches for ``SEARCHES``."""
    tables = Tables(spark, folder)
    index = ReviewIndex(spark, new_folder(spark, "word-index"))
    index.build(tables.reviews, tables.stopwords)
    return index.search(SEARCHES, TOP)


REVIEW_SEARCH_SQL = f"""
    WITH latest AS (
        SELECT review_id, text FROM reviews QUALIFY 1 = row_number() OVER (
            PARTITION BY review_id ORDER BY received_at DESC, text DESC NULLS LAST)),
    searches AS (SELECT unnest({list(SEARCHES)}) AS search, search AS text),
    postings AS (
        SELECT review_id, word, count(*) AS f, sum(f) OVER (PARTITION BY review_id) AS length,
               count(*) OVER (PARTITION BY word) AS d, sum(f) OVER () AS total,
               (SELECT count(*) FROM latest) AS n
        FROM {sql.occurrences("latest")} GROUP BY review_id, word),
    scored AS (
        SELECT search, review_id,
               sum(ln(1 + (n - d + 0.5) / (d + 0.5))
                   * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * (length / total * n)))) AS score
        FROM postings JOIN (SELECT DISTINCT * FROM {sql.occurrences("searches")}) USING (word)
        GROUP BY search, review_id)
    SELECT search, row_number() OVER (
               PARTITION BY search ORDER BY round(score, 6) DESC, review_id)::INTEGER AS rank,
           review_id, score, count(*) OVER (PARTITION BY search) AS n_matches
    FROM scored QUALIFY rank <= {TOP}"""
