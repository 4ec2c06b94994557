"""Word statistics over full review texts.

Counts are partially aggregated before the shuffle, so even the most frequent word shuffles only one
row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.stars import HIGH_STARS, LOW_STARS, star_band
from starsift.functions.text import split_on_spaces, words
from starsift.operators import skew
from starsift.operators.categories import category_sets
from starsift.operators.ranking import top_k, top_k_per_group
from starsift.operators.reviews import filter_dated, filter_rated, filter_not_null
from starsift.operators.skew import join_skewed
from starsift.operators.stopwords import remove_stopwords, remove_stopwords_from_lists
from starsift.workspace import checkpoint, stage_table, tasks_sized_by_text


def explode_tokens(reviews: DataFrame, *keys: str) -> DataFrame:
    """Return one row per token with ``keys`` and the lowercased ``word``, including stopwords."""
    return reviews.select(*keys, F.explode(words("text")).alias("word"))


def explode_words(reviews: DataFrame, stopwords: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`explode_tokens`, but with stopwords removed."""
    return remove_stopwords(explode_tokens(reviews, *keys), stopwords)


def count_tokens(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_occurrences`` per ``word`` and low-cardinality ``keys``, including stopwords.

    Space-delimited chunks repeat often, so they are counted first and the expensive tokenization
    and lowercasing run only on distinct chunks.
    """
    return (
        reviews.select(*keys, F.explode(split_on_spaces("text")).alias("chunk"))
        .groupBy(*keys, "chunk")
        .count()
        .withColumn("word", F.explode(words("chunk")))
        .groupBy(*keys, "word")
        .agg(F.sum("count").alias("n_occurrences"))
    )


def count_words(reviews: DataFrame, stopwords: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`count_tokens`, but with stopwords removed."""
    return remove_stopwords(count_tokens(reviews, *keys), stopwords)


def count_words_per_business(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Compute ``n_occurrences`` per non-null ``business_id`` and ``word``.

    A task rarely reads two reviews of the same business, so partial aggregation saves little, and
    exploded words are several times larger than the text. Texts are therefore repartitioned by
    business and then counted locally. Hot businesses do benefit from partial aggregation and skip
    the repartition. Run within :func:`tasks_sized_by_text` to bound the aggregation state per task.
    """
    texts = filter_not_null(reviews, "business_id").select("business_id", "text")
    hot = skew.hot_keys(
        texts, "business_id", F.sum(F.octet_length("text")), skew.HOT_BYTES
    )

    def aggregate(df: DataFrame) -> DataFrame:
        by_word = explode_words(df, stopwords, "business_id").groupBy(
            "business_id", "word"
        )
        return by_word.agg(F.count("*").alias("n_occurrences"))

    if not hot.n_rows:
        return aggregate(texts.repartition("business_id"))
    skewed, unskewed = (
        texts.join(hot.lookup, "business_id", how) for how in ("semi", "anti")
    )
    return aggregate(unskewed.repartition("business_id")).unionByName(aggregate(skewed))


def tokenize_reviews(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each review's token count, and its ``words`` in text order without stopwords."""
    tokenized = reviews.select("review_id", words("text").alias("words"))
    with_counts = tokenized.select(
        "review_id", F.size("words").alias("n_tokens"), "words"
    )
    return remove_stopwords_from_lists(with_counts, stopwords)


def word_counts(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count each word's occurrences and the reviews that contain it.

    Each review emits its distinct words followed by all of its words, so a single aggregation
    computes both counts without grouping by review.
    """
    exploded = (
        reviews.select(words("text").alias("every"))
        .select("every", F.array_distinct("every").alias("once"))
        .select(F.size("once").alias("n_once"), F.posexplode(F.concat("once", "every")))
        .select(
            F.col("col").alias("word"),
            (F.col("pos") < F.col("n_once")).alias("is_once"),
        )
    )
    return (
        remove_stopwords(exploded, stopwords)
        .groupBy("word")
        .agg(
            F.count_if(~F.col("is_once")).alias("n_occurrences"),
            F.count_if("is_once").alias("n_reviews"),
        )
    )


def top_words(reviews: DataFrame, stopwords: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent words, breaking ties lexicographically."""
    return top_k(count_words(reviews, stopwords), [F.desc("n_occurrences"), "word"], n)


def stopword_audit(reviews: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the tokens each stopword removes. ``entries`` has one ``word`` per line of the list."""
    line_counts = entries.groupBy("word").agg(F.count("*").alias("n_lines"))
    counts = checkpoint(
        count_tokens(reviews).withColumnRenamed("n_occurrences", "n_removed")
    )
    n_tokens = counts.agg(F.sum("n_removed")).scalar()
    return (
        line_counts.join(counts, "word", "left")
        .fillna(0, ["n_removed"])
        .withColumn("share", F.col("n_removed") / n_tokens)
        .withColumnRenamed("word", "stopword")
    )


def word_star_average(
    reviews: DataFrame, stopwords: DataFrame, count_threshold: int
) -> DataFrame:
    """Compute rating statistics for words that appear in more than ``count_threshold`` reviews."""
    stars = F.col("stars")
    exploded = filter_rated(reviews).select(
        stars, F.explode(F.array_distinct(words("text"))).alias("word")
    )
    return (
        remove_stopwords(exploded, stopwords)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg(stars).alias("avg_stars"),
            F.count_if(stars <= LOW_STARS).alias("n_low"),
            F.count_if(stars >= HIGH_STARS).alias("n_high"),
        )
        .filter(F.col("n_reviews") > count_threshold)
    )


def top_words_per_category(
    reviews: DataFrame, businesses: DataFrame, stopwords: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` most frequent words in each category's reviews."""
    by_business = count_words_per_business(reviews, stopwords)
    counts = (
        join_skewed(by_business, category_sets(businesses), "business_id")
        .select(
            F.explode_outer("category_set").alias("category"), "word", "n_occurrences"
        )
        .groupBy("category", "word")
        .agg(F.sum("n_occurrences").alias("n_occurrences"))
    )
    ranked = top_k_per_group(counts, ["category"], [F.desc("n_occurrences"), "word"], k)
    with tasks_sized_by_text(reviews):
        return stage_table(ranked.select("category", "rank", "word", "n_occurrences"))


def yearly_top_users_and_words(
    reviews: DataFrame, stopwords: DataFrame, k: int
) -> DataFrame:
    """Return each year's ``k`` most active users and ``k`` most frequent words as two sections."""
    with_year = filter_dated(reviews)
    sections = {
        "users": with_year.groupBy("review_year", "user_id").count(),
        "words": count_words(with_year, stopwords, "review_year"),
    }
    user_section, word_section = (
        counts.toDF("review_year", "item", "amount").withColumn(
            "section", F.lit(section)
        )
        for section, counts in sections.items()
    )
    group_cols = ["review_year", "section"]
    order_by = [F.desc("amount"), "item"]
    ranked = top_k_per_group(
        user_section.unionByName(word_section), group_cols, order_by, k
    )
    return ranked.select(*group_cols, "rank", "item", "amount")


def rising_words(reviews: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words by year-over-year growth, for each year with prior-year data.

    ``growth`` is the ratio of the two counts with add-one smoothing, normalized by each year's
    total word count.
    """
    counts = checkpoint(count_words(filter_dated(reviews), stopwords, "review_year"))
    totals = counts.groupBy("review_year").agg(F.sum("n_occurrences").alias("size"))
    prev_totals = totals.select(
        (F.col("review_year") + 1).alias("review_year"),
        F.col("size").alias("size_before"),
    )
    prev_year_window = (
        Window.partitionBy("word").orderBy("review_year").rangeBetween(-1, -1)
    )
    ratios = counts.withColumn(
        "n_before", F.coalesce(F.sum("n_occurrences").over(prev_year_window), F.lit(0))
    ).withColumn("ratio", (F.col("n_occurrences") + 1) / (F.col("n_before") + 1))
    growth = F.col("ratio") * F.col("size_before") / F.col("size")
    return (
        top_k_per_group(ratios, ["review_year"], [F.desc("ratio"), "word"], k)
        .join(totals.join(prev_totals, "review_year"), "review_year")
        .select(
            "review_year",
            "rank",
            "word",
            "n_occurrences",
            "n_before",
            growth.alias("growth"),
        )
    )


def top_phrases_by_stars(reviews: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent bigrams in each rating band (low, middle and high).

    A bigram is two adjacent tokens, neither of which is a stopword.
    """
    bigrams = (
        filter_rated(reviews)
        .select(star_band(F.col("stars")).alias("band"), words("text").alias("words"))
        .select("band", "words", F.posexplode_outer("words").alias("place", "first"))
        .select("band", "first", F.get("words", F.col("place") + 1).alias("second"))
    )
    counts = (
        remove_stopwords(bigrams, stopwords, "first", "second")
        .groupBy("band", F.concat_ws(" ", "first", "second").alias("phrase"))
        .agg(F.count("*").alias("n_occurrences"))
    )
    ranked = top_k_per_group(counts, ["band"], [F.desc("n_occurrences"), "phrase"], k)
    return ranked.select("band", "rank", "phrase", "n_occurrences")


def business_keywords(reviews: DataFrame, stopwords: DataFrame, k: int) -> DataFrame:
    """Return each business's top ``k`` words by TF-IDF, treating its reviews as one document."""
    with tasks_sized_by_text(reviews):
        counts = stage_table(count_words_per_business(reviews, stopwords))
        n_documents = counts.agg(F.count_distinct("business_id")).scalar()
        # Stage the vocabulary so Spark knows its actual size when choosing a join strategy.
        vocabulary = stage_table(
            counts.groupBy("word").agg(F.count("*").alias("n_businesses"))
        )
        scored = counts.join(vocabulary, "word").withColumn(
            "score", F.col("n_occurrences") * F.log(n_documents / F.col("n_businesses"))
        )
        # Round so scores differing only by floating-point error tie, then break ties by word.
        order_by = [F.round("score", 6).desc(), "word"]
        ranked = stage_table(top_k_per_group(scored, ["business_id"], order_by, k))
    return ranked.select(
        "business_id", "rank", "word", "n_occurrences", "n_businesses", "score"
    )
