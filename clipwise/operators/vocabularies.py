"""Vocabularies learned from the data: interests, categories and TF-IDF weighted tag terms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc,
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnull,
    log,
    posexplode,
    when,
    zip_with,
)

from clipwise.functions.arrays import bind, array_literal, l2_normalize, zeros
from clipwise.functions.encoding import tokenize_tags
from clipwise.operators.ranking import with_global_row_number, top_k
from clipwise.operators.statistics import row_count_column
from clipwise.settings import TOP_INTERESTS, VOCABULARY_SIZE
from clipwise.sources.profiles import materialize_with_profile


def count_array_elements(df: DataFrame, array_column: Column) -> DataFrame:
    """Count the occurrences of each non-null element of ``array_column``, and the rows that contain it.

    Concatenating each array with its deduplicated copy yields both counts without a distinct aggregation.
    """
    arrays = df.select(array_column.alias("values"))
    exploded = posexplode(concat("values", array_distinct("values"))).alias(
        "place", "element"
    )
    elements = arrays.select(F.size("values").alias("size"), exploded).filter(
        "element IS NOT NULL"
    )
    return elements.groupBy("element").agg(
        expr("count_if(place < size) AS n_occurrences"),
        expr("count_if(place >= size) AS n_rows"),
    )


def count_interests(users: DataFrame) -> DataFrame:
    return count_array_elements(users, col("interests")).toDF(
        "interest", "n_mentions", "n_users"
    )


def interest_frequency_order() -> list[Column]:
    return [desc("n_mentions"), asc("interest")]


def get_top_interests(users: DataFrame, count: int = TOP_INTERESTS) -> list[str]:
    """Return the ``count`` most frequent interests, most frequent first."""
    return [
        row.interest
        for row in count_interests(users)
        .orderBy(*interest_frequency_order())
        .limit(count)
        .collect()
    ]


def build_category_codes(videos: DataFrame) -> DataFrame:
    """Label-encode categories in code-point order. Categories are free text, so the mapping stays a DataFrame."""
    ranked = with_global_row_number(
        materialize_with_profile(videos.select("category").dropna().distinct()),
        ["category"],
    )
    return ranked.select("category", (col("rank_no") - 1.0).alias("category_encoded"))


def build_term_vocabulary(
    videos: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent tag terms with their counts, smoothed IDF and vector index."""
    counts = count_array_elements(videos, tokenize_tags()).toDF(
        "term", "term_count", "doc_count"
    )
    counts = counts.join(
        stop_words.select(col("word").alias("term")), "term", "left_anti"
    )
    top_terms = top_k(
        counts.orderBy(desc("term_count"), "term").limit(size), [], ["term"], size
    )
    idf = 1 + log((1 + row_count_column(videos)) / (1 + col("doc_count")))
    return top_terms.select(
        "term",
        (col("rank_no") - 1).alias("term_no"),
        "term_count",
        "doc_count",
        idf.alias("idf"),
    )


def vocabulary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two vocabularies, returning each term's latest count, its index in each, and the change type."""
    old = before.selectExpr(
        "term", "term_count AS count_before", "term_no AS term_no_before"
    )
    new = after.selectExpr("term", "term_count", "term_no AS term_no_after")
    change_kind = (
        when(isnull("term_no_after"), "removed")
        .when(isnull("term_no_before"), "added")
        .when(col("term_no_before") != col("term_no_after"), "moved")
        .otherwise("kept")
    )
    latest_count = coalesce("term_count", "count_before").alias("term_count")
    joined = old.join(new, "term", "full")
    return joined.select(
        "term",
        latest_count,
        "term_no_before",
        "term_no_after",
        change_kind.alias("change_kind"),
    )


def fit_idf(
    videos: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
) -> dict[str, float]:
    """Fit a vocabulary of at most ``size`` terms and return each term's IDF."""
    return dict(
        build_term_vocabulary(videos, stop_words, size).select("term", "idf").collect()
    )


def vocabulary_terms(idf: Mapping[str, float]) -> Column:
    """Return the terms as an array literal, in tag vector order."""
    return array_literal(sorted(idf), "string")


def build_tag_vector(idf: Mapping[str, float], tags_column: str = "tags") -> Column:
    """Build an L2-normalized TF-IDF vector with one weight per vocabulary term, without a join or shuffle."""
    if not idf:
        return zeros(0)
    weights = array_literal((idf[term] for term in sorted(idf)), "double")

    def compute_tf_idf(tokens: Column) -> Column:
        return zip_with(
            vocabulary_terms(idf),
            weights,
            lambda term, w: (F.size(tokens) - F.size(array_remove(tokens, term))) * w,
        )

    return l2_normalize(bind(tokenize_tags(tags_column), compute_tf_idf))
