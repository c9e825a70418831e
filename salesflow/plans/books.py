"""A catalogue of the books that stored search responses hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sources.tables import read_table


def catalogue(responses: DataFrame) -> DataFrame:
    """One entry per book, as its latest response describes it, with the search words that found it.

    Books are told apart by the last part of their ISBN field or, without one, by title, author and publisher.
    """
    found = responses.select("response_id", "keyword", "fetched_at", F.posexplode("documents").alias("place", "doc")).select(
        "*", "doc.title", "doc.publisher", F.coalesce(F.array_join("doc.authors", ","), F.lit("")).alias("author")
    )
    isbn = F.try_element_at(F.filter(F.split("doc.isbn", " "), lambda part: part != ""), F.lit(-1))
    unnamed = F.when(isbn.isNull(), F.struct("title", "author", "publisher"))
    entry = F.struct("title", "author", "publisher", F.col("doc.price").alias("price"), F.col("doc.datetime").alias("publication_Date"))
    books = found.groupBy(isbn.alias("isbn13"), unnamed.alias("unnamed")).agg(
        F.max_by(entry, F.struct("fetched_at", "response_id", "place")).alias("entry"),
        F.array_sort(F.collect_set(F.lower(F.trim("keyword")))).alias("keywords"),
        F.count_distinct("response_id").alias("responses"),
    )
    return books.select("isbn13", "entry.*", "keywords", "responses")


def book_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue of a data folder's book-search responses."""
    return catalogue(read_table(spark, root, "book_responses"))


BOOK_CATALOGUE_SQL = """
WITH docs AS (
  SELECT response_id, keyword, fetched_at, generate_subscripts(documents, 1) AS place, unnest(documents) AS d FROM book_responses
), found AS (
  SELECT *, list_filter(string_split(d.isbn, ' '), lambda x: x <> '')[-1] AS isbn13,
         coalesce(array_to_string(d.authors, ','), '') AS author
  FROM docs
), ranked AS (
  SELECT *, CASE WHEN isbn13 IS NULL THEN {'t': d.title, 'a': author, 'p': d.publisher} END AS unnamed FROM found
), books AS (
  SELECT isbn13, arg_max({'d': d, 'author': author}, {'f': fetched_at, 'r': response_id, 'p': place}) AS e,
         list_sort(list(DISTINCT lower(trim(keyword)))) AS keywords, count(DISTINCT response_id) AS responses
  FROM ranked GROUP BY isbn13, unnamed
)
SELECT isbn13, e.d.title AS title, e.author AS author, e.d.publisher AS publisher, e.d.price AS price,
       e.d.datetime AS "publication_Date", keywords, responses
FROM books
"""
