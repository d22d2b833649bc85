"""Catalog feed, global popularity tiers and the per-book view of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions import scores
from shelfspark.functions.scores import LEVEL_LOW
from shelfspark.operators import quantiles
from shelfspark.operators.cleaning import keep_first_per_key, normalize_catalog_feed, survivor_order

CATALOG_FEED_FIELDS = [
    "book_id", "goodreads_book_id", "best_book_id", "work_id", "isbn", "isbn13", "title",
    "authors", "publication_year", "language_code", "average_rating", "ratings_count",
    "work_ratings_count", "work_text_reviews_count", "image_url", "small_image_url",
]


def top_tag_names(book_tags: DataFrame, tags: DataFrame, k: int = 8) -> DataFrame:
    """Per external book id, the names of its ``k`` heaviest raw tag rows, unnamed ones dropped
    after taking ``k``; may be empty and may repeat a name."""
    named = (
        tags.filter(F.col("tag_id").isNotNull())
        .groupBy("tag_id")
        .agg(F.min(F.lower(F.trim("tag_name"))).alias("tag_name"))
        .filter(F.col("tag_name").isNotNull())
    )
    w = Window.partitionBy("goodreads_book_id").orderBy(
        F.coalesce(F.col("count"), F.lit(0)).desc(), F.col("tag_id").asc_nulls_last()
    )
    ranked = (
        book_tags.filter(F.col("goodreads_book_id").isNotNull())
        .select("goodreads_book_id", "tag_id", "count")
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
    )
    joined = ranked.join(named, "tag_id", "left")
    entry = F.when(F.col("tag_name").isNotNull(), F.struct("_rank", "tag_name"))
    return joined.groupBy("goodreads_book_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["tag_name"]).alias("top_tags")
    )


def tier_with_cutoffs(scored: DataFrame, cutoffs: DataFrame, score: str = "global_popularity_score") -> DataFrame:
    """Add ``global_popularity_level`` from a one-row DataFrame of cut-offs ``q0`` (medium) and ``q1`` (high)."""
    c_medium = cutoffs.select("q0").scalar()
    c_high = cutoffs.select("q1").scalar()
    return scored.withColumn(
        "global_popularity_level", scores.tier_by_cutoffs(F.col(score), c_medium, c_high)
    )


def tier_by_quantiles(
    scored: DataFrame, medium: float = 0.80, high: float = 0.97, exact: bool = True,
    score: str = "global_popularity_score",
) -> DataFrame:
    """Tier every row by catalog-wide quantiles of its score, exact or sketched."""
    if exact:
        cut = quantiles.exact_quantiles(scored, score, [medium, high])
    else:
        cut = quantiles.approx_quantiles(scored, score, [medium, high])
    return tier_with_cutoffs(scored, cut, score)


def catalog_analytics_feed(
    books: DataFrame, tags: DataFrame, book_tags: DataFrame, to_read: DataFrame, exact: bool = True
) -> DataFrame:
    """The catalog sync feed: one normalized row per book id with raw counts, top tag names
    and global popularity tiers."""
    rest = [c for c in books.columns if c != "id"]
    survivors = keep_first_per_key(books.filter(F.col("id").isNotNull()), "id", survivor_order(rest))
    feed = normalize_catalog_feed(survivors)
    tr = to_read.filter(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("to_read_count")
    )
    tg = book_tags.filter(F.col("goodreads_book_id").isNotNull()).groupBy("goodreads_book_id").agg(
        F.count(F.lit(1)).alias("tag_count")
    )
    names = top_tag_names(book_tags, tags)
    joined = (
        feed.join(tr, "book_id", "left")
        .join(tg, "goodreads_book_id", "left")
        .join(names, "goodreads_book_id", "left")
        .select(
            *CATALOG_FEED_FIELDS,
            F.coalesce("to_read_count", F.lit(0)).cast("long").alias("to_read_count"),
            F.coalesce("tag_count", F.lit(0)).cast("long").alias("tag_count"),
            F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags"),
        )
        .withColumn("global_popularity_score", scores.global_popularity())
    )
    return tier_by_quantiles(joined, exact=exact)


def global_popularity_tiers(
    catalog: DataFrame, clean_to_read: DataFrame, exact: bool = True
) -> DataFrame:
    """Every catalog book's global popularity score and quantile tier."""
    tr = clean_to_read.groupBy("book_id").agg(F.count(F.lit(1)).alias("to_read_count"))
    scored = (
        catalog.select("book_id", "average_rating", "ratings_count", "work_ratings_count")
        .join(tr, "book_id", "left")
        .select(
            "book_id",
            F.coalesce("to_read_count", F.lit(0)).cast("long").alias("to_read_count"),
            scores.global_popularity().alias("global_popularity_score"),
        )
    )
    return tier_by_quantiles(scored, exact=exact).select(
        "book_id", "to_read_count", "global_popularity_score", "global_popularity_level"
    )


def parse_tag_list(col: str = "top_tags_json") -> Column:
    """A JSON list of tag names; null, invalid JSON or a non-list becomes an empty list."""
    return F.coalesce(F.from_json(F.col(col), "array<string>"), F.array().cast("array<string>"))


def _z(col: str, dtype: str = "long") -> Column:
    zero = F.lit(0.0) if dtype == "double" else F.lit(0).cast(dtype)
    return F.coalesce(F.col(col).cast(dtype), zero).alias(col)


BOOK_VIEW_COLUMNS = [
    "book_id", "title", "authors", "publication_year", "language_code", "average_rating",
    "ratings_count", "global_popularity_score", "global_popularity_level", "to_read_count",
    "tag_count", "top_tags", "local_loan_count", "local_active_loan_count", "local_late_count",
    "demand_score", "recommended_stock", "quantity", "available_quantity", "shelf_location",
]


def _joined_view(catalog: DataFrame, analytics: DataFrame, inventory: DataFrame) -> DataFrame:
    a = analytics.drop("avg_user_rating", "last_sync_at")
    i = inventory.select("book_id", "quantity", "available_quantity", "shelf_location")
    c = catalog.select(
        "book_id", "title", "authors", "publication_year", "language_code", "average_rating",
        "ratings_count", "work_ratings_count",
    )
    return c.join(a, "book_id", "left").join(i, "book_id", "left")


def _view_values(j: DataFrame) -> list[Column]:
    return [
        "book_id", "title", "authors", "publication_year", "language_code", "average_rating",
        "ratings_count", _z("global_popularity_score", "double"),
        F.coalesce("global_popularity_level", F.lit(LEVEL_LOW)).alias("global_popularity_level"),
        _z("to_read_count"), _z("tag_count"),
    ]


def book_view(catalog: DataFrame, analytics: DataFrame, inventory: DataFrame) -> DataFrame:
    """One record per catalog book: catalog fields, analytics and stock, with defaults."""
    j = _joined_view(catalog, analytics, inventory)
    return j.select(
        *_view_values(j),
        parse_tag_list().alias("top_tags"),
        _z("local_loan_count"), _z("local_active_loan_count"), _z("local_late_count"),
        _z("demand_score", "double"), _z("recommended_stock"), _z("quantity"),
        _z("available_quantity"), "shelf_location",
    )


HYBRID_DATASET_COLUMNS = [
    "book_id", "title", "authors", "publication_year", "language_code", "average_rating",
    "ratings_count", "work_ratings_count", "global_popularity_score", "global_popularity_level",
    "to_read_count", "tag_count", "top_tags_json", "local_loan_count", "local_active_loan_count",
    "local_late_count", "demand_score", "recommended_stock", "quantity", "available_quantity",
]


def hybrid_dataset(catalog: DataFrame, analytics: DataFrame, inventory: DataFrame) -> DataFrame:
    """The demand-model training table: catalog, global, local and stock features per book."""
    j = _joined_view(catalog, analytics, inventory)
    return j.select(
        *_view_values(j),
        _z("work_ratings_count"),
        F.coalesce("top_tags_json", F.lit("[]")).alias("top_tags_json"),
        _z("local_loan_count"), _z("local_active_loan_count"), _z("local_late_count"),
        _z("demand_score", "double"), _z("recommended_stock"), _z("quantity"),
        _z("available_quantity"),
    ).select(*HYBRID_DATASET_COLUMNS)


def hybrid_summary(dataset: DataFrame) -> DataFrame:
    """Rows, books with loans, total loans, mean popularity and mean demand; zeros when empty."""
    return dataset.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("local_loan_count") > 0).alias("books_with_local_loans"),
        F.coalesce(F.sum("local_loan_count"), F.lit(0)).cast("long").alias("total_local_loans"),
        F.coalesce(F.avg("global_popularity_score"), F.lit(0.0)).alias("avg_global_popularity"),
        F.coalesce(F.avg("demand_score"), F.lit(0.0)).alias("avg_demand_score"),
    )


def search(df: DataFrame, text: str | None) -> DataFrame:
    """Rows whose title or authors contain ``text`` ignoring case; '%' and '_' are wildcards.

    The text is stripped first; a blank text matches every row.
    """
    q = (text or "").strip()
    pattern = F.concat(F.lit("%"), F.lit(q), F.lit("%"))
    return df.filter(F.ilike(F.col("title"), pattern) | F.ilike(F.col("authors"), pattern))


def page(
    view: DataFrame, text: str | None, page_no: int = 1, page_size: int = 20
) -> DataFrame:
    """One page of matching books, most rated first, with the total match count on every row."""
    page_no = max(1, int(page_no))
    page_size = min(100, max(1, int(page_size)))
    matches = search(view, text)
    total = matches.agg(F.count(F.lit(1))).scalar()
    order = [F.col("ratings_count").desc(), F.col("title").asc(), F.col("book_id").asc()]
    start = (page_no - 1) * page_size
    rows = matches.orderBy(*order).offset(start).limit(page_size)
    w = Window.orderBy(*order)
    return rows.select(
        (F.row_number().over(w) + F.lit(start)).cast("long").alias("position"),
        "book_id", "title", "authors", "ratings_count", "available_quantity",
        total.cast("long").alias("total"),
    )
