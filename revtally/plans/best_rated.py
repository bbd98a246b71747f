"""Best-rated items per category and the steps that lead to them.

The chain is: item statistics over all review rows (count and mean rating),
minimum support of 100 rows, enrichment with every metadata row of the item,
placement under each wanted category the item lists, the best average per
category, and the rows that reach it exactly (ties kept).

Two tie scopes exist.  ``best_rated_per_category`` keeps ties inside each
category.  ``best_rated_global_ties`` reproduces the legacy report, which
looked a category's best average up among all qualifying items, so an item of
another category (or none) with the same average is listed too.

Plan of :func:`best_rated_per_category`: one review scan of ``asin`` and
``overall``, partial and final aggregate on ``asin`` (a hot item is folded
before the shuffle), the support filter, a join to the metadata, ``Generate``
over the wanted categories, a four-row aggregate of maxima broadcast back.
One action replaces the legacy job's ten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.functions.formatting import report_field, tsv_line
from revtally.functions.text import normalize_label
from revtally.functions.dates import month_start, review_day
from revtally.operators.ranking import global_rank, top_k, top_k_with_ties
from revtally.operators.ratings import (
    MIN_REVIEWS,
    REPORT_CATEGORIES,
    best_scores,
    category_membership,
    category_winners,
    global_tie_winners,
    in_all_categories,
    in_categories,
    item_stats,
    label_sections,
    mean_ratings,
    min_support,
    review_counts,
    sections_table,
    star_counts,
    with_metadata,
)
from revtally.plans import inputs
from revtally.plans.sql_fragments import BUCKET, REPORT_CATEGORIES as CATS_SQL, REVIEW_DAY
from revtally.session import run_dir
from revtally.sinks.reports import read_records, write_ranked

# Labels of the legacy report, which swapped the last two sections.
LEGACY_LABELS = (
    ("CDs & Vinyl", "CDs & Vinyl"),
    ("Movies & TV", "Movies & TV"),
    ("Video Games", "Toys & Games"),
    ("Toys & Games", "Video Games"),
)

# A report line ends with its count and average; titles before them may hold line breaks.
REPORT_LINE_END = r"\t[0-9]+\t(?:None|[0-9.Ee+-]+)$"

SWEEP_THRESHOLDS = (1, 10, 50, 100, 500, 1000)
TOP_ITEMS_K = 10
TREND_BREAK = 0.5  # stars
TOP_REVIEWERS_K = 100


def _stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_stats(inputs.reviews(spark, base_dir, "asin", "overall"))


def qualifying_items(
    spark: SparkSession, base_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Items with enough review rows, joined to each of their metadata rows."""
    stats = min_support(_stats(spark, base_dir), min_reviews)
    return with_metadata(stats, inputs.metadata(spark, base_dir, "asin", "title", "categories"))


def review_counts_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows per item: ``(asin, num)``."""
    return review_counts(inputs.reviews(spark, base_dir, "asin"))


def mean_ratings_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per item: ``(asin, avg)``."""
    return mean_ratings(inputs.reviews(spark, base_dir, "asin", "overall"))


def item_stats_table(spark: SparkSession, base_dir: str, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Count and mean rating of items with at least ``min_reviews`` rows."""
    return min_support(_stats(spark, base_dir), min_reviews)


def min_support_table(spark: SparkSession, base_dir: str, n: int = MIN_REVIEWS) -> DataFrame:
    """Items whose review count reaches ``n``: ``(asin, num)``."""
    return min_support(review_counts_table(spark, base_dir), n)


def items_with_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualifying item statistics with title and categories."""
    return qualifying_items(spark, base_dir).select("asin", "num", "avg", "title", "categories")


def items_in_categories(
    spark: SparkSession, base_dir: str, categories: Sequence[str] = REPORT_CATEGORIES
) -> DataFrame:
    """Each qualifying enriched item under every wanted category it lists."""
    placed = in_categories(qualifying_items(spark, base_dir), categories)
    return placed.select("category", "asin", "title", "num", "avg")


def ranked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualifying enriched items ranked by average, best first, ties sharing a rank."""
    items = qualifying_items(spark, base_dir).select("asin", "title", "num", "avg")
    ranked = global_rank(items, [F.col("avg").desc_nulls_last(), F.col("asin")], "rnk", ties=["avg"])
    return ranked.select("asin", "title", "num", "avg", "rnk")


def category_best_score(
    spark: SparkSession, base_dir: str, categories: Sequence[str] = REPORT_CATEGORIES
) -> DataFrame:
    """The best average among qualifying members of each wanted category."""
    return best_scores(in_categories(qualifying_items(spark, base_dir), categories))


def best_rated_frame(
    spark: SparkSession,
    base_dir: str,
    categories: Sequence[str] = REPORT_CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
    tie_scope: str = "category",
) -> DataFrame:
    """Winners per category: ``(category, asin, title, num, avg)``.

    ``tie_scope="category"`` keeps ties within each category;
    ``"global"`` matches each category's best against all qualifying items.
    """
    items = qualifying_items(spark, base_dir, min_reviews)
    placed = in_categories(items, categories)
    if tie_scope == "global":
        return global_tie_winners(items, placed)
    return category_winners(placed)


def category_report_line() -> F.Column:
    """``category TAB title TAB num TAB avg`` with ``None`` for nulls."""
    return tsv_line(
        report_field("category"),
        report_field("title"),
        report_field("num", "int"),
        report_field("avg", "float"),
    )


def _with_section(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category"))
    return df.withColumn("section", pos.cast("int"))


def write_category_report(
    winners: DataFrame, path: str, categories: Sequence[str] = REPORT_CATEGORIES
) -> None:
    """Sections in category order, then item id, one line per winner row."""
    ordered = _with_section(winners, categories).withColumn("line", category_report_line())
    write_ranked(ordered, path, F.col("line"), ["section", "asin", "line"])


def best_rated_per_category(
    spark: SparkSession,
    base_dir: str,
    categories: Sequence[str] = REPORT_CATEGORIES,
    min_reviews: int = MIN_REVIEWS,
    out_dir: str | None = None,
) -> DataFrame:
    """Best-rated qualifying items per category, ties within the category kept.

    Writes the category report and returns its rows.
    """
    winners = best_rated_frame(spark, base_dir, categories, min_reviews).checkpoint(eager=True)
    write_category_report(winners, out_dir or run_dir(spark, "best_rated_per_category"), categories)
    return winners


def best_rated_global_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy report's winners: each category's best matched over all qualifying items."""
    return best_rated_frame(spark, base_dir, tie_scope="global")


def best_rated_all_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-rated qualifying items, ties kept, for every category string in the metadata.

    The number of categories is not bounded, so the maxima are joined back
    without a broadcast hint and Spark sizes the join.
    """
    placed = in_all_categories(qualifying_items(spark, base_dir))
    return category_winners(placed, bounded_categories=False)


def labelled_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winners stacked under section positions and labels (label = category)."""
    sections = sections_table(spark, [(c, c) for c in REPORT_CATEGORIES])
    winners = best_rated_frame(spark, base_dir)
    return label_sections(winners, sections).select("pos", "label", "asin", "title", "num", "avg")


def legacy_report_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The legacy report's lines: global ties, swapped labels, Python 2 formatting.

    Writes one report file, sections 1 to 4 in order, and returns
    ``(section, line)``.
    """
    sections = sections_table(spark, LEGACY_LABELS)
    winners = best_rated_frame(spark, base_dir, tie_scope="global")
    lines = label_sections(winners, sections).select(
        F.col("pos").alias("section"),
        tsv_line(
            report_field("label"),
            report_field("title"),
            report_field("num", "int"),
            report_field("avg", "float"),
        ).alias("line"),
    ).checkpoint(eager=True)
    write_ranked(lines, out_dir or run_dir(spark, "legacy_report"), F.col("line"), ["section", "line"], bounded=True)
    return lines


def render_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item's statistics with each of its titles as a report line."""
    joined = with_metadata(_stats(spark, base_dir), inputs.metadata(spark, base_dir, "asin", "title", "categories"))
    line = tsv_line(
        report_field("asin"),
        report_field("title"),
        report_field("num", "int"),
        report_field("avg", "float"),
    )
    return joined.select("asin", line.alias("line"))


def category_report_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the category report and read it back as ``(pos, line)`` in file order."""
    path = out_dir or run_dir(spark, "category_report_sink")
    write_category_report(best_rated_frame(spark, base_dir), path)
    return read_records(spark, path, REPORT_LINE_END)


def top_items_per_category(
    spark: SparkSession,
    base_dir: str,
    k: int = TOP_ITEMS_K,
    categories: Sequence[str] = REPORT_CATEGORIES,
) -> DataFrame:
    """The k best-rated qualifying items of each category, ties at the edge kept."""
    stats = min_support(_stats(spark, base_dir)).where(F.col("avg").isNotNull())
    members = category_membership(inputs.metadata(spark, base_dir, "asin", "categories"), categories)
    placed = stats.join(members, "asin")
    ranked = top_k_with_ties(placed, k, [F.col("avg").desc()], by=["category"])
    return ranked.select("category", "asin", "num", "avg", "rnk")


def _per_item_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item with its review count, rating sum and count, star counts."""
    reviews = inputs.reviews(spark, base_dir, "asin", "overall")
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("overall").alias("s"),
        F.count("overall").alias("c"),
        *star_counts(),
    )


def category_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review volume, mean rating and star histogram for every category name.

    Reviews are rolled up per item before the join to category membership, so
    the join and the final aggregate see one row per item, however many
    reviews a hot item has.
    """
    per_item = _per_item_rollup(spark, base_dir)
    members = category_membership(inputs.metadata(spark, base_dir, "asin", "categories"), None)
    joined = per_item.join(members, "asin")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("n").alias("n_reviews"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
        *[F.sum(f"n_star{s}").alias(f"n_star{s}") for s in range(1, 6)],
    )


def rating_histogram_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: rows at each whole star, at another rating, and without one."""
    r = F.col("overall")
    return inputs.reviews(spark, base_dir, "asin", "overall").groupBy("asin").agg(
        *star_counts(),
        F.count(
            F.when(r.isNotNull() & ~r.isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(1))
        ).alias("n_other"),
        F.count(F.when(r.isNull(), F.lit(1))).alias("n_null"),
    )


def monthly_rating_trend_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly review counts and mean ratings of each report category.

    Reviews are first rolled up per (item, month), then joined to the
    category membership and summed.
    """
    reviews = inputs.reviews(spark, base_dir, "asin", "overall", "unixReviewTime", "reviewTime")
    monthly = (
        reviews.withColumn("month", month_start(review_day()))
        .where(F.col("month").isNotNull())
        .groupBy("asin", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"), F.count("overall").alias("c"))
    )
    members = category_membership(inputs.metadata(spark, base_dir, "asin", "categories"))
    return (
        monthly.join(members, "asin")
        .groupBy("category", "month")
        .agg(F.sum("n").alias("n_reviews"), (F.sum("s") / F.sum("c")).alias("avg_rating"))
    )


def reviews_without_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with reviews but no metadata row, with their review rows."""
    meta = inputs.metadata(spark, base_dir, "asin")
    return review_counts_table(spark, base_dir).join(meta, "asin", "left_anti")


def metadata_without_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items in the metadata that no review names, with their metadata rows."""
    meta = inputs.metadata(spark, base_dir, "asin").groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_meta_rows")
    )
    # Distinct items first: a popular item then meets the join as one row.
    return meta.join(inputs.reviews(spark, base_dir, "asin").distinct(), "asin", "left_anti")


def category_label_variants(
    spark: SparkSession, base_dir: str, categories: Sequence[str] = REPORT_CATEGORIES
) -> DataFrame:
    """Category strings that look like a report category without matching it exactly.

    The loose forms of the wanted categories are a literal map, so each
    category string is looked up in place; no join is needed.
    """
    meta = inputs.metadata(spark, base_dir, "asin", "categories").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    loose = {}
    for c in categories:
        loose.setdefault(_loose_python(c), c)
    lookup = F.create_map(*[x for k, v in loose.items() for x in (F.lit(k), F.lit(v))])
    strings = meta.select("asin", "_row", F.explode("categories").alias("variant")).where(
        F.col("variant").isNotNull()
    )
    found = strings.withColumn("target", F.element_at(lookup, normalize_label("variant"))).where(
        F.col("target").isNotNull() & (F.col("variant") != F.col("target"))
    )
    return found.groupBy("variant", "target").agg(
        F.count_distinct("asin").alias("n_items"), F.count_distinct("_row").alias("n_rows")
    ).select("variant", "target", "n_items", "n_rows")


def _loose_python(s: str) -> str:
    import re

    s = re.sub(r"\s+", " ", s.strip())
    return s.replace("&amp;", "&").lower()


def _monthly_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, rating sum and rating count per item and month; rows without a day have a null month."""
    reviews = inputs.reviews(spark, base_dir, "asin", "overall", "unixReviewTime", "reviewTime")
    return reviews.groupBy("asin", month_start(review_day()).alias("month")).agg(
        F.count(F.lit(1)).alias("n_month"), F.sum("overall").alias("s"), F.count("overall").alias("c")
    )


def _running(monthly: DataFrame) -> DataFrame:
    """``monthly`` with ``cum_num`` and ``cum_avg`` over an item's months so far, which the calendar bounds."""
    w = Window.partitionBy("asin").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumns(
        {"cum_num": F.sum("n_month").over(w), "cum_avg": F.sum("s").over(w) / F.sum("c").over(w)}
    )


def item_running_average(
    spark: SparkSession, base_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Running review count and mean rating per month of each item with enough rows.

    Rows are rolled up per (item, month) before anything else, so a popular
    item is a few rows from then on.
    """
    monthly = _monthly_ratings(spark, base_dir)
    monthly = monthly.withColumn("num", F.sum("n_month").over(Window.partitionBy("asin")))
    kept = min_support(monthly, min_reviews).where(F.col("month").isNotNull())
    return _running(kept).select("asin", "month", "n_month", "cum_num", "cum_avg")


def item_rating_trend_breaks(spark: SparkSession, base_dir: str, least: float = TREND_BREAK) -> DataFrame:
    """Months in which an item's running mean rating moves by more than ``least`` stars."""
    running = _running(_monthly_ratings(spark, base_dir).where(F.col("month").isNotNull()))
    before = F.lag("cum_avg").over(Window.partitionBy("asin").orderBy("month"))
    moved = running.withColumn("prev_avg", before).where(F.abs(F.col("cum_avg") - F.col("prev_avg")) > least + 1e-9)
    return moved.select("asin", "month", "cum_num", "prev_avg", "cum_avg")


def min_support_sweep(
    spark: SparkSession, base_dir: str, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Items reaching each candidate minimum review count, with and without metadata."""
    counts = review_counts_table(spark, base_dir)
    has_meta = inputs.metadata(spark, base_dir, "asin").distinct().withColumn("meta", F.lit(True))
    flagged = counts.join(has_meta, "asin", "left")
    aggs = []
    for t in thresholds:
        aggs.append(F.count(F.when(F.col("num") >= t, F.lit(1))).alias(f"i{t}"))
        aggs.append(F.count(F.when((F.col("num") >= t) & F.col("meta"), F.lit(1))).alias(f"m{t}"))
    wide = flagged.agg(*aggs)
    stacked = ", ".join(f"{t}, i{t}, m{t}" for t in thresholds)
    return wide.selectExpr(
        f"stack({len(thresholds)}, {stacked}) AS (threshold, n_items, n_with_meta)"
    ).select(
        F.col("threshold").cast("int"), F.col("n_items").cast("bigint"), F.col("n_with_meta").cast("bigint")
    )


def top_reviewers(spark: SparkSession, base_dir: str, k: int = TOP_REVIEWERS_K) -> DataFrame:
    """The k reviewers with the most distinct reviews, with items and mean rating."""
    reviews = inputs.reviews(spark, base_dir, "reviewerID", "review_id", "asin", "overall")
    per = reviews.groupBy("reviewerID").agg(
        F.count_distinct("review_id").alias("n_reviews"),
        F.count_distinct("asin").alias("n_items"),
        F.avg("overall").alias("avg_rating"),
    )
    return top_k(per, k, [F.col("n_reviews").desc(), F.col("reviewerID").asc()]).select(
        "reviewerID", "n_reviews", "n_items", "avg_rating", "rnk"
    )


def approx_distinct_reviewers_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviewers per item.

    Counted exactly in two shuffles: distinct (item, reviewer) pairs, then a
    count per item.  Pairs of a hot item spread over tasks by the pair's
    hash, and the second count is partially aggregated; per-item sketches
    would cost more here, as most items have few reviewers.
    """
    pairs = inputs.reviews(spark, base_dir, "asin", "reviewerID").distinct()
    return pairs.groupBy("asin").agg(F.count("reviewerID").alias("n_reviewers_est"))


def approx_median_rating_per_category(
    spark: SparkSession, base_dir: str, categories: Sequence[str] = REPORT_CATEGORIES
) -> DataFrame:
    """Median rating of the reviews of each report category.

    Star ratings take few distinct values, so reviews are rolled up to a
    histogram per (item, rating), joined to the membership, summed per
    (category, rating), and the median is read off the cumulative histogram:
    the smallest rating whose cumulative count reaches half the values.  The
    window runs over one category's distinct ratings only.
    """
    hist = (
        inputs.reviews(spark, base_dir, "asin", "overall")
        .where(F.col("overall").isNotNull())
        .groupBy("asin", "overall")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    members = category_membership(inputs.metadata(spark, base_dir, "asin", "categories"), categories)
    per_cat = hist.join(members, "asin").groupBy("category", "overall").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("category").orderBy("overall").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("category")
    cum = per_cat.select(
        "category", "overall", F.sum("n").over(w).alias("cum"), F.sum("n").over(total).alias("tot")
    )
    return (
        cum.where(F.col("cum") * 2 >= F.col("tot"))
        .groupBy("category")
        .agg(F.min("overall").alias("median_est"))
    )


def helpfulness_by_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Helpful-vote totals and ratio per star bucket."""
    from revtally.operators.ratings import bucket_by_rating

    reviews = bucket_by_rating(inputs.reviews(spark, base_dir, "overall", "helpful"))
    h = F.col("helpful")
    ok = h.isNotNull() & (F.size(h) >= 2) & h[0].isNotNull() & h[1].isNotNull()
    votes = reviews.select(
        "bucket",
        F.when(ok, h[0]).otherwise(F.lit(0)).alias("hv"),
        F.when(ok, h[1]).otherwise(F.lit(0)).alias("tv"),
    )
    agg = votes.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("tv") > 0, F.lit(1))).alias("n_voted"),
        F.sum("hv").cast("bigint").alias("helpful_votes"),
        F.sum("tv").cast("bigint").alias("total_votes"),
    )
    return agg.withColumn(
        "ratio",
        F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")),
    )


_STATS = "SELECT asin, count(*) AS num, avg(overall) AS avg FROM reviews GROUP BY asin"
_QUALIFYING = (
    f"SELECT s.asin, s.num, s.avg, m.title, m.categories FROM ({_STATS}) s "
    f"JOIN product_meta m USING (asin) WHERE s.num >= {MIN_REVIEWS}"
)
_PLACED = (
    f"SELECT DISTINCT ON (rid, category) * FROM (SELECT q.*, row_number() OVER () AS rid FROM ({_QUALIFYING}) q) "
    f"x, LATERAL (SELECT unnest(x.categories) AS category) c WHERE category IN {CATS_SQL}"
)

REVIEW_COUNTS_SQL = "SELECT asin, count(*) AS num FROM reviews GROUP BY asin"
MEAN_RATINGS_SQL = "SELECT asin, avg(overall) AS avg FROM reviews GROUP BY asin"
ITEM_STATS_SQL = f"SELECT * FROM ({_STATS}) WHERE num >= {MIN_REVIEWS}"
MIN_SUPPORT_SQL = f"SELECT asin, count(*) AS num FROM reviews GROUP BY asin HAVING count(*) >= {MIN_REVIEWS}"
ITEMS_WITH_METADATA_SQL = _QUALIFYING
ITEMS_IN_CATEGORIES_SQL = f"SELECT category, asin, title, num, avg FROM ({_PLACED})"
RANKED_ITEMS_SQL = f"""
SELECT asin, title, num, avg, CAST(rank() OVER (ORDER BY avg DESC NULLS LAST) AS INTEGER) AS rnk
FROM ({_QUALIFYING})
"""
CATEGORY_BEST_SCORE_SQL = f"SELECT category, max(avg) AS best_avg FROM ({_PLACED}) GROUP BY category"
BEST_RATED_PER_CATEGORY_SQL = f"""
WITH p AS ({_PLACED}), b AS (SELECT category, max(avg) AS best FROM p GROUP BY category)
SELECT p.category, p.asin, p.title, p.num, p.avg FROM p JOIN b ON p.category = b.category AND p.avg = b.best
"""
BEST_RATED_GLOBAL_TIES_SQL = f"""
WITH q AS ({_QUALIFYING}), p AS ({_PLACED}), b AS (SELECT category, max(avg) AS best FROM p GROUP BY category)
SELECT b.category, q.asin, q.title, q.num, q.avg FROM q JOIN b ON q.avg = b.best
"""
BEST_RATED_ALL_CATEGORIES_SQL = f"""
WITH q AS (SELECT *, row_number() OVER () AS rid FROM ({_QUALIFYING})),
p AS (SELECT DISTINCT ON (rid, category) * FROM q, LATERAL (SELECT unnest(q.categories) AS category) c),
b AS (SELECT category, max(avg) AS best FROM p GROUP BY category)
SELECT p.category, p.asin, p.title, p.num, p.avg FROM p JOIN b ON p.category = b.category AND p.avg = b.best
"""
_SECTIONS = (
    "(SELECT * FROM (VALUES (1, 'CDs & Vinyl', '{0}'), (2, 'Movies & TV', '{1}'), "
    "(3, 'Video Games', '{2}'), (4, 'Toys & Games', '{3}')) s(pos, category, label))"
)
LABELLED_REPORT_SQL = f"""
SELECT s.pos, s.label, w.asin, w.title, w.num, w.avg
FROM ({BEST_RATED_PER_CATEGORY_SQL}) w JOIN {_SECTIONS.format(*REPORT_CATEGORIES)} s USING (category)
"""
LEGACY_REPORT_LINES_SQL = f"""
SELECT s.pos AS section,
       s.label || chr(9) || coalesce(w.title, 'None') || chr(9) || CAST(w.num AS VARCHAR) || chr(9) ||
       CASE WHEN w.avg = floor(w.avg) THEN CAST(CAST(w.avg AS BIGINT) AS VARCHAR) || '.0'
            ELSE CAST(CAST(printf('%.12g', w.avg) AS DOUBLE) AS VARCHAR) END AS line
FROM ({BEST_RATED_GLOBAL_TIES_SQL}) w JOIN {_SECTIONS.format(*[lbl for _, lbl in LEGACY_LABELS])} s USING (category)
"""
TOP_ITEMS_PER_CATEGORY_SQL = f"""
WITH s AS (SELECT * FROM ({_STATS}) WHERE num >= {MIN_REVIEWS} AND avg IS NOT NULL),
m AS (SELECT DISTINCT asin, c AS category FROM (SELECT asin, unnest(categories) AS c FROM product_meta)
      WHERE c IN {CATS_SQL})
SELECT m.category, s.asin, s.num, s.avg,
       CAST(rank() OVER (PARTITION BY m.category ORDER BY s.avg DESC) AS INTEGER) AS rnk
FROM s JOIN m USING (asin) QUALIFY rnk <= {TOP_ITEMS_K}
"""
_ALL_MEMBERS = (
    "(SELECT DISTINCT asin, c AS category FROM (SELECT asin, unnest(categories) AS c FROM product_meta) "
    "WHERE c IS NOT NULL)"
)
_STARS = ", ".join(f"count(*) FILTER (WHERE r.overall = {s}.0) AS n_star{s}" for s in range(1, 6))
CATEGORY_RATING_SUMMARY_SQL = f"""
SELECT m.category, count(DISTINCT r.asin) AS n_items, count(*) AS n_reviews, avg(r.overall) AS avg_rating, {_STARS}
FROM reviews r JOIN {_ALL_MEMBERS} m USING (asin) GROUP BY m.category
"""
RATING_HISTOGRAM_PER_ITEM_SQL = f"""
SELECT r.asin, {_STARS},
       count(*) FILTER (WHERE r.overall IS NOT NULL AND r.overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS n_other,
       count(*) FILTER (WHERE r.overall IS NULL) AS n_null
FROM reviews r GROUP BY r.asin
"""
MONTHLY_RATING_TREND_PER_CATEGORY_SQL = f"""
WITH m AS (SELECT DISTINCT asin, c AS category FROM (SELECT asin, unnest(categories) AS c FROM product_meta)
           WHERE c IN {CATS_SQL}),
r AS (SELECT asin, overall, CAST(date_trunc('month', {REVIEW_DAY}) AS DATE) AS month FROM reviews)
SELECT m.category, r.month, count(*) AS n_reviews, avg(r.overall) AS avg_rating
FROM r JOIN m USING (asin) WHERE r.month IS NOT NULL GROUP BY m.category, r.month
"""
REVIEWS_WITHOUT_METADATA_SQL = """
SELECT asin, count(*) AS num FROM reviews WHERE asin NOT IN (SELECT asin FROM product_meta) GROUP BY asin
"""
METADATA_WITHOUT_REVIEWS_SQL = """
SELECT asin, count(*) AS n_meta_rows FROM product_meta
WHERE asin NOT IN (SELECT asin FROM reviews WHERE asin IS NOT NULL) GROUP BY asin
"""
ITEM_RUNNING_AVERAGE_SQL = f"""
WITH q AS (SELECT asin FROM reviews GROUP BY asin HAVING count(*) >= {MIN_REVIEWS}),
r AS (SELECT asin, overall, CAST(date_trunc('month', {REVIEW_DAY}) AS DATE) AS month FROM reviews
      WHERE asin IN (SELECT asin FROM q)),
mo AS (SELECT asin, month, count(*) AS n_month, sum(overall) AS s, count(overall) AS c FROM r
       WHERE month IS NOT NULL GROUP BY asin, month)
SELECT asin, month, n_month,
       CAST(sum(n_month) OVER (PARTITION BY asin ORDER BY month) AS BIGINT) AS cum_num,
       sum(s) OVER (PARTITION BY asin ORDER BY month) / sum(c) OVER (PARTITION BY asin ORDER BY month) AS cum_avg
FROM mo
"""
ITEM_RATING_TREND_BREAKS_SQL = f"""
WITH r AS (SELECT asin, overall, CAST(date_trunc('month', {REVIEW_DAY}) AS DATE) AS month FROM reviews),
mo AS (SELECT asin, month, count(*) AS n, sum(overall) AS s, count(overall) AS c FROM r
       WHERE month IS NOT NULL GROUP BY asin, month),
cum AS (SELECT asin, month, CAST(sum(n) OVER w AS BIGINT) AS cum_num, sum(s) OVER w / sum(c) OVER w AS cum_avg
        FROM mo WINDOW w AS (PARTITION BY asin ORDER BY month)),
p AS (SELECT *, lag(cum_avg) OVER (PARTITION BY asin ORDER BY month) AS prev_avg FROM cum)
SELECT asin, month, cum_num, prev_avg, cum_avg FROM p WHERE abs(cum_avg - prev_avg) > {TREND_BREAK} + 1e-9
"""
MIN_SUPPORT_SWEEP_SQL = f"""
WITH n AS (SELECT asin, count(*) AS num FROM reviews GROUP BY asin),
t AS (SELECT unnest({list(SWEEP_THRESHOLDS)}) AS threshold)
SELECT CAST(t.threshold AS INTEGER) AS threshold, count(n.asin) AS n_items,
       count(n.asin) FILTER (WHERE n.asin IN (SELECT asin FROM product_meta)) AS n_with_meta
FROM t LEFT JOIN n ON n.num >= t.threshold GROUP BY t.threshold
"""
TOP_REVIEWERS_SQL = f"""
SELECT reviewerID, count(DISTINCT review_id) AS n_reviews, count(DISTINCT asin) AS n_items,
       avg(overall) AS avg_rating,
       CAST(row_number() OVER (ORDER BY count(DISTINCT review_id) DESC, reviewerID) AS INTEGER) AS rnk
FROM reviews GROUP BY reviewerID QUALIFY rnk <= {TOP_REVIEWERS_K}
"""
APPROX_DISTINCT_REVIEWERS_PER_ITEM_SQL = (
    "SELECT asin, count(DISTINCT reviewerID) AS n_reviewers_est FROM reviews GROUP BY asin"
)
HELPFULNESS_BY_RATING_SQL = f"""
WITH b AS (
  SELECT {BUCKET} AS bucket,
         CASE WHEN len(helpful) >= 2 AND helpful[1] IS NOT NULL AND helpful[2] IS NOT NULL
              THEN helpful[1] ELSE 0 END AS hv,
         CASE WHEN len(helpful) >= 2 AND helpful[1] IS NOT NULL AND helpful[2] IS NOT NULL
              THEN helpful[2] ELSE 0 END AS tv
  FROM reviews
)
SELECT bucket, count(*) AS n_reviews, count(*) FILTER (WHERE tv > 0) AS n_voted,
       CAST(sum(hv) AS BIGINT) AS helpful_votes, CAST(sum(tv) AS BIGINT) AS total_votes,
       CASE WHEN sum(tv) <> 0 THEN sum(hv) / sum(tv) END AS ratio
FROM b WHERE bucket IS NOT NULL GROUP BY bucket
"""
RENDER_REPORT_LINES_SQL = f"""
SELECT s.asin, s.asin || chr(9) || coalesce(m.title, 'None') || chr(9) || CAST(s.num AS VARCHAR) || chr(9) ||
       CASE WHEN s.avg IS NULL THEN 'None'
            WHEN s.avg = floor(s.avg) THEN CAST(CAST(s.avg AS BIGINT) AS VARCHAR) || '.0'
            ELSE CAST(CAST(printf('%.12g', s.avg) AS DOUBLE) AS VARCHAR) END AS line
FROM ({_STATS}) s JOIN product_meta m USING (asin)
"""
CATEGORY_REPORT_SINK_SQL = f"""
WITH w AS ({BEST_RATED_PER_CATEGORY_SQL}),
l AS (
  SELECT array_position(['CDs & Vinyl', 'Movies & TV', 'Video Games', 'Toys & Games'], category) AS section, asin,
         category || chr(9) || coalesce(title, 'None') || chr(9) || CAST(num AS VARCHAR) || chr(9) ||
         CASE WHEN avg = floor(avg) THEN CAST(CAST(avg AS BIGINT) AS VARCHAR) || '.0'
              ELSE CAST(CAST(printf('%.12g', avg) AS DOUBLE) AS VARCHAR) END AS line
  FROM w
)
SELECT CAST(row_number() OVER (ORDER BY section, asin, line) AS INTEGER) AS pos, line FROM l
"""
