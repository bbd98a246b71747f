"""DuckDB SQL pieces that state the word jobs' results independently of Spark.

The job modules build their DuckDB statements from these pieces; tests
run the statements with DuckDB over the same parquet tables registered as
views under their table names, and compare them with the Spark results.
"""

# Cleaned text: delete all but ASCII letters and the space, then lower-case.
CLEAN = "lower(regexp_replace({text}, '[^A-Za-z ]', '', 'g'))"

# Cleaned text of a corpus value, where each line break separates words.
CLEAN_LINES = "lower(regexp_replace(regexp_replace({text}, '\\r\\n|\\r|\\n', ' ', 'g'), '[^A-Za-z ]', '', 'g'))"

# The stop-word set: entries stripped of outer ASCII white space, blanks dropped.
STOP = (
    "stop AS (SELECT DISTINCT w AS word FROM (SELECT regexp_replace(word, "
    "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS w FROM stop_words) "
    "WHERE w <> '')"
)

# Whole-star bucket of a rating.
BUCKET = "CASE WHEN overall IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN CAST(overall AS INTEGER) END"

# Review day: unix seconds, else the 'MM D, YYYY' text.
REVIEW_DAY = (
    "coalesce(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER), "
    "CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE))"
)

REPORT_CATEGORIES = "('CDs & Vinyl', 'Movies & TV', 'Video Games', 'Toys & Games')"


def tokens_of(table: str, text: str, keep: str = "", lines: bool = False) -> str:
    """SELECT of ``keep`` columns and one ``word`` per token (empty tokens kept)."""
    clean = (CLEAN_LINES if lines else CLEAN).format(text=text)
    cols = f"{keep}, " if keep else ""
    return f"SELECT {cols}unnest(string_split({clean}, ' ')) AS word FROM {table}"
