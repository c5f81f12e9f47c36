"""Feed-quality jobs over the raw movie feed: what the exports deliver and what the loads drop.

All jobs work on distinct lines (copies of a line merged on the map side) with missing-value
tokens mapped to NULL, unless a job profiles the raw tokens themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.missing import MISSING_TOKENS, is_missing_token, null_if_missing, null_if_missing_sql
from marquee.functions.numbers import read_finite_double
from marquee.functions.patterns import DATE_SHAPE, export_date, id_key, is_ascii_digits
from marquee.functions.times import utc_date
from marquee.operators.cleaning import REJECT_STEPS
from marquee.operators.genres import with_parsed_genres
from marquee.plans.loads import MOVIE_REJECTS_SQL, movie_rejects
from marquee.sources.feed import LINE_KEY, LOAD_COLUMNS, feed_lines

RAW_FIELDS = ("title", "revenue", "budget", "release_date", "vote_average", "vote_count", "genres")


def first_lines(feed: DataFrame, columns=RAW_FIELDS) -> DataFrame:
    """Per numeric id (leading zeros ignored), its first line in feed order and its line count.

    One aggregation keyed by id: the smallest ``(src_file, src_row, ...)`` struct is the first line.
    Partial aggregation runs before the shuffle, so a hot id costs one row per map task.
    """
    lines = feed_lines(feed, ("id", *columns), extra=()).where(is_ascii_digits(F.col("id")))
    first = F.min(F.struct("src_file", "src_row", *columns)).alias("_first")
    return (
        lines.groupBy(id_key(F.col("id")).alias("_id_key"))
        .agg(F.count(F.lit(1)).alias("n_lines"), first)
        .select(
            F.col("_id_key").try_cast("bigint").alias("id_movies"),
            "_first.src_file", "_first.src_row", "n_lines",
            *[F.col(f"_first.{c}").alias(c) for c in columns],
        )
    )


def first_line_per_id(feed: DataFrame) -> DataFrame:
    return first_lines(feed).select(
        "id_movies", "src_file", "src_row", "n_lines", *RAW_FIELDS
    )


def parse_genre_lists(feed: DataFrame) -> DataFrame:
    """Every distinct line's genre cell parsed into a typed list, with a validity flag.

    A cell is valid when it is a Python-literal list of dicts with keys 'id' (an int, or quoted
    digits) and 'name'. '[]' and '[ ]' are valid empty lists; duplicates are not judged here.
    """
    lines = feed_lines(feed, ("genres",), extra=())
    parsed = with_parsed_genres(lines)
    in_range = F.forall(
        F.col("_parsed"), lambda e: (e["id"] >= -2147483648) & (e["id"] <= 2147483647)
    )
    valid = F.col("genres").isNotNull() & F.col("_parse_error").isNull() & F.coalesce(in_range, F.lit(False))
    typed = F.transform(
        F.col("_parsed"),
        lambda e: F.struct(e["id"].cast("int").alias("id"), e["name"].alias("name")),
    )
    return parsed.select(
        "src_file", "src_row",
        F.col("genres").alias("genres_raw"),
        F.when(valid, typed).alias("parsed"),
        valid.alias("valid"),
    )


def valid_genre_elements(feed: DataFrame) -> DataFrame:
    """All elements of valid parsed cells of all distinct lines: ``src_file, src_row, id, name``."""
    cells = parse_genre_lists(feed)
    # The outer form keeps Spark from inferring a filter that would re-run the parser below it.
    elements = cells.select("src_file", "src_row", F.inline_outer(F.col("parsed")))
    return elements.where(F.col("id").isNotNull())


def duplicate_id_report(feed: DataFrame) -> DataFrame:
    """Numeric ids delivered on two or more distinct lines, with version and file counts."""
    lines = feed_lines(feed, ("id", *RAW_FIELDS)).where(is_ascii_digits(F.col("id")))
    version = F.struct(*RAW_FIELDS)
    return (
        lines.groupBy(id_key(F.col("id")).alias("_id_key"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(version).alias("n_versions"),
            F.count_distinct("src_file").alias("n_files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            F.col("_id_key").try_cast("bigint").alias("id_movies"),
            "n_lines", "n_versions", "n_files", "first_landed_at", "last_landed_at",
        )
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Quarantine of the movies load: every discarded line with the first step that removes it."""
    return movie_rejects(feed)


def load_loss_funnel(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """Lines removed by each step of the movies load, in step order, and lines left after it."""
    steps = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(("read", *REJECT_STEPS))], "step_no int, step string"
    )
    removed = movie_rejects(feed).groupBy(F.col("reason").alias("step")).agg(F.count(F.lit(1)).alias("_n"))
    read = feed_lines(feed, ("id",), extra=()).agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit("read").alias("step"), "_n"
    )
    counts = removed.unionByName(read)
    in_order = Window.orderBy("step_no")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    joined = steps.join(counts, "step", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    total = F.max(F.when(F.col("step") == "read", F.col("_n"))).over(whole)
    step_removed = F.when(F.col("step") == "read", F.lit(0)).otherwise(F.col("_n"))
    return (
        joined.withColumn("rows_removed", step_removed.cast("bigint"))
        .withColumn("rows_left", (total - F.sum("rows_removed").over(running)).cast("bigint"))
        .select("step_no", "step", "rows_removed", "rows_left")
        .orderBy("step_no")
    )


def shifted_row_report(feed: DataFrame) -> DataFrame:
    """Per export file, how many distinct lines look column-shifted."""
    lines = feed_lines(feed, ("id", "revenue", "_c24", "_c25", "_c26"), extra=())
    shifted = (
        F.col("_c24").isNotNull() | F.col("_c25").isNotNull() | F.col("_c26").isNotNull()
        | F.coalesce(F.col("revenue").rlike(DATE_SHAPE), F.lit(False))
        | (F.col("id").isNotNull() & ~is_ascii_digits(F.col("id")))
    )
    return (
        lines.groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(shifted).alias("n_shifted"))
        .where(F.col("n_shifted") > 0)
        .withColumn("share", F.col("n_shifted") / F.col("n_lines"))
    )


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Per load column: lines, real nulls, missing tokens, distinct real values, longest value."""
    raw = feed.select(*LINE_KEY, *LOAD_COLUMNS).distinct()
    cells = raw.select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in LOAD_COLUMNS
        ]))
    )
    token = F.coalesce(is_missing_token(F.col("value"), MISSING_TOKENS), F.lit(False))
    real = F.when(~token, F.col("value"))
    order = F.array_position(F.array(*[F.lit(c) for c in LOAD_COLUMNS]), F.col("column_name"))
    return (
        cells.groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.count_if(token).alias("n_token"),
            F.count_distinct(real).alias("n_distinct"),
            F.max(F.char_length("value")).cast("int").alias("max_chars"),
        )
        .orderBy(order)
    )


def genre_name_conflicts(feed: DataFrame) -> DataFrame:
    """Genre ids written with two or more distinct non-null names across valid genre cells."""
    elements = valid_genre_elements(feed)
    per_name = elements.groupBy("id", "name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy(F.col("id").alias("id_genres"))
        .agg(
            F.sort_array(F.collect_list("name")).alias("names"),
            F.sum("_n").cast("bigint").alias("n_elements"),
        )
        .where(F.size("names") >= 2)
    )


def language_summary(feed: DataFrame) -> DataFrame:
    """Per original language of each id's first line: movies and their average rating."""
    firsts = first_lines(feed, ("original_language", "vote_average"))
    language = F.regexp_replace(F.lower(F.col("original_language")), r"^\s+|\s+$", "")
    return (
        firsts.withColumn("original_language", F.coalesce(language, F.lit("unknown")))
        .groupBy("original_language")
        .agg(
            F.count(F.lit(1)).alias("n_movies"),
            F.avg(read_finite_double(F.col("vote_average"))).alias("avg_rating"),
        )
    )



def export_day_counts(feed: DataFrame) -> DataFrame:
    """Per export date: distinct lines, lines that landed after the day following the export date,
    and lines whose id is missing or not ASCII digits."""
    lines = feed_lines(feed, ("id",))
    day = export_date(F.col("src_file"))
    late = utc_date(F.col("landed_at")) > F.date_add(day, 1)
    return lines.groupBy(day.alias("export_date")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        F.count_if(~is_ascii_digits(F.col("id"))).alias("n_bad_id"),
    )


def new_ids_per_day(feed: DataFrame) -> DataFrame:
    """Per landing day, the numeric ids whose earliest line landed that day."""
    lines = feed.select("landed_at", "id")
    mapped = lines.withColumn("id", null_if_missing(F.col("id"))).where(is_ascii_digits(F.col("id")))
    first = mapped.groupBy(id_key(F.col("id")).alias("_id_key")).agg(F.min("landed_at").alias("_first"))
    return first.groupBy(utc_date(F.col("_first")).alias("landing_day")).agg(F.count(F.lit(1)).alias("n_new_ids"))


_mapped = null_if_missing_sql


# Digit-only id without leading zeros ('004' and '4' are one id), as text.
_ID_KEY_SQL = "CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END"

# Distinct feed lines with missing-value tokens as NULL, in plain SQL over a table ``movie_feed``.
FEED_LINES_SQL = (
    "SELECT DISTINCT src_file, src_row, timezone('UTC', landed_at) AS landed_at, "
    + ", ".join(_mapped(c) for c in LOAD_COLUMNS)
    + " FROM movie_feed"
)

NORMALIZE_RAW_FEED_SQL = f"""
SELECT src_file, src_row, landed_at, CAST(ROW_NUMBER() OVER (ORDER BY src_file, src_row) AS BIGINT) AS feed_order,
       {", ".join(LOAD_COLUMNS)}
FROM ({FEED_LINES_SQL})
"""

FIRST_LINE_PER_ID_SQL = f"""
WITH lines AS (
  SELECT {_ID_KEY_SQL} AS k, TRY_CAST({_ID_KEY_SQL} AS BIGINT) AS id_movies, *
  FROM ({FEED_LINES_SQL}) WHERE regexp_full_match(id, '[0-9]+')
)
SELECT id_movies, src_file, src_row, n_lines, title, revenue, budget, release_date, vote_average, vote_count, genres
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY src_file, src_row) AS rn,
         COUNT(*) OVER (PARTITION BY k) AS n_lines
  FROM lines
) WHERE rn = 1
"""

DUPLICATE_ID_REPORT_SQL = f"""
WITH lines AS (
  SELECT {_ID_KEY_SQL} AS k, * FROM ({FEED_LINES_SQL}) WHERE regexp_full_match(id, '[0-9]+')
)
SELECT TRY_CAST(k AS BIGINT) AS id_movies, COUNT(*) AS n_lines,
       COUNT(DISTINCT (title, revenue, budget, release_date, vote_average, vote_count, genres)) AS n_versions,
       COUNT(DISTINCT src_file) AS n_files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM lines GROUP BY k HAVING COUNT(*) >= 2
"""

SHIFTED_ROW_REPORT_SQL = f"""
WITH lines AS (
  SELECT DISTINCT src_file, src_row, {_mapped("id")}, {_mapped("revenue")}, {_mapped("_c24")}, {_mapped("_c25")},
         {_mapped("_c26")}
  FROM movie_feed
)
SELECT src_file, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE shifted) AS n_shifted,
       COUNT(*) FILTER (WHERE shifted) / COUNT(*) AS share
FROM (
  SELECT *, (_c24 IS NOT NULL OR _c25 IS NOT NULL OR _c26 IS NOT NULL
             OR coalesce(regexp_matches(revenue, '\\p{{Nd}}{{2}}/\\p{{Nd}}{{2}}/\\p{{Nd}}{{4}}'), false)
             OR (id IS NOT NULL AND NOT regexp_full_match(id, '[0-9]+'))) AS shifted
  FROM lines
) GROUP BY src_file HAVING COUNT(*) FILTER (WHERE shifted) > 0
"""

FEED_COLUMN_PROFILE_SQL = (
    "WITH lines AS (SELECT DISTINCT src_file, src_row, " + ", ".join(LOAD_COLUMNS) + " FROM movie_feed)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"COUNT(*) FILTER (WHERE {c} IN ({', '.join(chr(39) + t + chr(39) for t in MISSING_TOKENS)})) AS n_token, "
        f"COUNT(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({', '.join(chr(39) + t + chr(39) for t in MISSING_TOKENS)})) "
        f"AS n_distinct, CAST(max(length({c})) AS INTEGER) AS max_chars FROM lines"
        for c in LOAD_COLUMNS
    )
)

EXPORT_DAY_COUNTS_SQL = f"""
SELECT CAST(regexp_extract(src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS export_date,
       COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE CAST(landed_at AS DATE) >
                        CAST(regexp_extract(src_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) + 1) AS n_late,
       COUNT(*) FILTER (WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9]+')) AS n_bad_id
FROM ({FEED_LINES_SQL}) GROUP BY 1
"""

NEW_IDS_PER_DAY_SQL = f"""
SELECT CAST(first_landed AS DATE) AS landing_day, COUNT(*) AS n_new_ids FROM (
  SELECT {_ID_KEY_SQL} AS k, min(landed_at) AS first_landed
  FROM ({FEED_LINES_SQL}) WHERE regexp_full_match(id, '[0-9]+') GROUP BY 1
) GROUP BY 1
"""

_STEPS_SQL = ", ".join(f"({i + 1}, '{name}')" for i, name in enumerate(("read", *REJECT_STEPS)))

LOAD_LOSS_FUNNEL_SQL = f"""
WITH rejects AS ({MOVIE_REJECTS_SQL}),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT src_file, src_row FROM movie_feed)),
steps AS (SELECT * FROM (VALUES {_STEPS_SQL}) AS t(step_no, step)),
removed AS (
  SELECT s.step_no, s.step,
         CASE WHEN s.step = 'read' THEN 0 ELSE (SELECT COUNT(*) FROM rejects r WHERE r.reason = s.step) END AS rows_removed
  FROM steps s
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST((SELECT n FROM total) - SUM(rows_removed) OVER (ORDER BY step_no) AS BIGINT) AS rows_left
FROM removed ORDER BY step_no
"""


def quarantine_by_file(feed: DataFrame) -> DataFrame:
    """Per export file and reject reason, the lines the movies load sets aside or drops.

    Lets a data team route broken exports back to their source: a file with many 'bad_number' or
    'revenue_is_date' lines was probably exported with shifted columns.
    """
    rejects = movie_rejects(feed)
    return rejects.groupBy("src_file", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


QUARANTINE_BY_FILE_SQL = f"""
SELECT src_file, reason, COUNT(*) AS n_lines FROM ({MOVIE_REJECTS_SQL}) GROUP BY src_file, reason
"""
