"""A movie's collection, companies, countries and languages as one bridge table, and what it tells.

Each of the four columns is loaded on its own, by the rules of the genres load: the first line of an id
whose cell is usable decides, and a cell that cannot be stored sets the movie aside for that kind only.
All four come from one scan of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.missing import nullify_columns
from marquee.functions.money import strip_currency
from marquee.functions.patterns import id_key, id_number, is_ascii_digits
from marquee.functions.records import RecordSchema, parsed_records
from marquee.operators.ordering import first_per_key
from marquee.plans.loads import LoadResult
from marquee.sources.feed import FEED_ORDER
from marquee.sources.tables import computed_once

INT_MAX = 2147483647
DETAILS = (
    RecordSchema("collection", "belongs_to_collection", "id", is_list=False),
    RecordSchema("company", "production_companies", "id"),
    RecordSchema("country", "production_countries", "iso_3166_1"),
    RecordSchema("language", "spoken_languages", "iso_639_1"),
)


def details_load(feed: DataFrame, order=FEED_ORDER, schemas=DETAILS) -> LoadResult:
    """The bridge table ``kind``, ``code``, ``name``, ``id_movies``, and the cells set aside.

    ``rejects`` has the line's key, ``kind``, ``id`` and ``reason``. Rows may name movies that the movies
    table lacks.
    """
    columns = ("id", *[schema.column for schema in schemas])
    lines = nullify_columns(feed.select(*order, *columns), columns).where(is_ascii_digits(F.col("id")))
    cells = lines.select(*order, "id", F.inline(F.array(*[
        F.struct(F.lit(schema.kind).alias("kind"), F.col(schema.column).alias("cell")) for schema in schemas])))
    usable = cells.where(F.col("cell").isNotNull() & (F.col("cell") != "[]")).withColumn("_id_key", id_key(F.col("id")))
    deciding = first_per_key(usable, ["kind", "_id_key"], order)
    movie = id_number(F.col("id"))
    judged = computed_once(
        deciding.withColumn("parsed", parsed_records(F.col("kind"), F.col("cell"), schemas)).select(
            *order, "kind", "id", "parsed.records",
            F.coalesce("parsed.error", F.when(movie.isNull() | (movie > INT_MAX), "id_out_of_range")).alias("reason")),
        "detail-cells")
    table = judged.where("reason IS NULL").select("kind", F.inline("records"), movie.cast("int").alias("id_movies"))
    rejects = judged.where("reason IS NOT NULL").select(*order, "kind", "id", "reason")
    return LoadResult(table.select("kind", "code", "name", "id_movies"), lambda: rejects)


def franchise_sequels(movies: DataFrame, details: DataFrame) -> DataFrame:
    """Each film of a collection beside the one released before it (ties: the smaller id).

    Films without a calendar date in ``release_date`` are left out. ``profit_change`` and
    ``rating_change`` are null for the first film of a collection.
    """
    day = F.regexp_extract("release_date", r"([0-9]{2}/[0-9]{2}/[0-9]{4})", 1)
    films = movies.select(
        "id_movies", "title", F.try_to_date(day, "dd/MM/yyyy").alias("released"),
        strip_currency(F.col("lucro")).try_cast("decimal(38,2)").alias("profit"), F.col("vote_average").cast("double").alias("rating"))
    codes = details.where("kind = 'collection'").select(F.col("code").alias("collection_code"), "id_movies")
    in_order = Window.partitionBy("collection_code").orderBy("released", "id_movies")
    return films.where("released IS NOT NULL").join(codes, "id_movies").select(
        "collection_code", "id_movies", "title", "released", F.row_number().over(in_order).alias("film_no"), "profit",
        (F.col("profit") - F.lag("profit").over(in_order)).cast("decimal(38,2)").alias("profit_change"),
        F.round(F.col("rating") - F.lag("rating").over(in_order), 4).alias("rating_change"))
