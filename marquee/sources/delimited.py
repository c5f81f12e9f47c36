"""Reading landed export objects: semicolon-delimited text with a header line.

The reader uses Spark's CSV source with an explicit all-string schema of fields by position: double
quotes may wrap ';', line breaks and doubled quotes, blank lines are skipped and the last line break is
optional. Each file's first record names its fields, so files with different column orders are read in
one job. ``multiLine`` keeps quoted line breaks inside a record, which makes each object one task. Records
keep their object and line order as ``record_no``.

Records with more fields than the header are not returned; :func:`read_landed` lists them in a
side output. Spark pads short records and flags both short and long ones as malformed, so the
raw text of malformed records is split on delimiters outside quotes to tell them apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.missing import nullify_columns
from marquee.sources.feed import EXPORT_COLUMNS

# A quoted field; written so the pattern repeats once per doubled quote, not once per character
# (Java's regex engine recurses per repetition, and fields can be thousands of characters long).
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'

MAX_FIELDS = 64


@dataclass
class ParsedObjects:
    records: DataFrame  # object_key, record_no, one string column per header field
    rejected: DataFrame  # object_key, record_no, n_fields, raw record text


def read_delimited(spark: SparkSession, path: str, columns=EXPORT_COLUMNS, sep: str = ";",
                   group_col: str | None = None) -> ParsedObjects:
    """Parse delimited text files under ``path``, finding ``columns`` by each file's header.

    Blank header fields are called ``_c<position>``, and columns that a header lacks are null. Records are
    numbered from 1 per file, or per value of ``group_col`` (a partition column of the layout) when given.
    Records with more fields than their header go to ``rejected``. Fields beyond ``MAX_FIELDS`` are not read.
    """
    width = max(MAX_FIELDS, len(columns))
    fields = [f"_f{i}" for i in range(width)]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*fields, "_corrupt_record"]])
    if group_col:
        schema = schema.add(group_col, T.StringType())  # else a key such as 0012 would be read as a number
    raw = (
        spark.read.schema(schema)
        .options(
            sep=sep, header=False, multiLine=True, quote='"', escape='"',
            mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record",
            nullValue="\u0000",
        )
        .csv(path)
    )
    unquoted = F.regexp_replace(F.regexp_replace("_corrupt_record", _QUOTED_FIELD, ""), r"[\r\n]+\z", "")
    # A record that Spark does not flag as malformed has exactly one field per schema column.
    n_fields = F.coalesce(F.size(F.split(unquoted, rf"\Q{sep}\E", -1)), F.lit(width))
    key = group_col or "_file"
    records = raw.select(
        *([group_col] if group_col else []), F.array(*fields).alias("_values"), "_corrupt_record",
        F.when(F.col("_corrupt_record").isNull(), F.lit(width)).otherwise(n_fields).alias("n_fields"),
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos"),
    )
    in_order = Window.partitionBy(key).orderBy("_file", "_pos")
    names = F.transform(F.slice("_values", 1, F.least("n_fields", F.lit(width))),
                        lambda name, i: F.coalesce(F.nullif(name, F.lit("")), F.concat(F.lit("_c"), i.cast("string"))))
    is_header = ~F.col("_file").eqNullSafe(F.lag("_file").over(in_order))
    headed = records.withColumn("_is_header", is_header).withColumn(
        "_header", F.last(F.when(F.col("_is_header"), F.struct(names.alias("names"), "n_fields")), ignorenulls=True).over(in_order)
    ).withColumn("record_no", F.count_if(~F.col("_is_header")).over(in_order)).where(~F.col("_is_header"))
    label = [group_col] if group_col else [F.col("_file").alias("file")]
    too_long = F.col("n_fields") > F.col("_header.n_fields")
    named = headed.where(~too_long).select(*label, "record_no", *[
        F.get("_values", F.array_position("_header.names", name).cast("int") - 1).alias(name) for name in columns])
    rejected = headed.where(too_long).select(*label, "record_no", "n_fields", F.col("_corrupt_record").alias("record"))
    return ParsedObjects(records=nullify_columns(named, columns), rejected=rejected)


def read_landed(spark: SparkSession, path: str, columns=EXPORT_COLUMNS) -> ParsedObjects:
    """Parse every landed object under ``path`` (laid out as ``object_key=<key>/``)."""
    return read_delimited(spark, path, columns, group_col="object_key")


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop the columns Spark names for blank header fields (``_c<position>``), when present."""
    return df.drop(*[c for c in df.columns if c.startswith("_c") and c[2:].isdigit()])
