"""CSV sources: the book best-seller list and staged film files.

Both are read with declared schemas (no inference pass). Text keeps its
case, blanks and Unicode; quotes are RFC 4180 style (a doubled quote inside a
quoted field).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

BESTSELLERS = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Author", T.StringType()),
    T.StructField("User Rating", T.DoubleType()),
    T.StructField("Reviews", T.IntegerType()),
    T.StructField("Price", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Genre", T.StringType()),
])


def read_bestsellers(spark: SparkSession, path: str) -> DataFrame:
    """The best-seller CSV with its header row, typed by ``BESTSELLERS``."""
    return (spark.read.schema(BESTSELLERS).options(**CSV_TEXT_OPTIONS)
            .option("header", "true").option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))


def rows_as_json(df: DataFrame) -> DataFrame:
    """Each row as a JSON object of all its columns; nulls are written as null."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("value"))


# Columns of a staged film file, in file order (files have no header).
FILM_COLUMNS = [
    ("color", "string"), ("director", "string"), ("critic_reviews", "int"), ("duration", "int"),
    ("director_likes", "int"), ("actor3_likes", "int"), ("actor2", "string"), ("actor1_likes", "int"),
    ("gross", "bigint"), ("genres", "string"), ("actor1", "string"), ("title", "string"), ("votes", "int"),
    ("cast_likes", "int"), ("actor3", "string"), ("poster_faces", "int"), ("keywords", "string"),
    ("link", "string"), ("user_reviews", "int"), ("language", "string"), ("country", "string"),
    ("rating", "string"), ("budget", "bigint"), ("year", "int"), ("actor2_likes", "int"),
    ("score", "double"), ("aspect_ratio", "double"), ("film_likes", "int"),
]
_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType()}
FILM_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in FILM_COLUMNS])


def read_staged_csv(spark: SparkSession, root: str, include_in_progress: bool = False) -> DataFrame:
    """Headerless film CSV files under ``date=YYYY-MM-DD`` folders, with ``stage_date``.

    Only finished ``*.csv`` files are read; unfinished ``.csv.inprogress``
    files are skipped unless asked for. Empty lines are skipped, and an empty
    field is null.
    """
    reader = (spark.read.schema(FILM_SCHEMA).options(**CSV_TEXT_OPTIONS)
              .option("header", "false").option("mode", "PERMISSIVE"))
    if not include_in_progress:
        reader = reader.option("pathGlobFilter", "*.csv")
    df = reader.csv(root)
    return df.select(F.col("date").cast("date").alias("stage_date"), *[n for n, _ in FILM_COLUMNS])


def genre_stats(films: DataFrame) -> DataFrame:
    """Films, mean score and total gross per genre; a film counts once per distinct genre."""
    genres = F.array_distinct(F.filter(F.transform(F.split("genres", r"\|"), lambda g: F.trim(g)),
                                       lambda g: g != ""))
    e = films.select(F.explode(genres).alias("genre"), "score", "gross")
    return e.groupBy("genre").agg(F.count(F.lit(1)).alias("films"), F.avg("score").alias("avg_score"),
                                  F.sum("gross").cast("bigint").alias("total_gross"))
