"""Removing lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.storage import stored
from avimap.sources.tables import read_table

BOILERPLATE_RATIO = 0.002
LEAST_PAGES = 3


def boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """Lines on more than ``ratio`` of their site's pages: (site, lines as sorted hashes).

    A page counts once for a line, however often it has it, and pages with equal
    texts count as one: copies of an article do not make its lines boilerplate.
    A site keeps at most 1 / ratio times the lines of an average page.
    """
    pages = docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.split("text", "\n").alias("lines"))
    totals = pages.groupBy(F.col("site").alias("of")).agg(F.count_distinct("page").alias("pages"))
    found = (
        pages.select("site", "page", F.explode(_hashes("lines", distinct=True)).alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_pages)
    )
    return (
        found.join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("n") > F.col("pages") * ratio)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )


def _hashes(lines: str, distinct: bool = False) -> F.Column:
    """Hashes of the lines that hold more than white space."""
    full = F.filter(lines, lambda x: F.trim(x) != "")
    hashed = F.transform(full, lambda x: F.xxhash64(F.trim(x)))
    return F.array_distinct(hashed) if distinct else hashed


def drop_boilerplate(docs: DataFrame, site: str = "source", **limits: float) -> DataFrame:
    """Remove boilerplate lines from every text; all other columns and all rows stay.

    Adds n_lines and n_dropped.  Lines are compared without outer spaces; blank
    lines stay.  Null sites form one site; a null text stays null, with no lines.
    """
    drop = stored(boilerplate_lines(docs, site, **limits), "boilerplate-lines")
    drop = drop.select(F.col("site").alias("_site"), F.col("boilerplate").alias("_boilerplate"))
    lines = F.split("text", "\n")
    kept = F.filter(
        lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_boilerplate", F.xxhash64(F.trim(x)))
    )
    joined = docs.join(drop, docs[site].eqNullSafe(drop["_site"]), "left")
    touched = F.col("_boilerplate").isNotNull()
    return (
        joined.withColumn("_kept", F.when(touched, kept).otherwise(lines))
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("n_dropped", F.col("n_lines") - F.coalesce(F.size("_kept"), F.lit(0)))
        .withColumn("text", F.array_join("_kept", "\n"))
        .drop("_site", "_boilerplate", "_kept")
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines its source repeats on many documents."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))
