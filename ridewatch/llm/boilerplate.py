"""Lines that a site repeats on many of its pages: menus, notices, licence lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import lookup, packed, stored, unpacked

#: A line is boilerplate on more than this share of its site's pages.
RATIO = 0.02
#: Fewer pages than this never make a line boilerplate, however small the site.
LEAST_PAGES = 5


def _keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.xxhash64(F.trim(line)))


def drop_boilerplate(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    ratio: float = RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """Remove from each text the lines that its site shows on more than ``ratio`` of its pages.

    Lines are compared without surrounding blanks; a line counts once a page, and
    pages of one text count as one page: the content of a page that is copied
    often is no boilerplate. All rows stay, with their columns, the shortened
    text, and ``lines`` and ``lines_removed`` (which replace columns of those
    names). Empty lines stay. A null text stays null with no lines; rows without a
    site form one site. Repeated rows are copies of one page.

    A site of a few pages would show every line on more than ``ratio`` of them, so a
    line also has to be on ``least_pages`` different pages. Smaller sites keep all their lines.

    Counts are summed before they are shuffled. On a site with k lines a page at
    most k / ratio lines can pass, so each site's list is short; the lists are
    broadcast while they are few and joined by a shuffle beyond that.
    """
    pages = packed(docs, site=F.col(site_col), text=F.col(text_col))
    page = F.xxhash64("text").alias("page")
    total = pages.select("site", page).groupBy("site").agg(F.count_distinct("page").alias("pages"))
    blank = F.xxhash64(F.lit(""))
    counts = (
        pages.select("site", page, F.explode(_keys(F.col("text"))).alias("line"))
        .where(F.col("line") != blank)
        .groupBy("site", "line")
        .agg(F.count_distinct("page").alias("seen"))
        .where(F.col("seen") >= least_pages)
    )
    common = counts.alias("c").join(total.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
    common = common.where(F.col("seen") > ratio * F.col("pages"))
    lists = common.groupBy("c.site").agg(F.collect_list("line").alias("common"))
    lists = lookup(stored(lists.select(F.col("site").alias("of"), "common"), "site-lines"), 100_000)

    found = pages.join(lists, F.col("site").eqNullSafe(F.col("of")), "left")
    lines = F.split("text", "\n")
    keep = F.filter(lines, lambda line: ~F.array_contains("common", F.xxhash64(F.trim(line))))
    found = found.withColumn("kept", F.when(F.col("common").isNull(), lines).otherwise(keep))
    return unpacked(
        found,
        docs.columns,
        **{
            text_col: F.array_join("kept", "\n"),
            "lines": F.coalesce(F.size(lines), F.lit(0)),
            "lines_removed": F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)),
        },
    )
