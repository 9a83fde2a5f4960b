"""Removal of boilerplate lines: those found on a large share of one site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remessa.session import bounded_broadcast

# Share of a site's pages above which a line is boilerplate.
RATIO = 0.05
# Standard errors by which a line's share must exceed the ratio, so that few pages prove little.
CERTAINTY = 1.96
WHITE_SPACE = " \t\n\v\f\r"


def _line_key(line: Column) -> Column:
    """A line's 64-bit key, blind to the white space around it."""
    return F.xxhash64(_bare(line))


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE))


def least_share(count: Column, total: Column) -> Column:
    """The lowest share of all pages like these that ``count`` of ``total`` are consistent with (Wilson's bound)."""
    share, spread = count / total, CERTAINTY ** 2 / total
    return (share + spread / 2 - F.sqrt(spread * (share * (1 - share) + spread / 4))) / (1 + spread)


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float = RATIO) -> DataFrame:
    """Rows ``(site, line, pages, site_pages)``: the keys of lines on too many pages of a site.

    A page counts once per line, and exact copies of a page within a site count as one
    page, so a page that was copied often is not taken for boilerplate. Blank lines are
    never boilerplate, and neither are lines on a single page. Pages without a host form
    one site. One rule holds for sites of every size: the share must exceed the ratio even
    at the lower end of what the number of pages allows to say.
    """
    filled = F.filter(F.split(F.col(text), "\n", -1), lambda line: _bare(line) != "")
    # The NULL line stands for the page itself, so one aggregate counts lines and pages.
    keys = F.concat(F.array_distinct(F.transform(filled, _line_key)), F.array(F.lit(None).cast("long")))
    counts = (pages.where(F.col(text).isNotNull())
              .select(F.col(host).alias("site"), F.xxhash64(text).alias("page"), keys.alias("lines"))
              .dropDuplicates(["site", "page"])
              .select("site", F.explode("lines").alias("line"))
              .groupBy("site", "line").count()
              .where(F.col("line").isNull() | (F.col("count") > 1)).checkpoint())
    totals = counts.where("line IS NULL").select(F.col("site").alias("of"), F.col("count").alias("site_pages"))
    return (counts.where("line IS NOT NULL").join(totals, F.col("site").eqNullSafe(F.col("of")))
            .where(least_share(F.col("count"), F.col("site_pages")) > ratio)
            .select("site", "line", F.col("count").alias("pages"), "site_pages"))


def drop_boilerplate(pages: DataFrame, host: str, text: str, ratio: float = RATIO) -> DataFrame:
    """The pages with boilerplate lines taken out of ``text``; every row and column stays.

    A text made of boilerplate only becomes empty; a missing text stays missing. The
    lines of one site are at most its mean number of lines per page over ``ratio``, so
    they travel with the site as one array; they are broadcast if measured to be small.
    """
    lines = (boilerplate_lines(pages, host, text, ratio)
             .groupBy("site").agg(F.collect_set("line").alias("lines")).checkpoint())
    lines = bounded_broadcast(lines, max_bytes=32 << 20)
    joined = pages.join(lines, pages[host].eqNullSafe(lines["site"]), "left")
    rest = F.array_join(F.filter(F.split(pages[text], "\n", -1),
                                 lambda line: ~F.array_contains(lines["lines"], _line_key(line))), "\n")
    cleaned = F.when(lines["lines"].isNull(), pages[text]).otherwise(rest)
    return joined.select(*[cleaned.alias(c) if c == text else pages[c] for c in pages.columns])
