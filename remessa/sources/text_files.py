"""Delivered extract files read straight from text, numbered line by line.

``spark.read.text`` splits large files into byte ranges read by many tasks.
Line numbers are rebuilt without gathering a file into one task: each split
keeps its rows in file order, so a line's number is its position within its
split plus the line count of the splits that start earlier in the file. Those
counts are one small aggregate (a row per file and split) joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remessa.session import bounded_broadcast, shared_dir


def text_positions(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, split and position among the lines that its task reads."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("pos"),
                    F.col("value").alias("line")))


def split_starts(raw: DataFrame) -> DataFrame:
    """Per file and split of ``text_positions``: the position of the first line, and the number of lines before it in the file.

    The counts are written to the checkpoint folder, so that the files are read for them once.
    """
    shared_dir(raw.sparkSession)
    per_split = raw.groupBy("file_path", "split").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (per_split.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .select("file_path", "split", "first_pos", "offset").checkpoint())


def numbered_lines(spark: SparkSession, path: str, raw: DataFrame | None = None, starts: DataFrame | None = None) -> DataFrame:
    """Every line of the text files under ``path`` as (file_path, line_no, line).

    ``line_no`` is 1-based within each file; a trailing carriage return stays
    in ``line`` (the extract rules drop it). ``raw`` is ``text_positions`` of the path and
    ``starts`` its ``split_starts``, when they were made before. Both must come from one
    listing of the files, as a new file would move the positions of others.
    """
    if raw is None or starts is None:
        raw = text_positions(spark, path)
        starts = split_starts(raw)
    return (raw.join(bounded_broadcast(starts), ["file_path", "split"])
            .select("file_path",
                    (F.col("pos") - F.col("first_pos") + F.col("offset") + 1).alias("line_no"),
                    "line"))


def extract_lines_from_text(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """Lines of delivered text files in the shape of ``extract_lines``.

    ``files`` is the manifest. A file below a folder ``file_id=<id>`` belongs to that
    delivery. Any other is matched by its name, which must then name one delivery only:
    a name that was sent again is refused, as its text could belong to either delivery.
    Files without a manifest row are left out. Deliveries are matched with files, not with
    their lines. The numbered lines are written to the checkpoint folder, as an ingest
    reads them several times: for headers, status and rows.
    """
    raw = text_positions(spark, path)
    starts = split_starts(raw)
    found = (starts.select("file_path").distinct()
             .withColumn("id_in_path", F.expr("try_cast(nullif(regexp_extract(file_path, '/file_id=([0-9]+)/', 1), '') AS BIGINT)"))
             .withColumn("file_name", F.url_decode(F.element_at(F.split("file_path", "/"), -1))))
    named = (files.groupBy("file_name").agg(F.min("file_id").alias("only_id"), F.count(F.lit(1)).alias("deliveries")))
    by_path = found.join(files.select(F.col("file_id").alias("id_in_path")), "id_in_path")
    by_name = found.where("id_in_path IS NULL").join(named, "file_name")
    owners = (by_path.select("file_path", F.col("id_in_path").alias("file_id"), "file_name", F.lit(1).alias("deliveries"))
              .union(by_name.select("file_path", "only_id", "file_name", "deliveries")).checkpoint())
    ambiguous = owners.where("deliveries > 1").select("file_name").distinct().limit(5).collect()
    if ambiguous:
        raise ValueError("names of several deliveries; put each file below file_id=<id>: "
                         + ", ".join(r["file_name"] for r in ambiguous))
    return (numbered_lines(spark, path, raw, starts).join(bounded_broadcast(owners.select("file_path", "file_id")), "file_path")
            .select("file_id", "line_no", "line").checkpoint())
