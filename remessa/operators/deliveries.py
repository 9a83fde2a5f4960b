"""Analyses of delivered extract files: re-sends, lateness, control totals and load status.

The manifest has one row per delivery and the per-file results have one row
per file, so per-file tables are broadcast (bounded by the manifest size) and
the lines are only ever scanned, filtered and aggregated map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.functions import parsing as P
from remessa.session import bounded_broadcast, shared_dir
from remessa.sources import extract as X


def latest_delivery_per_file(files: DataFrame) -> DataFrame:
    """Per file name: the current delivery (latest arrival, ties to the larger id) and the count."""
    order = F.struct("received_at", "file_id")
    cur = F.max_by(F.struct("file_id", "received_at", "business_date"), order)
    return (files.groupBy("file_name")
            .agg(cur.alias("cur"), F.count(F.lit(1)).alias("deliveries"))
            .select("file_name", "cur.file_id", "cur.received_at", "cur.business_date", "deliveries"))


def lag_hours():
    """Hours from midnight of the business date to the arrival, fractional."""
    return F.expr("timestampdiff(MICROSECOND, CAST(business_date AS TIMESTAMP_NTZ), received_at)") \
        / F.lit(3_600_000_000.0)


def file_arrival_lag(files: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per sender and business month: deliveries, late deliveries, mean and max lag in hours."""
    lag = lag_hours()
    return (files.groupBy("sender", F.trunc("business_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(lag > late_hours).alias("late_files"),
                 F.avg(lag).alias("mean_lag_hours"),
                 F.max(lag).alias("max_lag_hours")))


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Data lines per file (non-empty lines after the header, repeats counted)."""
    return X.data_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_rows"))


def control_total_reconcile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery: declared and actual data lines, and whether they match."""
    counts = bounded_broadcast(data_line_counts(lines), rows=files.count())
    out = files.join(counts, "file_id", "left")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    return out.select("file_id", "file_name", "declared_rows", actual.alias("actual_rows"),
                      F.when(F.col("declared_rows").isNotNull(),
                             F.col("declared_rows") == actual).alias("matches"))


def late_rows_by_file(files: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Per delivery: data lines, lines dated more than ``days`` before the business date, bad dates."""
    bound = files.count()
    text = F.col(S.DATE_COLUMN)
    parsed = P.to_midnight(text).cast("date")
    biz = bounded_broadcast(files.select("file_id", "business_date"), rows=bound)
    per_line = X.bind_fields(lines, bound).select("file_id", text).join(biz, "file_id", "left")
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(parsed < F.date_sub("business_date", days)).alias("late_rows"),
        F.count_if(text.isNotNull() & parsed.isNull()).alias("unparsed_dates"))
    per_file = bounded_broadcast(per_file, rows=bound)
    zero = F.lit(0).cast("bigint")
    return files.select("file_id").join(per_file, "file_id", "left").select(
        "file_id", *[F.coalesce(c, zero).alias(c) for c in ("data_rows", "late_rows", "unparsed_dates")])


def header_schema_drift(files: DataFrame, lines: DataFrame,
                        declared: list[str] = S.EXTRACT_HEADER) -> DataFrame:
    """Deliveries whose header names differ from the declared list: missing, extra, reordered."""
    heads = bounded_broadcast(X.header_map(lines).select("file_id", "names"), rows=files.count())
    decl = F.array(*[F.lit(h) for h in declared])
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    out = files.select("file_id", "file_name").join(heads, "file_id", "left").withColumn("n", names)
    shared_in_header = F.filter("n", lambda x: F.array_contains(decl, x))
    shared_in_declared = F.filter(decl, lambda x: F.array_contains(F.col("n"), x))
    return (out.where(F.col("n") != decl)
            .select("file_id", "file_name",
                    F.filter(decl, lambda x: ~F.array_contains(F.col("n"), x)).alias("missing"),
                    F.filter("n", lambda x: ~F.array_contains(decl, x)).alias("extra"),
                    (shared_in_header != shared_in_declared).alias("reordered")))


def file_load_status(files: DataFrame, status: DataFrame) -> DataFrame:
    """Per delivery: loaded or rejected by the ingest, rows loaded and the reason.

    A delivery with no lines at all has no header and is rejected for its
    first missing column.
    """
    st = bounded_broadcast(status, rows=files.count())
    out = files.select("file_id", "file_name").join(st, "file_id", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("rejected").isNull(),
                                                F.lit(f"missing column {S.EXTRACT_HEADER[0]}")))
    return out.select(
        "file_id", "file_name",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(reason.isNull(), F.coalesce("data_lines", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("rows_loaded"),
        reason.alias("reason"))


def rejection_rate_by_sender(files: DataFrame, load_status: DataFrame) -> DataFrame:
    """Per sender: deliveries, rejected deliveries and the rejected share."""
    st = bounded_broadcast(load_status.select("file_id", "status"), rows=files.count())
    return (files.join(st, "file_id", "left").groupBy("sender")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("status") == "rejected").alias("rejected_files"))
            .withColumn("rejected_share", F.col("rejected_files") / F.col("files")))


def quarantine_lines(typed: DataFrame) -> DataFrame:
    """Data lines that break a parsing rule, with their text and the first rule broken.

    Lines of files whose header lacks a declared column are not judged.
    """
    return (typed.where(F.col("problem").isNotNull() & (F.size("missing") == 0))
            .select("file_id", "line_no", "line", "problem"))


def current_deliveries(files: DataFrame, status: DataFrame) -> DataFrame:
    """Per file name, the latest accepted delivery (ties to the larger id)."""
    accepted = files.join(bounded_broadcast(status.where(~F.col("rejected")).select("file_id"),
                                            rows=files.count()), "file_id", "left_semi")
    return (accepted.groupBy("file_name")
            .agg(F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id")))


def reporting_development(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per line of business, month of movement and delay: premium and claims, and both to date.

    The delay is the number of calendar months from the movement to the business date
    of the file that reports it. Rows without a date, or dated after their file's
    month, are left out. Running totals are taken over the sums, one row per delay.
    """
    reported = bounded_broadcast(files.select("file_id", "business_date"), rows=files.count())

    def months(day: str) -> Column:
        return F.year(day) * 12 + F.month(day)

    delay = months("business_date") - months(S.DATE_COLUMN)
    sums = (rows.join(reported, "file_id").where(delay >= 0)
            .groupBy("cod_ra", F.trunc(S.DATE_COLUMN, "month").alias("movement_month"), delay.alias("delay_months"))
            .agg(F.coalesce(F.sum("vlr_premio_cobra"), F.lit(0.0)).alias("premium"),
                 F.coalesce(F.sum("vlr_sinistro_pag"), F.lit(0.0)).alias("claims_paid")))
    to_date = (Window.partitionBy("cod_ra", "movement_month").orderBy("delay_months")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sums.select("*", F.sum("premium").over(to_date).alias("cumulative_premium"),
                       F.sum("claims_paid").over(to_date).alias("cumulative_claims_paid"))


def expected_final_premium(development: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Premium to date of each line and month, what it should grow to, and the share reached.

    ``development`` is the result of ``reporting_development``; ``first`` and ``last`` are
    the months of the earliest and latest file. From one delay to the next a line's premium
    grows as it did, in total, over the months for which both delays are known. Recent
    months grow on like this up to the delay that the first month has reached.
    """
    horizon = (last.year - first.year) * 12 + last.month - first.month
    known = F.months_between(F.lit(last), "movement_month").cast("int")
    reported = (development.where(F.col("movement_month").between(first, last))
                .groupBy("cod_ra", "movement_month")
                .agg(F.map_from_entries(F.collect_list(F.struct("delay_months", "premium"))).alias("premiums")))
    # One row per line and month, with the premium to date at each known delay.
    to_date = F.transform(F.sequence(F.lit(0), known), lambda delay: F.aggregate(
        F.sequence(F.lit(0), delay), F.lit(0.0), lambda total, d: total + F.coalesce(F.try_element_at("premiums", d), F.lit(0.0))))
    months = reported.select("cod_ra", "movement_month", to_date.alias("to_date"))
    steps = (months.select("cod_ra", F.posexplode(F.arrays_zip(F.slice("to_date", F.lit(2), F.size("to_date")).alias("later"), F.col("to_date").alias("sooner"))))
             .where("col.later IS NOT NULL").groupBy("cod_ra", "pos").agg(F.sum("col.later").alias("later"), F.sum("col.sooner").alias("sooner"))
             .select("cod_ra", "pos", F.when(F.col("sooner") == 0, 1.0).otherwise(F.try_divide("later", "sooner")).alias("growth")))
    growth = steps.groupBy(F.col("cod_ra").alias("line")).agg(F.map_from_entries(F.collect_list(F.struct("pos", "growth"))).alias("growth"))
    reached = F.size("to_date") - 1
    rest = F.filter(F.sequence(F.lit(0), F.lit(horizon)), lambda d: (d >= reached) & (d < horizon))
    grown = F.aggregate(rest, F.element_at("to_date", -1), lambda total, d: total * F.coalesce(F.try_element_at("growth", d), F.lit(1.0)))
    return (months.join(growth, F.col("cod_ra").eqNullSafe(F.col("line")), "left")
            .select("cod_ra", "movement_month", F.element_at("to_date", -1).alias("premium_to_date"), grown.alias("expected_premium"))
            .withColumn("completeness", F.when(F.col("expected_premium") != 0, F.col("premium_to_date") / F.col("expected_premium"))))


def deliveries_to_recover(files: DataFrame, status: DataFrame) -> DataFrame:
    """The latest delivery of each file name of which no delivery was accepted (ties to the larger id)."""
    judged = files.join(bounded_broadcast(status.select("file_id", "rejected"), rows=files.count()), "file_id")
    return (judged.groupBy("file_name")
            .agg(F.every("rejected").alias("lost"), F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id"))
            .where("lost").select("file_id"))


def loads_by_file(typed: DataFrame, status: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file name: rows expected in and found in ``stored``, those missing and those too many.

    ``typed`` holds the typed lines of all deliveries. A row counts for a file if no other
    file has it; equal rows of all files and of the table are counted in one aggregate.
    """
    judged = bounded_broadcast(files.join(status.select("file_id", "rejected"), "file_id")
                               .select("file_id", "file_name", (~F.col("rejected")).cast("int").alias("expected")))
    sent = (typed.where(F.col("fatal").isNull() & (F.size("missing") == 0)).join(judged, "file_id")
            .select(*S.RAW_COLUMNS, "file_name", "expected", F.lit(0).alias("stored")))
    found = stored.select(*S.RAW_COLUMNS, F.lit(None).cast("string").alias("file_name"), F.lit(0).alias("expected"), F.lit(1).alias("stored"))
    rows = (sent.unionByName(found).groupBy(*S.RAW_COLUMNS)
            .agg(F.min("file_name").alias("file_name"), F.max("file_name").alias("other"),
                 F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
            .where(F.col("file_name") == F.col("other")))
    gap = F.col("expected") - F.col("stored")
    sums = rows.groupBy("file_name").agg(
        F.sum("expected").alias("expected_rows"), F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(gap, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-gap, F.lit(0))).alias("surplus_rows"))
    return files.select("file_name").distinct().join(sums, "file_name", "left").fillna(0)


def closed_and_current(files: DataFrame, status: DataFrame, closed_at: str) -> DataFrame:
    """Deliveries that counted at ``closed_at`` or count now, with a flag for either (closed, current)."""
    before = files.where(F.col("received_at") < F.lit(closed_at).cast("timestamp_ntz"))
    then = current_deliveries(before, status).select("file_id", F.lit(True).alias("closed"), F.lit(False).alias("current"))
    now = current_deliveries(files, status).select("file_id", F.lit(False), F.lit(True))
    return then.union(now).groupBy("file_id").agg(F.max("closed").alias("closed"), F.max("current").alias("current"))


def restated_totals(rows: DataFrame, states: DataFrame, period: Column) -> DataFrame:
    """Deduplicated daily totals per customer that differ between two states of the raw table.

    ``states`` flags the files of either state (closed, current). One aggregate over the
    report columns removes repeats in both states at once; days on which every kept row
    is in both states are left out. A state without rows for a day has NULL totals.
    """
    flags = bounded_broadcast(states, rows=states.count())
    kept = (rows.where(F.col("cod").isNotNull() & period).join(flags, "file_id")
            .groupBy(*S.REPORT_COLUMNS).agg(F.max("closed").alias("closed"), F.max("current").alias("current")))

    def total(state: str, amount: str) -> Column:
        found = F.coalesce(F.sum(F.when(F.col(state), F.col(amount))), F.lit(0.0))
        return F.when(F.max(state), found).alias(f"{state}_{amount}")

    totals = [total(state, amount) for state in ("closed", "current") for amount in S.AMOUNT_COLUMNS]
    return (kept.groupBy("cod", S.DATE_COLUMN)
            .agg(*totals, F.max(F.col("closed") != F.col("current")).alias("changed"))
            .where("changed").drop("changed"))


def resend_differences(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per later delivery and line text, how the copies differ from the file's first delivery.

    Each re-send is compared with the first delivery as multisets of data lines.
    The first delivery's line counts are paired with every later delivery of
    the same name and full-outer-joined to that delivery's counts on
    (delivery, text), so a hot file is spread by its line texts.
    """
    bound = files.count()
    shared_dir(files.sparkSession)
    first = (files.groupBy("file_name")
             .agg(F.min_by("file_id", F.struct("received_at", "file_id")).alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).drop("n"))
    pairs = (files.join(first, "file_name").where(F.col("file_id") != F.col("first_id"))
             .select("file_name", "file_id", "first_id").checkpoint())
    later = bounded_broadcast(pairs, rows=bound)
    firsts = pairs.select(F.col("first_id").alias("file_id")).distinct()

    # Only deliveries of re-sent names are counted, once: the counts serve both sides.
    involved = bounded_broadcast(pairs.select("file_id").union(firsts), rows=bound)
    counted = (X.data_lines(lines.join(involved, "file_id", "left_semi"))
               .groupBy("file_id", F.col("text").alias("line"))
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    firsts = bounded_broadcast(firsts, rows=bound)
    first_counts = (counted.join(firsts, "file_id")
                    .select(F.col("file_id").alias("first_id"), "line", F.col("n").alias("n_first")))
    expected = first_counts.join(later.select("first_id", "file_id"), "first_id") \
        .select("file_id", "line", "n_first")
    got = counted.join(later.select("file_id"), "file_id", "left_semi")
    cmp = expected.join(got, ["file_id", "line"], "full")
    n_first = F.coalesce(F.col("n_first"), F.lit(0))
    n_later = F.coalesce(F.col("n"), F.lit(0))
    names = later.select("file_id", "file_name")
    return (cmp.where(n_first != n_later).join(names, "file_id")
            .select("file_name", "file_id", "line",
                    F.when(n_later > n_first, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
                    F.abs(n_later - n_first).cast("bigint").alias("copies")))


def daily_load_summary(files: DataFrame, load_status: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per business date: deliveries, loaded and rejected ones, rows loaded, late deliveries.

    The daily control report of the batch: what arrived for each reporting day
    and how much of it reached the raw table.
    """
    st = bounded_broadcast(load_status.select("file_id", "status", "rows_loaded"), rows=files.count())
    return (files.join(st, "file_id", "left").groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("status") == "loaded").alias("loaded"),
                 F.count_if(F.col("status") == "rejected").alias("rejected"),
                 F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
                 F.count_if(lag_hours() > late_hours).alias("late_deliveries")))


def rejection_reasons(files: DataFrame, status: DataFrame) -> DataFrame:
    """Per rejection reason: rejected deliveries, distinct senders and data lines held back.

    Reasons come from the load status of every delivery, so a delivery without
    any line counts under its missing-column reason with no lines held back.
    """
    bound = files.count()
    load = file_load_status(files, status).where(F.col("status") == "rejected").select("file_id", "reason")
    held = bounded_broadcast(status.select("file_id", "data_lines"), rows=bound)
    return (files.select("file_id", "sender").join(bounded_broadcast(load, rows=bound), "file_id")
            .join(held, "file_id", "left").groupBy("reason")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("sender").alias("senders"),
                 F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("lines_held_back")))


def missing_deliveries(files: DataFrame) -> DataFrame:
    """Per sender, each unbroken run of days without a file between its first and the last business date."""
    last_day = files.agg(F.max("business_date").alias("last_day"))
    days = files.select("sender", "business_date").distinct()
    # The day after the last one closes the final gap.
    after = days.select("sender").distinct().join(F.broadcast(last_day)).select("sender", F.date_add("last_day", 1))  # one row
    order = Window.partitionBy("sender").orderBy("business_date")
    gap = F.datediff("business_date", "before") - 1
    return (days.union(after).withColumn("before", F.lag("business_date").over(order)).where(gap > 0)
            .select("sender", F.date_add("before", 1).alias("gap_start"), F.date_sub("business_date", 1).alias("gap_end"),
                    gap.cast("bigint").alias("days")))


def multiset_difference(stored: DataFrame, ingested: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows that one side holds more often than the other, with the side and the surplus."""
    signed = stored.select(*columns, F.lit(1).alias("n")).union(ingested.select(*columns, F.lit(-1)))
    return (signed.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")
            .select(*columns, F.when(F.col("n") > 0, "stored").otherwise("ingest").alias("side"), F.abs("n").alias("copies")))


def sender_quality_trend(files: DataFrame, lines: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per sender and week of arrival: deliveries, rejected and late ones, quarantined lines.

    Week is the Monday of the week of received_at. Headers are read and written
    first; lines are then parsed once, and each line's problem flag is counted per
    file map-side. As in the ingest, a file with a complete header and no data lines
    is accepted, and one without a header is rejected.
    """
    bound = files.count()
    shared_dir(lines.sparkSession)
    heads = X.header_map(lines).checkpoint()
    typed = X.typed_lines(lines, bound, heads=heads)
    per_file = typed.groupBy("file_id").agg(
        F.count_if(F.col("problem").isNotNull() & (F.size("missing") == 0)).alias("quarantined"),
        F.max(F.col("fatal").isNotNull()).alias("fatal"))
    per_file = bounded_broadcast(per_file, rows=bound)
    week = F.date_trunc("week", F.col("received_at")).cast("date")
    complete = bounded_broadcast(heads.select("file_id", (F.size("missing") == 0).alias("complete")), rows=bound)
    rejected = ~F.coalesce("complete", F.lit(False)) | F.coalesce("fatal", F.lit(False))
    return (files.join(per_file, "file_id", "left").join(complete, "file_id", "left")
            .groupBy("sender", week.alias("week"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(rejected).alias("rejected"),
                 F.count_if(lag_hours() > late_hours).alias("late"),
                 F.coalesce(F.sum("quarantined"), F.lit(0)).cast("bigint").alias("quarantined_lines")))
