"""Delivered extract files: header-bound parsing, typing and whole-file rejection.

A delivered file is its rows in ``extract_lines`` (file_id, line_no, line). Line 1
is the header; later non-empty lines are data lines. Fields are bound to the
declared columns by header name, so files that reorder, drop or add columns
still load correctly.

Plan shape: the per-file header map (one small row per file) is broadcast when
its size is bounded, so the lines are parsed where they are read with no
shuffle. Whole-file rejection is a per-file aggregation of one flag per line,
combined map-side, and the accepted-file list is again broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.functions import parsing as P
from remessa.session import bounded_broadcast, spread


def _pos(column: str) -> str:
    return f"pos_{column}"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return dropped, as ``text``; ``line`` stays as delivered."""
    return lines.withColumn("text", P.strip_carriage_return(F.col("line")))


def parse_input(lines: DataFrame) -> DataFrame:
    """The delivered lines, spread over all cores when the table is held in few splits."""
    return spread(lines)


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header."""
    return clean_lines(lines).where((F.col("line_no") > 1) & (F.col("text") != ""))


def header_names(text: Column) -> Column:
    """Header names of a header line, without the empty field after the trailing separator."""
    fields = P.split_fields(text)
    return F.when(F.element_at(fields, -1) == "", F.slice(fields, 1, F.size(fields) - 1)) \
        .otherwise(fields)


def header_map(lines: DataFrame) -> DataFrame:
    """One row per file: header names, field count and the position of each declared column.

    ``pos_<column>`` is the 1-based field position of the declared column, 0 when
    the header lacks it; ``missing`` lists the declared header names absent.
    """
    heads = clean_lines(lines).where(F.col("line_no") == 1)
    names = header_names(F.col("text"))
    cols = [F.col("file_id"), names.alias("names"),
            F.size(P.split_fields(F.col("text"))).alias("header_width")]
    out = heads.select(*cols)
    out = out.select(
        "file_id", "names", "header_width",
        *[F.array_position("names", F.lit(h)).cast("int").alias(_pos(c))
          for h, c in S.HEADER_TO_COLUMN.items()])
    missing = F.filter(
        F.array(*[F.when(F.col(_pos(c)) == 0, F.lit(h)) for h, c in S.HEADER_TO_COLUMN.items()]),
        lambda x: x.isNotNull())
    return out.withColumn("missing", missing)


def bind_fields(lines: DataFrame, file_bound: int | None = None, spread_input: bool = True,
                heads: DataFrame | None = None) -> DataFrame:
    """Data lines with their fields bound to the eleven declared columns as text.

    Output: file_id, line_no, line (as delivered), field_count, header_width,
    missing (declared names absent from the header) and one string column per
    raw column, NULL tokens already NULL. ``file_bound`` is a known upper bound
    on the number of files, used to decide the broadcast of the header map.
    ``spread_input`` spreads a scan held in few splits; pass False when
    ``lines`` is already spread or is not a plain scan. ``heads`` is the header map
    of the lines, when it was written before.
    """
    heads = (header_map(lines) if heads is None else heads).drop("names")
    # Missing-value texts are dropped, and positions of absent columns are NULL, before the join: tests on
    # every column after it would make the generated method too long for the JVM to compile.
    heads = bounded_broadcast(heads.withColumns({_pos(c): F.nullif(_pos(c), F.lit(0)) for c in S.RAW_COLUMNS}), rows=file_bound)
    source = parse_input(lines) if spread_input else lines
    body = data_lines(source).withColumn("fields", F.transform(P.split_fields(F.col("text")), P.null_if_token))
    joined = body.join(heads, "file_id", "left")
    all_missing = F.array(*[F.lit(h) for h in S.EXTRACT_HEADER])
    bound = [F.try_element_at("fields", F.col(_pos(c))).alias(c) for c in S.RAW_COLUMNS]
    return joined.select(
        "file_id", "line_no", "line",
        F.size("fields").alias("field_count"),
        "header_width",
        F.coalesce(F.col("missing"), all_missing).alias("missing"),
        *bound)


def parse_fields(lines: DataFrame, file_bound: int | None = None) -> DataFrame:
    """Every data line of every file as untyped text columns bound by header name."""
    return bind_fields(lines, file_bound).select("file_id", "line_no", *S.RAW_COLUMNS)


def _first_problem(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, name in reversed(checks):
        expr = F.when(failed, F.lit(name)) if expr is None else \
            F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def type_fields(bound: DataFrame) -> DataFrame:
    """Typed raw columns plus the rule each line breaks.

    ``fatal`` names the first broken rule that rejects the whole file (too many
    fields, a code or count that is not a whole number, an amount that is not a
    number, a status code over six characters); ``problem`` is the same but
    also names a date that is present yet not a real year-month-day date, which
    only nulls the date.

    Typing and checking are two projections: each typed value is computed once
    and the checks compare columns, instead of re-running the typing rules
    inside every check.
    """
    typed = {c: P.to_integer(F.col(c)) for c in S.INTEGER_COLUMNS}
    typed.update({c: P.to_amount(F.col(c)) for c in S.AMOUNT_COLUMNS})
    typed[S.DATE_COLUMN] = P.to_midnight(F.col(S.DATE_COLUMN))
    typed[S.STATUS_CODE_COLUMN] = F.col(S.STATUS_CODE_COLUMN)
    step = bound.select(
        "file_id", "line_no", "line", "missing", "field_count", "header_width",
        *[F.col(c).alias(f"text_{c}") for c in S.RAW_COLUMNS],
        *[typed[c].alias(c) for c in S.RAW_COLUMNS])

    def failed(c: str) -> Column:
        return F.col(f"text_{c}").isNotNull() & F.col(c).isNull()

    fatal_checks: list[tuple[Column, str]] = [
        (F.col("field_count") > F.col("header_width"), "more fields than the header")]
    fatal_checks += [(failed(c), f"{c} is not a whole number") for c in S.INTEGER_COLUMNS]
    fatal_checks += [(failed(c), f"{c} is not a number") for c in S.AMOUNT_COLUMNS]
    fatal_checks.append((F.char_length(S.STATUS_CODE_COLUMN) > S.STATUS_CODE_MAX_CHARS,
                         f"{S.STATUS_CODE_COLUMN} over {S.STATUS_CODE_MAX_CHARS} characters"))
    fatal = _first_problem(fatal_checks)
    date_problem = F.when(failed(S.DATE_COLUMN), F.lit(f"{S.DATE_COLUMN} is not a year-month-day date"))
    return (step.select("file_id", "line_no", "line", "missing", *S.RAW_COLUMNS,
                        f"text_{S.DATE_COLUMN}", fatal.alias("fatal"))
            .select("file_id", "line_no", "line", "missing", *S.RAW_COLUMNS, "fatal",
                    F.coalesce(F.col("fatal"), date_problem).alias("problem")))


def typed_lines(lines: DataFrame, file_bound: int | None = None, spread_input: bool = True,
                heads: DataFrame | None = None) -> DataFrame:
    return type_fields(bind_fields(lines, file_bound, spread_input, heads))


def file_status(typed: DataFrame) -> DataFrame:
    """Per file seen in the lines: rejected flag, reason and data line count.

    One flag per line is combined map-side, so even a file holding a large share
    of all lines adds one row per partition to the shuffle.
    """
    missing_reason = F.when(F.size("missing") > 0,
                            F.concat(F.lit("missing column "), F.element_at("missing", 1)))
    per_file = typed.groupBy("file_id").agg(
        F.first(missing_reason, ignorenulls=True).alias("missing_reason"),
        F.min_by("fatal", F.when(F.col("fatal").isNotNull(), F.col("line_no"))).alias("line_reason"),
        F.count(F.lit(1)).alias("data_lines"))
    reason = F.coalesce("missing_reason", "line_reason")
    return per_file.select("file_id", reason.alias("reason"),
                           reason.isNotNull().alias("rejected"), "data_lines")


def header_status(heads: DataFrame) -> DataFrame:
    """Per file with a header: the reason it is rejected for a missing column, else NULL."""
    return heads.select(
        "file_id",
        F.when(F.size("missing") > 0,
               F.concat(F.lit("missing column "), F.element_at("missing", 1))).alias("reason"))


def ingest_status(lines: DataFrame, file_bound: int | None = None,
                  heads: DataFrame | None = None, typed: DataFrame | None = None) -> DataFrame:
    """Per file that has lines: file_id, reason (NULL when accepted), data_lines and rejected.

    A file with a header but no data lines is accepted with zero lines, or
    rejected when its header lacks a declared column; a file without a header
    is rejected for its first missing column. ``typed`` is ``typed_lines`` of the lines,
    when they were written before.
    """
    heads = header_map(lines) if heads is None else heads
    return judge_files(typed_lines(lines, file_bound, heads=heads) if typed is None else typed, heads)


def judge_files(typed: DataFrame, heads: DataFrame) -> DataFrame:
    """``ingest_status`` from typed lines, which may have been written before, and the header map."""
    line_status = file_status(typed)
    heads = header_status(heads)
    return (heads.join(line_status, "file_id", "full")
            .select("file_id",
                    F.coalesce(heads["reason"], line_status["reason"]).alias("reason"),
                    F.coalesce("data_lines", F.lit(0)).alias("data_lines"))
            .withColumn("rejected", F.col("reason").isNotNull()))


def status_of_files(file_ids: DataFrame, status: DataFrame) -> DataFrame:
    """``status`` for every listed file; a file without any line has no header
    and is rejected for its first missing column."""
    no_lines = F.lit(f"missing column {S.EXTRACT_HEADER[0]}")
    return (file_ids.select("file_id").join(status, "file_id", "left")
            .select("file_id",
                    F.when(F.col("rejected").isNull(), no_lines).otherwise(F.col("reason")).alias("reason"),
                    F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    F.coalesce("rejected", F.lit(True)).alias("rejected")))


def accepted_rows(lines: DataFrame, status: DataFrame, file_bound: int | None = None,
                  heads: DataFrame | None = None, in_order: bool = False, typed: bool = False) -> DataFrame:
    """Typed rows (file_id, line_no, raw columns) of the files ``status`` accepts.

    Pass a materialised status (for example a published one) so the lines are
    not parsed a second time to decide which files to keep.
    """
    return rows_of_files(lines, status.where(~F.col("rejected")), file_bound, heads, in_order, typed)


def rows_of_files(lines: DataFrame, files: DataFrame, file_bound: int | None = None,
                  heads: DataFrame | None = None, in_order: bool = False, typed: bool = False) -> DataFrame:
    """Typed rows (file_id, line_no, raw columns) of the accepted files listed in ``files``.

    With ``in_order``, each partition holds a range of files and lines. The lines are dealt out
    before they are parsed, since Spark reads its input twice to find the ranges. ``typed``
    lines were typed and written before; they are only picked, and keep their columns.
    """
    listed = bounded_broadcast(files.select("file_id"), rows=file_bound)
    if typed:
        return lines.join(listed, "file_id", "left_semi")
    # Spread the plain scan first: deciding it after the join would run the join.
    kept = (lines if in_order else parse_input(lines)).join(listed, "file_id", "left_semi")
    if in_order:
        kept = kept.repartitionByRange("file_id", "line_no")
    return typed_lines(kept, file_bound, spread_input=False, heads=heads).select("file_id", "line_no", *S.RAW_COLUMNS)


def ingest_lines(lines: DataFrame, file_bound: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows of accepted files and the per-file status, as two lazy plans.

    Returns ``(rows, status)``: rows are file_id, line_no and the raw columns for
    every data line of files that break no rule; status is ``ingest_status``.
    """
    status = ingest_status(lines, file_bound)
    return accepted_rows(lines, status, file_bound), status


# Largest id list pushed into the scan as an IN filter; longer lists use a join.
MAX_PUSHED_IDS = 10_000


def lines_of_files(lines: DataFrame, file_ids: DataFrame, bound: int) -> DataFrame:
    """The lines of the files listed in ``file_ids`` (one ``file_id`` column).

    A short list (a micro-batch or one day's deliveries) is pushed into the
    Parquet scan as an IN filter, so row groups of other files are skipped
    instead of read. For a long list the scan is narrowed to the range of its ids,
    and a semi join picks the files. ``bound`` is the number of files in the list.
    """
    if bound <= MAX_PUSHED_IDS:
        ids = [r.file_id for r in file_ids.select("file_id").distinct().collect()]
        return lines.where(F.col("file_id").isin(ids))
    low, high = file_ids.agg(F.min("file_id"), F.max("file_id")).first()
    return (lines.where(F.col("file_id").between(low, high))
            .join(bounded_broadcast(file_ids.select("file_id"), rows=bound), "file_id", "left_semi"))
