"""Lookup enrichment: attach customer names to movements.

The lookup is sized by the customer base, not by movement volume, so it is
broadcast after a measured size check and the movements are never shuffled; a
lookup above the bound is joined with its hot keys split out (see
``left_lookup``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.session import bounded_broadcast


def prepare_lookup(ref: DataFrame, key: str = "cod") -> DataFrame:
    """Lookup rows that can match: NULL keys never match, so they are dropped early."""
    return ref.where(F.col(key).isNotNull())


# A key is hot when it holds at least this share of the rows sampled.
HOT_KEY_SHARE = 0.01
# Share of rows sampled to find hot keys; the sample only names keys.
HOT_KEY_SAMPLE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE,
             fraction: float = HOT_KEY_SAMPLE, seed: int = 5) -> list:
    """Keys holding at least ``share`` of the rows, estimated from a small sample.

    At most ``1 / share`` keys can qualify, so the list is small by construction.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).count()
    total = sample.agg(F.count(F.lit(1))).scalar()
    return [r[key] for r in counts.where(F.col("count") >= F.lit(share) * total).collect()]


def left_lookup(df: DataFrame, ref: DataFrame, key: str = "cod",
                ref_rows: int | None = None, max_rows: int | None = None,
                max_bytes: int | None = None) -> DataFrame:
    """Left join every row of ``df`` to all lookup rows with its key.

    Repeated lookup keys repeat the row; unmatched rows appear once with NULL
    lookup columns. Lookup columns whose names clash with ``df`` get ``_ref``.

    A lookup within the broadcast bound is broadcast and ``df`` is never
    shuffled. A larger lookup is joined in two parts: rows of hot keys (found
    from a sample) join just those keys' lookup rows, broadcast if these are
    small, and the remaining rows take a sort-merge join, where adaptive
    execution splits what is still skewed. Every row of ``df`` is kept.
    """
    clash = [c for c in ref.columns if c != key and c in df.columns]
    for c in clash:
        ref = ref.withColumnRenamed(c, f"{c}_ref")
    ref = prepare_lookup(ref, key)
    limits = {k: v for k, v in (("max_rows", max_rows), ("max_bytes", max_bytes)) if v is not None}
    small = bounded_broadcast(ref, rows=ref_rows, **limits)
    if small is not ref:
        return df.join(small, key, "left")
    # A stream is enriched batch by batch (see the streaming jobs), so that hot
    # keys are found in each batch; a direct stream-static join cannot sample.
    hot = [] if df.isStreaming else hot_keys(df, key)
    if not hot:
        return df.join(ref, key, "left")
    is_hot = F.col(key).isin(hot)
    hot_ref = bounded_broadcast(ref.where(is_hot), **limits)
    hot_part = df.where(is_hot).join(hot_ref, key, "left")
    rest = df.where(~is_hot | F.col(key).isNull()).join(ref.where(~is_hot), key, "left")
    return hot_part.unionByName(rest)


def fill_default(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULLs with a default per column."""
    return df.fillna(defaults)


def enrich_names(raw: DataFrame, ref: DataFrame, default_name: str = S.DEFAULT_CUSTOMER_NAME,
                 ref_rows: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report columns of every movement plus nome_cliente and segmento from the lookup, after those in ``keep``."""
    lookup = ref.select("cod", "nome_cliente", "segmento")
    out = left_lookup(raw.select(*keep, *S.REPORT_COLUMNS), lookup, "cod", ref_rows)
    return fill_default(out, {"nome_cliente": default_name}) \
        .select(*keep, *S.REPORT_COLUMNS, "nome_cliente", "segmento")
