"""Resample a corpus so its sources match target mixture weights, measured in words.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir",
2006): each document gets an exponentially distributed key divided by its quality, and documents are
selected in ascending key order until their cumulative word count meets the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trendstream.functions.columns import ColumnOrName, as_column, is_finite
from trendstream.operators import running
from trendstream.operators.sizing import broadcast_if_small
from trendstream.operators.skew import join_skewed, get_rows_per_slice
from trendstream.scratch import materialize_counting, materialize_with_metrics

_WORD = r"[^\x20\x09-\x0D]+"
_NOT_PROSE = r"[\d#$%&*+/<=>@\\^_`|~{}\[\]]"
# Documents without a valid quality get this floor, so they are sampled after nearly all others.
_MIN_QUALITY = 1e-9


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(as_column(text), lit(_WORD)), lit(0)).cast("long")


def prose_quality(text: ColumnOrName) -> Column:
    """Return a heuristic quality weight in (0, 1] that halves per 5% of digits and markup."""
    symbol_count = regexp_count(as_column(text), lit(_NOT_PROSE))
    return F.pow(0.5, try_divide(symbol_count, octet_length(text)) / 0.05)


def cycling_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in round-robin order.

    Sources are sorted by code point, with null last.
    """
    sources = documents.select("source").distinct()
    order = [col("source").isNull(), col("source")]
    ranked = running.with_running(sources, [], order, place=running.row_position())
    idx = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[idx].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    quality: ColumnOrName,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many whole ``copies`` of each row of ``documents`` to include in the mix.

    The budget, ``budget_share`` of the total word count, is allocated to sources by ``weights``.
    Sources without a positive weight get nothing. Each ``target`` is capped at ``max_epochs`` times
    its ``source_size``, and the excess is redistributed. ``taken`` is a row's ``size`` in words
    times its copies; its sum per source is within half a document of the target. The result also
    includes ``doc_id`` and ``source``, and depends on ``seed`` but not on the partitioning.

    A null source is treated like any other, and a null text has size 0. Rows with the same id,
    source and text are sampled together as one document. Ties in the sampling key are broken by id.
    """
    quality_score = as_column(quality).cast("double")
    doc_stats, count = materialize_counting(
        documents.select(
            _document_key().alias("document"),
            word_count("text").alias("size"),
            greatest(nanvl(quality_score, lit(0.0)), lit(_MIN_QUALITY)).alias(
                "quality"
            ),
        )
    )
    source_key = struct("document.source").alias("in_source")
    source_sizes = doc_stats.groupBy(source_key).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    targets = _with_targets(source_sizes, weights, budget_share, max_epochs)

    distinct = doc_stats.groupBy("document").agg(
        F.sum("size").alias("words"), F.max("quality").alias("quality")
    )
    uniform = (shiftrightunsigned(xxhash64("document", lit(seed)), 12) + 0.5) / 2**52
    # The log key's density is below 1 / e for any quality distribution, so equal-width slices
    # each hold a bounded number of a source's documents.
    log_key = log(-log(uniform)) - log(least("quality", lit(1 / _MIN_QUALITY)))
    keyed = distinct.select("document", source_key, "words", log_key.alias("log_key"))
    cumulative = running.with_running_in_slices(
        join_skewed(keyed, broadcast_if_small(targets), "in_source"),
        by=["in_source"],
        order=["log_key", "document"],
        slices=floor(
            col("log_key")
            * col("rows")
            / get_rows_per_slice(documents.sparkSession, count)
        ),
        words_so_far=running.running_sum("words"),
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = col("words_so_far") - col("words") / 2 < remainder
    copy_counts = cumulative.select(
        "document",
        "source_size",
        "target",
        (epochs + is_sampled.cast("long")).alias("copies"),
    )
    return join_skewed(doc_stats, copy_counts, "document").select(
        "document.*",
        "size",
        "source_size",
        "target",
        "copies",
        (col("size") * col("copies")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``documents``, unchanged, as many times as ``plan_mix`` specified."""
    join_key = struct("doc_id", "source", "text_hash").alias("document")
    copy_counts = plan.filter(col("copies") > 0).select(join_key, "copies").distinct()
    packed = documents.select(
        _document_key().alias("document"), struct("*").alias("row")
    )
    selected = join_skewed(packed, copy_counts, "document")
    return selected.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _document_key() -> Column:
    """Build a document's composite key. Using a struct makes joins on it null-safe."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _with_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, up to its epoch cap."""
    valid_weights = weights.filter(is_finite("weight") & (col("weight") > 0))
    valid_weights = valid_weights.groupBy(struct("source").alias("in_source")).agg(
        F.sum("weight").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        sizes.join(valid_weights, "in_source", "left").fillna({"weight": 0}),
        words=F.sum("source_size"),
    )
    budget = share * (metrics["words"] or 0)
    weight = col("weight").cast("double")
    cap = col("source_size") * max_epochs
    scale = 0.0
    # The loop terminates: the scale only increases, and all but the last pass cap more sources.
    while True:
        is_capped = cap <= weight * scale
        allocated, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (budget - allocated) / uncapped_weight <= scale:
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = (budget - allocated) / uncapped_weight
