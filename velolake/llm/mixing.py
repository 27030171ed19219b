"""Mix data sources according to target weights, with exact word counts.

Each source gets a word budget. Full passes over the source (*epochs*) cover as much of it as
possible. For the remainder, its documents are ordered by hash, and a prefix sum of their word
counts locates the cutoff at which the budget is exhausted. Only that cutoff, one row per source, is
joined back to the documents, so the document text is never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from velolake.llm.frames import IntermediateTables, store_result, with_prefix_sums
from velolake.operators.skew import lookup_join

ADDED_COLUMNS = ("size", "source_size", "target", "taken")


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"\S+")), lit(0)).cast("long")


def _source_key(source_col: str = "source") -> Column:
    """Build a null-safe join key for the source that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), source_col), lit("1")).alias("source_key")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Cycle through `pattern` to give each `source` a `weight`, in code point order, nulls last."""
    sources = docs.select("source").distinct().select("source", _source_key())
    with IntermediateTables() as tables:
        ranked = with_prefix_sums(tables, sources, [], ["source_key"], rank=lit(1))
        weight = lit([float(weight) for weight in pattern])[col("rank") % len(pattern)]
        return store_result(ranked.select("source", weight.alias("weight")))


def _with_targets(
    tables: IntermediateTables, sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target`: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Treating any prefix of that order as
    capped gives a candidate scale factor for the other sources; the correct one is the maximum.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )
    weighted = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    order_cols = ["full_at", "source_key"]
    prefix_sums = with_prefix_sums(
        tables, weighted, [], order_cols, capped=cap, capped_weight=weight
    )
    scales = try_divide(
        share * total_words - col("capped"), total_weight - col("capped_weight")
    )
    scale = prefix_sums.agg(F.max(scales)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, weight * scale))


def _with_epoch_cutoffs(
    tables: IntermediateTables, hash_groups: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each source's number of full `epochs` and the cutoff of its final partial epoch.

    `last_lot` is the hash at the cutoff, and `last_taken` is the number of words sampled from it.
    """
    budget_expr = "CAST(round(target) AS BIGINT)"
    budgets = tables.store(
        targets.selectExpr(
            "*",
            f"{budget_expr} DIV greatest(source_size, 1) AS epochs",
            f"{budget_expr} % greatest(source_size, 1) AS rest",
        )
    )
    prefix_sums = with_prefix_sums(
        tables, hash_groups, ["source_key"], ["lot"], spent=col("size")
    )
    cutoffs = (
        lookup_join(prefix_sums, budgets.select("source_key", "rest"), ["source_key"])
        .filter("spent < rest AND rest <= spent + size")
        .selectExpr(
            "source_key",
            "lot AS last_lot",
            "size AS last_size",
            "rest - spent AS last_taken",
        )
    )
    return budgets.join(cutoffs, "source_key", "left")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    `weights` has a `weight` per `source`. A fraction `share` of the total word count is allocated
    across sources by weight. No source is used more than `max_epochs` times; any shortfall is
    redistributed to the others by weight. Adds the document's `size` in words, its source's
    `source_size` and `target`, and the number of words `taken` from it, including repeats. Within
    a source, `taken` sums to the rounded target. The result depends only on the rows and the
    `seed`, not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, nor
    does null or empty text. Rows with the same source, id (including null) and size cannot be
    ordered: if the cutoff falls on them, the remaining words are split evenly, rounded down. Other
    columns pass through, and existing columns with any of the four output names are replaced.
    """
    sized_docs = docs.drop(*ADDED_COLUMNS).select(
        struct("*").alias("doc"),
        "doc_id",
        _source_key(),
        word_count("text").alias("size"),
    )
    hashed_docs = sized_docs.withColumn("lot", xxhash64(lit(seed), "doc_id", "size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    with IntermediateTables() as tables:
        hash_groups = tables.store(
            hashed_docs.groupBy("source_key", "lot").agg(F.sum("size").alias("size"))
        )
        source_sizes = hash_groups.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources = tables.store(
            source_sizes.join(source_weights, "source_key", "left").fillna(
                0, ["weight"]
            )
        )
        cutoffs = store_result(
            _with_epoch_cutoffs(
                tables, hash_groups, _with_targets(tables, sources, share, max_epochs)
            )
        )
    taken_expr = """epochs * size + CASE
        WHEN lot < last_lot THEN size
        WHEN lot = last_lot THEN CAST(size AS DECIMAL(19)) * last_taken DIV last_size
        ELSE 0 END AS taken"""
    docs_with_cutoffs = lookup_join(hashed_docs, cutoffs, ["source_key"])
    return docs_with_cutoffs.selectExpr(
        "doc.*", "size", "source_size", "target", taken_expr
    )


def expand_epochs(mixed: DataFrame) -> DataFrame:
    """Expand the output of `mix_sources` to one row per document and epoch that samples it.

    If a source's budget runs out within a document, that copy's `text` is truncated after the last
    sampled word. The columns that `mix_sources` added are dropped.
    """
    full_copies = expr("array_repeat(text, CAST(taken DIV size AS INT))")
    remaining_words = (col("taken") % col("size")).cast("int")
    truncated = array_join(
        F.slice(split("text", r"(?<=\S)(?=\s)"), 1, remaining_words), ""
    )
    copies = when(remaining_words > 0, array_append(full_copies, truncated)).otherwise(
        full_copies
    )
    return (
        mixed.filter("taken > 0")
        .withColumn("text", explode(copies))
        .drop(*ADDED_COLUMNS)
    )
