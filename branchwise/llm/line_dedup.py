"""Passages and runs of lines that repeat anywhere in the corpus; the later copies are deleted.

The corpus is one sequence of line ids. Prefix doubling builds its suffix array: the
rank of the 2n lines from a position follows from the ranks of the n lines there and of
the n lines after them. Positions of equal rank at depth n are an interval of the suffix
array whose common prefix is at least n lines long. A position leaves when nothing else
has its rank, and the doubling ends when none is left, so unique text costs one step.
Of each interval the first position in document order stays; the others are copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from branchwise.llm.corpus import read_documents, stored, texts

#: Words from which a line is a passage, whose copies count even where no neighbouring line repeats.
PASSAGE_WORDS = 50


def _is_passage(line: str) -> Column:
    # The cheap test of the length spares most lines the count.
    return (F.length(line) >= 2 * PASSAGE_WORDS - 1) & (F.regexp_count(line, F.lit(r"[^ \t-\r]+")) >= PASSAGE_WORDS)


def _numbered(keys: DataFrame) -> DataFrame:
    """``keys`` with ``rank``, their place from 0 in the order of ``left`` and ``right``.

    Each task sorts a range of the pairs, so keys that share one ``left`` can lie in many tasks.
    """
    in_ranges = keys.repartitionByRange("left", "right").sortWithinPartitions("left", "right").withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    in_ranges = stored(in_ranges, "line-run-keys")
    # One row per task, so the window over them is small.
    parts = in_ranges.groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("start"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = parts.select("part", (before - F.col("start")).alias("offset"))
    return in_ranges.join(F.broadcast(offsets), "part").withColumn("rank", F.col("place") + F.col("offset")).drop("part", "place", "offset")


def _ranked(keyed: DataFrame) -> DataFrame:
    """Rank the repeated keys (``left``, ``right``) in their order.

    Returns the positions whose key repeats, with ``rank`` and the first position that has it
    in place of the key.
    """
    keys = keyed.groupBy("left", "right").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "line")).alias("first")
    ).where("n > 1")
    ranks = _numbered(keys).select("left", "right", "rank", "first")
    return stored(keyed.join(ranks, ["left", "right"]).drop("left", "right"), "line-runs")


def repeated_runs(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Later copies of runs of at least ``min_lines`` lines (rounded up to a power of two).

    A single line of ``PASSAGE_WORDS`` words or more is such a run too.
    One row per maximal copied run: ``doc_id``, ``first_line`` (from 0), ``n_lines``, and
    ``copy_of_doc`` and ``copy_of_line``, where the longest repeat at its start stands first.
    Lines end with a line feed. A run may overlap its own copy. Documents come in the order
    of ``doc_id``; rows repeated with one id count as one document, and rows without an id
    or text take no part.
    """
    lines = (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL AND text != ''")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        # A line's id is two hashes of 64 bits; the lowest bit tells whether it is a passage.
        .select("doc_id", "line", F.struct(
            F.xxhash64("content").alias("left"),
            F.xxhash64(F.lit("right"), "content").bitwiseAND(-2).bitwiseOR(_is_passage("content").cast("long")).alias("right"),
        ).alias("id"))
        .groupBy("doc_id", "line").agg(F.min("id").alias("id"))
    )
    # Stored, as the first step reads them twice.
    keyed = stored(lines.select("doc_id", "line", "id.*"), "lines").withColumn("passage", F.col("right").bitwiseAND(1) == 1)
    depth, copies = 1, None
    while True:
        runs = _ranked(keyed)
        if runs.isEmpty():
            break
        if depth >= min_lines or depth == 1:
            counted = runs if depth >= min_lines else runs.where("passage")
            later = counted.where(F.struct("doc_id", "line") > F.col("first")).select(
                "doc_id", "line", F.lit(depth).alias("depth"), "first"
            )
            copies = later if copies is None else copies.union(later)
        after = runs.select("doc_id", (F.col("line") - depth).alias("line"), F.col("rank").alias("right"))
        keyed = runs.select("doc_id", "line", F.col("rank").alias("left")).join(after, ["doc_id", "line"])
        depth *= 2
    if copies is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, first_line int, n_lines int, copy_of_doc long, copy_of_line int"
        )

    deepest = copies.groupBy("doc_id", "line").agg(F.max(F.struct("depth", "first")).alias("best"))
    in_order = Window.partitionBy("doc_id").orderBy("line")
    reach = F.max(F.col("line") + F.col("best.depth")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("line") > reach, F.lit(True)), 1).otherwise(0)
    return (
        deepest.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_order))
        .groupBy("doc_id", "run")
        .agg(
            F.min("line").alias("first_line"),
            F.max(F.col("line") + F.col("best.depth")).alias("end"),
            F.min_by("best.first", "line").alias("source"),
        )
        .select(
            "doc_id", "first_line", (F.col("end") - F.col("first_line")).alias("n_lines"),
            F.col("source.doc_id").alias("copy_of_doc"), F.col("source.line").alias("copy_of_line"),
        )
    )


def lines_left(text: str, runs: list[dict]) -> str | None:
    """``text`` without the lines of ``runs``, which are in order; None if no line is left."""
    lines, kept, at = text.split("\n"), [], 0
    for run in runs:
        kept += lines[at : run["first_line"]]
        at = run["first_line"] + run["n_lines"]
    kept += lines[at:]
    return "\n".join(kept) if kept else None


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else lines_left(t, r) for t, r in zip(texts, runs, strict=True)], dtype=object)


# Otherwise Spark would cut each text twice, for a filter and for a column, with a second Python worker in every task.
_cut = _cut.asNondeterministic()


def _with_lines_left(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, its runs as ``gone`` and ``text_left``, which is null if no line is left."""
    run = F.struct("first_line", "n_lines", "copy_of_doc", "copy_of_line")
    gone = runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(run)).alias("gone"))
    # Sorting both sides keeps one plan for every size of corpus, and needs no memory for the runs.
    joined = docs.select(F.struct("*").alias("doc")).join(
        gone.hint("merge"), F.col("doc.doc_id") == F.col("doc_id"), "left").select("doc", "gone")
    # Only texts with runs go to Python.
    cut = _cut(F.when(F.col("gone").isNotNull(), F.col("doc.text")), "gone")
    return joined.withColumn("text_left", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(cut))


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` without the lines of ``runs``, same columns; documents left without any line go."""
    return _with_lines_left(docs, runs).where("gone IS NULL OR text_left IS NOT NULL").select(
        *[F.col("text_left").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """What deleting the later copies leaves of each document.

    Columns: ``doc_id``, ``n_removed`` (lines), ``removed`` (the copied runs, as in
    ``repeated_runs``) and ``kept_sha256`` of the remaining text, null if no line is left.
    """
    left = _with_lines_left(docs.select("doc_id", "text"), stored(repeated_runs(docs), "repeated-runs"))
    removed = F.coalesce("gone", F.array())
    return left.select(
        "doc.doc_id", F.aggregate(removed, F.lit(0), lambda n, run: n + run["n_lines"]).alias("n_removed"),
        removed.alias("removed"), F.sha2(F.col("text_left").cast("binary"), 256).alias("kept_sha256"),
    )


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their copied passages and runs of two or more lines."""
    return remove_repeated_lines(read_documents(spark, folder))
