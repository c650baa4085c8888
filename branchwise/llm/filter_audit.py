"""What each of five quality filters removes, under every order in which they can be applied.

A document's failures are five bits, so the whole corpus shrinks to a table of counts per
part and bit mask. A recursive query then extends each order by one unused filter at a time.
It looks up what survives the filters applied so far, and the difference to the level before
is what the new filter removed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from branchwise.llm.corpus import read_documents, stored
from branchwise.sources.layers import read_table

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

#: ``{survivors}`` holds what passes each set of filters (the bits of ``applied``).
ORDERS_SQL = """
WITH RECURSIVE orders (part, filter_order, applied, kept, good, toxic, steps) AS (
  SELECT part, '', 0, kept, good, toxic,
         CAST(array() AS array<struct<letter: string, kept: bigint, removed: bigint, good_lost: bigint, toxic_lost: bigint>>)
  FROM {survivors} WHERE applied = 0
  UNION ALL
  SELECT o.part, concat(o.filter_order, f.letter), s.applied, s.kept, s.good, s.toxic,
         array_append(o.steps, named_struct('letter', f.letter, 'kept', s.kept, 'removed', o.kept - s.kept,
                                            'good_lost', o.good - s.good, 'toxic_lost', o.toxic - s.toxic))
  FROM orders o
  JOIN {filters} f ON o.applied & f.bit = 0
  JOIN {survivors} s ON s.part = o.part AND s.applied = o.applied | f.bit
)
SELECT part, filter_order, posexplode(steps) AS (place, step) FROM orders WHERE length(filter_order) = {count}
"""


def failed_filters(text: str) -> int:
    """Bits of the filters A to D that a text fails.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % of the characters
    are A-Z. D: it holds one of ``#$%&*|``. Words lie between spaces and the controls tab to
    carriage return.
    """
    data = text.encode()
    words = data.split()
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )
    return sum(1 << i for i, fail in enumerate(fails) if fail)


@F.pandas_udf(IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    return texts.map(failed_filters).astype("int32")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part (``lang``) and set of failed filters: ``part``, ``failed``, ``n``, ``good``, ``toxic``.

    Filter E fails a document whose text a smaller ``doc_id`` has, anywhere in the corpus.
    Texts are compared by their SHA-256; only digests and bits are shuffled, counted in each
    map task first, so a text that fills a third of the corpus is as cheap as any other.
    Nulls count as empty, in ``text`` and in ``lang``. A document without labels is neither good
    nor toxic. Of rows that repeat one text and ``doc_id``, all but one count as copies.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        text_failures(text).alias("failed"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    texts = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("digest", *kind).agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"))
    # One row per text, part and kind of label meets here, however many copies there are.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("low"), *kind))
    first = F.when(place == 1, 1).otherwise(0)
    counted = texts.select(*kind, "n", first.alias("first")).groupBy(*kind).agg(
        F.sum("first").alias("first"), F.sum(F.col("n") - F.col("first")).alias("again"))
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("first").alias("n")),
                              F.struct(F.col("failed").bitwiseOR(REPEATED).alias("failed"), F.col("again").alias("n"))))
    return counted.select("part", "good", "toxic", split.alias("c")).groupBy("part", "c.failed").agg(
        F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("good")).alias("good"),
        F.sum(F.col("c.n") * F.col("toxic")).alias("toxic"))


def every_order(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order of ``FILTERS``, from ``failure_counts``.

    One row per ``part``, ``filter_order`` and ``step`` (from 1): documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail its filter but went earlier), ``unique_fails`` (they
    fail no other filter), ``good_lost``, ``toxic_lost`` and ``shapley``, the filter's removals summed
    over all orders. No counts give no rows. A part takes 326 rows of Spark's limit for recursive
    queries (``spark.sql.cteRecursionRowLimit``, one million at first); beyond it the query fails.
    """
    spark = counts.sparkSession
    survives = F.col("failed").bitwiseAND(F.col("applied")) == 0

    def left(column: str) -> Column:
        return F.sum(F.when(survives, F.col(column)).otherwise(0)).alias("kept" if column == "n" else column)

    # At most 32 rows of ``counts`` per part, each met by the 32 sets of filters.
    survivors = stored(
        counts.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))).alias("applied"))
        .groupBy("part", "applied").agg(left("n"), left("good"), left("toxic")).coalesce(1), "survivors")
    filters = spark.createDataFrame([(letter, 1 << i) for i, letter in enumerate(FILTERS)], "letter string, bit int")
    steps = spark.sql(ORDERS_SQL, survivors=survivors, filters=filters, count=len(FILTERS))
    fails = counts.join(F.broadcast(filters), F.col("failed").bitwiseAND(F.col("bit")) != 0).groupBy("part", "letter").agg(
        F.sum("n").alias("fails"), F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("alone"))
    found = steps.select("part", "filter_order", (F.col("place") + 1).alias("step"), "step.*").join(
        fails, ["part", "letter"], "left").fillna(0, ["fails", "alone"])
    return found.select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        F.col("alone").alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters in all 120 orders over all documents, per language."""
    counts = failure_counts(read_documents(spark, folder), read_table(spark, folder, "labels"))
    return every_order(stored(counts, "filter-failures"))
