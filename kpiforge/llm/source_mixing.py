"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end; this row of words, repeated where the target asks for more
than the source has, is cut into blocks of equal length. A van der Corput sequence runs over the cumulative block counts
of all sources: turn t plays the source whose share holds the t-th point, so that every stretch of the mix, short or
long, has the sources in their target shares. The turns of a source are ranked, and turn by turn take its blocks in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.packing import stage
from kpiforge.operators.ranking import expand_counted, global_rank

#: Words of a block; only the last block of a source may be shorter.
BLOCK_WORDS = 1024
#: No document is used more often than this.
MAX_EPOCHS = 3
#: Rows that are put in order together; more rows make more such runs.
ROWS_PER_RUN = 200_000


def count_words(text: str = "text") -> Column:
    """Words between spaces and the control characters tab to carriage return; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, source_no, source_size): the words of each source, numbered by code point from 1, NULL last."""
    sizes = docs.groupBy("source").agg(F.sum(count_words()).alias("source_size"))
    # One row per source.
    return sizes.select("source", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
                        "source_size")


def share_words(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source_no, source_size, weight): the words that each source gives to a mix as large as all.

    Targets follow the weights but stop at ``max_epochs`` times the source; the excess goes to the others by weight.
    A source whose weight is NULL or not above 0 gives nothing.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    most = F.col("source_size") * F.when(weight.isNotNull(), F.lit(max_epochs)).otherwise(0)
    # One row per source. In order of the share at which they are used up, the level at which the rest can share what is
    # left rises until the first source that is not used up, and falls after it.
    fullest = Window.orderBy((most / weight).asc_nulls_first(), "source_no")
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0))
    levels = sizes.withColumn("__level", left / F.sum(weight).over(after))
    target = F.least(most.cast("double"), weight * F.max("__level").over(every))
    return levels.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("__level")


def lay_out(docs: DataFrame, shares: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, position) and the columns of ``shares`` for each row of ``docs``.

    ``position`` is the place of the row's first word among all words of its source, in an order that depends on
    ``seed`` and doc_id only.
    """
    sized = docs.select("doc_id", "source", count_words().alias("size"))
    # One row per source on the right; Spark broadcasts it only if it is small.
    known = sized.withColumnRenamed("source", "__source").join(
        shares, F.col("__source").eqNullSafe(F.col("source"))).drop("__source")
    mixed = known.withColumn("__order", F.xxhash64(F.lit(seed), "doc_id"))
    ranked = global_rank(mixed, ["source_no", "__order", "doc_id", "size"], "__end", ROWS_PER_RUN, weight="size")
    earlier = shares.select("source_no", F.coalesce(F.sum("source_size").over(
        Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__earlier"))
    placed = ranked.join(earlier, "source_no").withColumn("position", F.col("__end") - F.col("size") - F.col("__earlier"))
    return placed.drop("__order", "__end", "__earlier")


def schedule(shares: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(turn, source_no, block): which block of which source is played when; turns ascend and may leave gaps."""
    blocks = shares.select("source_no", F.ceil(F.round("target") / block_words).cast("long").alias("blocks")).where("blocks > 0")
    cells = blocks.withColumn("first", F.coalesce(F.sum("blocks").over(
        Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    total = blocks.agg(F.sum("blocks")).first()[0] or 0
    digits = max(1, (total - 1).bit_length())
    turn = F.conv(F.reverse(F.lpad(F.bin("cell"), digits, "0")), 2, 10).cast("long")  # the binary digits in reverse
    turns = expand_counted(cells, "blocks", "first", "cell").select("source_no", "first", turn.alias("turn"))
    ranked = global_rank(turns, ["source_no", "turn"], "rank", ROWS_PER_RUN, n_rows=total)
    return ranked.select("turn", "source_no", (F.col("rank") - F.col("first") - 1).alias("block"))


def mix_documents(placed: DataFrame, turns: DataFrame, block_words: int = BLOCK_WORDS,
                  max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix as (turn, source_no, block, doc_id, position, first_word, n_words), one row per piece of a document.

    Read in the order of turn, then of position, it is the training order. Pieces of a source's last block end where
    its target is reached.
    """
    epoch = placed.where("size > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
    begin = F.col("epoch") * F.col("source_size") + F.col("position")
    spans = epoch.withColumn("begin", begin).withColumn(
        "end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long"))).where("begin < end")
    cut = spans.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
    low = F.greatest(F.col("begin"), F.col("block") * block_words)
    high = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    pieces = cut.select("source_no", "block", "doc_id", "position", (low - F.col("begin")).alias("first_word"),
                        (high - low).alias("n_words"))
    return pieces.join(turns, ["source_no", "block"]).select(
        "turn", "source_no", "block", "doc_id", "position", "first_word", "n_words")


def taken_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the ``documents`` table takes of each document, with sources weighing 1, 2, 3, 1, 2, 3 and so on.

    Repeated rows are documents of their own; a row without words is listed with nothing taken.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    weighed = source_sizes(docs).withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
    shares = stage(share_words(weighed), "source_shares")
    placed = stage(lay_out(docs, shares), "placed_documents")
    mix = mix_documents(placed, schedule(shares))
    taken = mix.groupBy("source_no", "position").agg(F.sum("n_words").alias("taken"))
    used = placed.where("size > 0").join(taken, ["source_no", "position"], "left")
    return used.unionByName(placed.where("size = 0"), allowMissingColumns=True).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
