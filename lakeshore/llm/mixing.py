"""Source mixtures: how often to take each document so that sources reach
their target weights.

Every source gets a target number of words. The ratio of target to source size
is the expected number of copies of its words: the whole part is taken for
certain, the rest is filled with one more copy of some documents. Short ones have a
higher chance of it than long ones, so that the rest consists of many documents.
They are drawn by Pareto order sampling: documents are ranked by random odds
divided by inclusion odds, and the first of each source are taken until its
words are reached; one more document fills what is left. The sample thus has a
fixed size although probabilities are unequal, and depends only on ids and the
seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tasks import free_name, saved, sent_if_small
from lakeshore.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
CELLS = 1 << 14
# A document of so many words counts as half long.
HALF_LONG = 300


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``; a row for each).

    Sources in order of their code points, null last, have the ``weights`` in
    turn and share the sum of all sizes. No target exceeds ``max_repeats`` times
    its source; what is above goes to the others by weight. Those at the limit
    are the first by limit per weight, so running sums find them in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limited = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(before), F.lit(0.0))
    level = limited.withColumns({"level": left / weights_left, "place": F.row_number().over(order)})
    # Below the limit from the first source on whose limit the level doesn't reach.
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                         F.struct("place", "level"))).over(everything)
    share = F.coalesce(first["level"] * F.col("weight"), F.col("limit"))
    return level.select("source", "source_size", F.least(share, F.col("limit")).alias("target"))


def _length(size: Column) -> Column:
    """How long a document is, from 0 to 1."""
    return size / (size + F.lit(float(HALF_LONG)))


def own_chance(chance: Column, size: Column, usual_length: Column) -> Column:
    """Chance of one more copy for a document of ``size`` words. ``usual_length`` is the
    length of its source's average word, so a source's chances, weighed by words, have
    the mean ``chance``. All are above 0 and below 1."""
    return chance + F.least(chance, 1 - chance) * (usual_length - _length(size))


def _rank(chance: Column, id_col: str, seed: int) -> Column:
    """Random odds over inclusion odds, scaled to 0..1; half of it is the usual cut."""
    u = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return u * (1 - chance) / (u * (1 - chance) + chance * (1 - u))


def mix_sources(docs: DataFrame, size_col: str, id_col: str = "doc_id",
                source_col: str = "source", weights: tuple[int, ...] = SOURCE_WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` (of the row's source) and ``copies`` (how
    often to take the row) to ``docs``, which must not have them.

    Only one row for each source is joined to the documents. A source's words
    miss its target by less than one document. Rows of one id and size rank alike
    and are taken together, like one document; a null source is a source, and
    documents without words don't count. The same rows and seed give the same copies.
    """
    rows = saved(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                             F.col(size_col).alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    lengths = rows.groupBy("source").agg((F.sum(F.col("size") * _length(F.col("size"))) / F.greatest(
        F.sum("size"), F.lit(1))).alias("usual_length")).withColumnRenamed("source", "of_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = saved(source_targets(sizes, weights, max_repeats)
                 .withColumn("certain", F.floor(copies + 1e-12).cast("int"))
                 .withColumn("chance", F.greatest(copies - F.col("certain"), F.lit(0.0)))
                 .withColumn("wanted", F.col("chance") * F.col("source_size"))
                 .join(lengths, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source"))
    same = rows["source"].eqNullSafe(plan["source"])
    ranked = (rows.join(sent_if_small(plan.where("chance > 0")), same).drop(rows["source"])
              .withColumn("rank", _rank(own_chance(
                  F.col("chance"), F.col("size"), F.col("usual_length")), "id", seed))
              .withColumn("cell", F.floor(F.col("rank") * CELLS)).where("size > 0"))
    # The cut lies in one cell of ranks for each source; only its rows are ordered.
    upto = Window.partitionBy("source").orderBy("cell")
    cells = (ranked.groupBy("source", "cell").agg(
        F.sum("size").alias("in_cell"), F.first("wanted").alias("wanted"))
        .withColumn("before", F.sum("in_cell").over(upto) - F.col("in_cell"))
        .where("before <= wanted and wanted < before + in_cell")
        .select(F.col("source").alias("at_source"), F.col("cell").alias("at_cell"), "before"))
    edge = ranked.join(cells, ranked["source"].eqNullSafe(cells["at_source"])
                       & (ranked["cell"] == cells["at_cell"]))
    in_order = Window.partitionBy("source").orderBy("rank", "id").rowsBetween(
        Window.unboundedPreceding, 0)
    cut = (edge.withColumn("upto", F.col("before") + F.sum("size").over(in_order))
           .groupBy("source").agg(
               F.coalesce(F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("rank"))),
                          F.min("at_cell") / F.lit(float(CELLS)) - 1e-12).alias("cut"),
               F.first("wanted").alias("cut_wanted"),
               F.coalesce(F.max(F.when(F.col("upto") <= F.col("wanted"), F.col("upto"))),
                          F.first("before")).alias("taken")))
    cut = saved(cut.select(F.col("source").alias("cut_source"), "cut",
                           (F.col("cut_wanted") - F.col("taken")).alias("missing")))
    # What is still missing is less than the next document; the one nearest to it ends the sample.
    rest = ranked.join(sent_if_small(cut), ranked["source"].eqNullSafe(cut["cut_source"])).where(
        "rank > cut and abs(size - missing) < missing")
    last = rest.groupBy("source").agg(F.min(F.struct(
        F.abs(F.col("size") - F.col("missing")), "rank"))["rank"].alias("last"))
    names = {c: free_name(docs, f"_{c}") for c in ("source", "certain", "chance", "usual_length", "cut", "last")}
    last = last.withColumnRenamed("source", "last_source")
    final = saved(plan.join(cut, plan["source"].eqNullSafe(cut["cut_source"]), "left")
                  .join(last, plan["source"].eqNullSafe(last["last_source"]), "left")
                  .select("source_size", "target", *[F.col(c).alias(n) for c, n in names.items()]))
    source, certain, chance, usual, edge_rank, last_rank = (F.col(n) for n in names.values())
    rank = _rank(own_chance(chance, docs[size_col], usual), id_col, seed)
    extra = (chance > 0) & ((rank <= edge_rank) | rank.eqNullSafe(last_rank))
    return (docs.join(sent_if_small(final), docs[source_col].eqNullSafe(source), "left")
            .withColumn("copies", certain + F.when(extra, 1).otherwise(0))
            .drop(*names.values()))


def repeat_to_targets(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                      max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The mixture itself: every row of ``docs`` (with ``doc_id``, ``text`` and
    ``source``) as often as it is taken, which may be never. Rows with one id, or
    none, are drawn each for itself unless they are equal."""
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_id"), "source",
                         word_count("text").alias("size"))
    return (mix_sources(packed, "size", weights=weights, max_repeats=max_repeats, seed=seed)
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document so that sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(sized, "size").select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))
