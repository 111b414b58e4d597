"""How filters of a text corpus overlap, and what each costs in every order they could run in.

Documents are first reduced to the set of filters that they fail, as bits of a number, with a count of
documents for each set. There are at most 2 ** filters such sets in a part of the corpus, so all orders can be
worked out from them without reading a document again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm import text_facts
from reviewlens.llm.words import slices

FACTS = ("n_words", "n_distinct_words", "n_capitals", "n_chars", "n_symbols")


def facts(symbols: str = "#$%&*|"):
    """Column function: a struct of ``FACTS`` for each text. Words are separated by ASCII white space and compared
    exactly, capitals are A-Z, ``symbols`` are ASCII characters. A null text is empty."""

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in FACTS]))
    def text_fact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = text_facts.transducer(symbols)
        for batch in texts:
            parts = []
            for some in slices(batch):
                found = text_facts.run(some, tables)
                columns = (found.n_words, text_facts.n_distinct_words(found, text_facts.word_hashes(found)),
                           found.count_written(text_facts.CAPITAL), found.count_written(text_facts.CHARACTER) - 1,
                           found.count_written(text_facts.SYMBOL))
                parts.append(pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], FACTS))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(f, pa.int64()) for f in FACTS]))

    return text_fact


def failed_filters(checks: dict[str, Column]) -> Column:
    """The filters that a row fails as a number: bit i is set if the i-th condition holds. A null condition doesn't."""
    return reduce(Column.bitwiseOR, [F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(checks.values())])


def count_failures(rows: DataFrame, marks: list[str], copy_bit: int, id_col: str = "doc_id") -> DataFrame:
    """``part, failed, n`` and a sum for each of ``marks``: documents by the filters that they fail.

    ``rows`` holds ``part, digest, failed``, the id and the marks (0 or 1). The filter of ``copy_bit`` removes
    documents with the digest of one with a smaller id; equal digests must fail the same other filters. Copies are
    counted before they are compared, so a text that fills a third of the corpus is a few rows by then.
    Of rows without an id, all count as copies if one with an id exists.
    """
    group = ["digest", "part", "failed", *marks]
    grouped = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("first_id"))
    # An id belongs to one row, so exactly one group of each digest holds the document that stays.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last(), "part", *marks))
    stays = F.col("stays")
    each = F.explode(F.array(F.struct(F.col("failed").alias("bits"), stays.alias("docs")),
                             F.struct(F.col("failed").bitwiseOR(F.lit(copy_bit)).alias("bits"), (F.col("n") - stays).alias("docs"))))
    ranked = grouped.withColumn("stays", (place == 1).cast("long"))
    return ranked.select("part", *marks, each.alias("e")).where("e.docs > 0").groupBy("part", F.col("e.bits").alias("failed")).agg(
        F.sum("e.docs").alias("n"), *(F.sum(F.col(m) * F.col("e.docs")).alias(m) for m in marks))


def audit_orders(failures: DataFrame, names: str, marks: dict[str, str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of :func:`count_failures`.

    ``names`` has a letter for each filter, in the order of their bits. The columns are ``part, filter_order, step``, then
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but were removed before),
    ``unique_fails`` (fail its filter alone), one column for each of ``marks`` (mark -> name: removed documents
    with that mark), and ``shapley``: what the step's filter removes, summed over all orders. Zeros are
    included. A part without documents has no rows.
    """
    spark = failures.sparkSession
    everything = (1 << len(names)) - 1
    steps = [("".join(names[i] for i in order), k + 1, sum(1 << i for i in order[:k]), 1 << order[k])
             for order in permutations(range(len(names))) for k in range(len(names))]
    orders = spark.createDataFrame(steps, "filter_order string, step int, earlier int, own int")
    # Only which filters ran before matters for a step, not their order.
    settings = sorted({s[2:] for s in steps})
    setting = F.explode(F.array(*[F.struct(F.lit(e).alias("earlier"), F.lit(o).alias("own")) for e, o in settings]))
    failed, earlier, own = F.col("failed"), F.col("s.earlier"), F.col("s.own")
    fails, before = failed.bitwiseAND(own) != 0, failed.bitwiseAND(earlier) != 0

    def total(which: Column, of: str = "n") -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(of))), F.lit(0)).cast("long")

    counted = failures.select("*", setting.alias("s")).groupBy("part", "s.earlier", "s.own").agg(
        total(~fails & ~before).alias("kept"), total(fails & ~before).alias("removed"), total(fails & before).alias("redundant"),
        total(failed.bitwiseAND(F.lit(everything)) == own).alias("unique_fails"),
        *(total(fails & ~before, mark).alias(name) for mark, name in marks.items()))
    return (counted.join(F.broadcast(orders), ["earlier", "own"])
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks.values(), "shapley"))
