"""How text filters interact: what each removes in every order, and its fair share.

Whether a filter removes a document at its step depends on the filters before it. All
orders are told from one small table, though: how many documents each coalition of filters
removes together. A filter's removals at a step are the difference of two coalitions. Its
Shapley value, the mean over all orders, is the exact solution of a weighted least squares
problem over the same table.

The texts are read once. After that only ids, digests and counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodada.llm.staging import staged

COUNTS = ["removed", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a text alone, each true where the text fails.

    A: under 200 words. B: less than half of the words differ. C: more than 3 % capital
    letters A-Z. D: signs of markup or filler. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def coalition_shares(values: Sequence[int], players: int) -> list[Fraction]:
    """Shapley values of a game, by constrained least squares in exact fractions.

    ``values`` has the worth of each coalition; bit i of its place says whether player i
    takes part. The additive game closest to it, with coalitions weighed by the Shapley
    kernel and the whole worth handed out, gives each player its Shapley value.
    """
    everyone = (1 << players) - 1
    if players == 1:
        return [Fraction(values[1] - values[0])]
    rows = [[Fraction(0)] * (players + 2) for _ in range(players + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * (values[coalition] - values[0])
    for i in range(players):  # the shares add up to the worth of all players together
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][-1] = Fraction(values[everyone] - values[0])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i], strict=True)]
    return [row[-1] for row in rows[:players]]


def _failed_sets(docs: DataFrame, labels: DataFrame, part: str, failures: dict[str, Column], copies: str) -> DataFrame:
    """``part``, ``mask`` (failed filters as bits), ``n``, ``good``, ``toxic``: documents by what they fail."""
    text = F.coalesce(F.col("text"), F.lit(""))
    names = [*failures, copies]
    mask = sum((F.when(failed, 1 << names.index(name)).otherwise(0) for name, failed in failures.items()), F.lit(0))
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), mask.alias("mask")
    )
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    marked = staged(rows.join(marks, "doc_id", "left").select(
        F.struct(F.col("doc_id").isNull().alias("last"), "doc_id").alias("id"), "digest", "part", "mask",
        F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0)).alias("good"),
        F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0)).alias("toxic"),
    ), "filter-failures")
    # Equal texts fail the same text filters, so counting the rows of each text's first id is
    # enough to tell copies apart: nothing is joined, and copies combine before the shuffle.
    by_id = marked.groupBy("digest", "id", *kind).count().groupBy("digest", "id").agg(F.collect_list(F.struct(*kind, "count")).alias("rows"))
    firsts = by_id.groupBy("digest").agg(F.min_by("rows", "id").alias("rows")).select(F.inline("rows"))
    copied = 1 << names.index(copies)
    # Every row counts as a copy at first; those of first ids are then moved over.
    moved = firsts.withColumn("to", F.explode(F.array(F.lit(0), F.lit(copied)))).withColumn(
        "count", F.when(F.col("to") == 0, F.col("count")).otherwise(-F.col("count"))
    )
    both = marked.groupBy(*kind).count().withColumn("to", F.lit(copied)).unionByName(moved).withColumn("mask", F.col("mask") + F.col("to"))
    return both.groupBy("part", "mask").agg(
        F.sum("count").alias("n"), F.sum(F.col("count") * F.col("good")).alias("good"), F.sum(F.col("count") * F.col("toxic")).alias("toxic")
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str, failures: dict[str, Column], copies: str) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``failures`` holds conditions on the texts by filter name; ``copies`` names one more
    filter, which fails a text that a smaller ``doc_id`` has too. ``filter_order`` lists the
    filters as they are applied. Counts of documents within the part: ``kept`` after the
    step; ``removed`` by it; ``redundant``, failing its filter but gone before;
    ``unique_fails``, failing only its filter; ``good_lost`` and ``toxic_lost``, removed here
    and labelled so; ``shapley``, what the filter removes, summed over all orders.

    A null part counts as the empty one and a null text as empty. Rows without ``doc_id``
    come after all others and have no labels. Repeated rows all count, and rows of the same
    id are no copies of each other. Of repeated labels the largest holds. Whole texts are
    read, however long; an empty table has no parts and so no rows.
    """
    names = [*failures, copies]
    everyone = (1 << len(names)) - 1
    sets = _failed_sets(docs, labels, part, failures, copies)
    # What each coalition removes: the documents that fail any of its filters.
    coalitions = sets.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone)))).groupBy("part", "coalition").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("mask") == F.col("coalition"), F.col("n")).otherwise(0)).alias("exactly"),
        *(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("coalition")) != 0, F.col(c)).otherwise(0)).alias(name)
            for c, name in zip(("n", "good", "toxic"), COUNTS, strict=True)
        ),
    )
    tables = coalitions.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("coalition", "documents", "exactly", *COUNTS))).alias("table"))

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            table, rows = row["table"], []
            shares = coalition_shares([c["removed"] for c in table], len(names))
            for order in permutations(range(len(names))):
                before = 0
                for step, i in enumerate(order, 1):
                    after = before | 1 << i
                    here = {name: table[after][name] - table[before][name] for name in COUNTS}
                    rows.append({
                        "part": row["part"], "filter_order": "".join(names[j] for j in order), "step": step, **here,
                        "kept": table[0]["documents"] - table[after]["removed"],
                        "redundant": table[1 << i]["removed"] - here["removed"],
                        "unique_fails": table[1 << i]["exactly"],
                        "shapley": int(shares[i] * factorial(len(names))),
                    })
                    before = after
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in counts)]
            ))

    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return tables.mapInArrow(steps, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))
