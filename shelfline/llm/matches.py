"""Where regular expressions match in texts, with SQL expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 60


def _found(pattern: str, number: int) -> Column:
    """The matches of a pattern, each with the length and the end of the text before it."""
    pieces = F.split("text", pattern, -1)
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return F.transform(
        F.arrays_zip(pieces.alias("before"), values.alias("value")),
        lambda pair, i: F.struct(
            F.lit(number).alias("pattern"),
            i.alias("position"),
            F.length(pair["before"]).alias("gap"),
            pair["value"].alias("value"),
            F.right(pair["before"], F.lit(CONTEXT_CHARS)).alias("tail"),
        ),
    )


def _with_context(matches: Column) -> Column:
    """The matches of one pattern with the text before each, earlier matches included.

    A match has at least one character, so the last ``CONTEXT_CHARS`` matches
    reach back far enough.
    """

    def context(match: Column, i: Column) -> Column:
        first = F.greatest(i - CONTEXT_CHARS, F.lit(0))
        earlier = F.transform(
            F.slice(matches, first + 1, i - first),
            lambda m: F.concat(m["tail"], F.right(m["value"], F.lit(CONTEXT_CHARS))),
        )
        whole = F.concat(F.array_join(earlier, ""), match["tail"])
        return F.when(match["gap"] >= CONTEXT_CHARS, match["tail"]).otherwise(F.right(whole, F.lit(CONTEXT_CHARS)))

    return F.transform(
        matches,
        lambda m, i: F.struct(m["pattern"], m["position"], m["gap"], m["value"], F.lower(context(m, i)).alias("context")),
    )


def pattern_matches(rows: DataFrame, patterns: list[str]) -> DataFrame:
    """Every match of each pattern in column ``text``, beside the other columns of ``rows``.

    Adds ``row`` (a number for each row of ``rows``), ``pattern`` (its place in
    ``patterns``), ``value``, ``start`` and ``end`` in code points, and
    ``context``, the ``CONTEXT_CHARS`` characters before the match in lower case.
    A row without matches gives one row with NULLs. A text is split by a pattern as well as searched
    for it, and running sums over the pieces give the positions, so the work
    stays linear in the length of a text.
    """
    others = [name for name in rows.columns if name != "text"]
    found = F.flatten(F.transform(F.array(*(_found(p, i) for i, p in enumerate(patterns))), _with_context))
    matches = F.filter(found, lambda m: m["value"].isNotNull())
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), *others, matches.alias("all"))
    found = numbered.select("row", *others, F.explode_outer("all").alias("m")).select("row", *others, "m.*")
    so_far = Window.partitionBy("row", "pattern").orderBy("position")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return found.withColumn("end", end).select(
        "row", *others, "pattern", "value", (F.col("end") - F.length("value")).alias("start"), "end", "context"
    )
