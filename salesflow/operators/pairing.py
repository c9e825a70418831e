"""Which lines of a rewritten file correspond to which earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_pairs(costs: list[list[int]]) -> list[int]:
    """A column for each row so that the costs add up to the least; there are at least as many columns as rows.

    Rows enter one by one.  Each takes the cheapest path of reassignments to a free column, measured with prices that keep
    all reduced costs above zero.
    """
    n, m = len(costs), len(costs[0])
    row_price, column_price, owner = [0] * n, [0] * m, [-1] * m
    for new in range(n):
        distance, before, done = [float("inf")] * m, [-1] * m, [False] * m
        row, last, reached = new, -1, 0
        while row >= 0:
            for j in range(m):
                if not done[j] and (d := reached + costs[row][j] - row_price[row] - column_price[j]) < distance[j]:
                    distance[j], before[j] = d, last
            last = min((j for j in range(m) if not done[j]), key=distance.__getitem__)
            reached, done[last], row = distance[last], True, owner[last]
        for j in range(m):
            if done[j] and j != last:
                row_price[owner[j]] += reached - distance[j]
                column_price[j] -= reached - distance[j]
        row_price[new] += reached
        while last >= 0:
            owner[last] = owner[before[last]] if before[last] >= 0 else new
            last = before[last]
    return [owner.index(i) for i in range(n)]


def pair_lines(old: DataFrame, new: DataFrame, keys: list[str], shown: str) -> DataFrame:
    """Label every line of two versions of a table ``same``, ``corrected``, ``added`` or ``removed``.

    Lines are paired one to one where all ``keys`` agree: equal lines first, however often they repeat, then as many others as
    possible, so that these differ in the fewest columns in total; NULL equals NULL.  ``changed`` lists the columns in which a
    corrected pair differs, ``old_<shown>`` and ``new_<shown>`` give one column's values.  Only lines without an equal one, of
    one key, are gathered in one place.
    """
    columns = [c for c in old.columns if c not in keys]
    counted = old.withColumn("n", F.lit(1)).unionByName(new.withColumn("n", F.lit(-1))).groupBy(*old.columns).agg(
        F.count_if(F.col("n") > 0).alias("n_old"), F.count_if(F.col("n") < 0).alias("n_new")
    )
    value = old.schema[shown].dataType.simpleString()
    copies = lambda n: F.explode(F.array_repeat(F.lit(0), n.cast("int")))
    same = counted.select(*keys, F.col(shown).alias("old"), F.col(shown).alias("new"), copies(F.least("n_old", "n_new")))
    same = same.select(*keys, F.lit("same").alias("status"), F.array().cast("array<string>").alias("changed"), "old", "new")
    rest = counted.withColumn("more", F.col("n_old") - F.col("n_new")).where("more <> 0")
    texts = F.array(*(F.col(c).cast("string") for c in columns))
    rest = rest.select(*keys, F.col(shown).alias("shown"), texts.alias("texts"), (F.col("more") > 0).alias("is_old"), copies(F.abs("more"))).drop("col")

    def differ(a, b) -> list[str]:
        return [c for c, x, y in zip(columns, a.texts, b.texts, strict=True) if x != y]

    def match(removed: list, added: list) -> list[tuple]:
        short, long = sorted((removed, added), key=len)
        taken = cheapest_pairs([[len(differ(a, b)) for b in long] for a in short]) if short else []
        pairs = [(a, long[j]) if short is removed else (long[j], a) for a, j in zip(short, taken, strict=True)]
        rows = [("corrected", differ(a, b), a.shown, b.shown) for a, b in pairs]
        alone = [line for j, line in enumerate(long) if j not in set(taken)]
        return rows + [("removed", [], a.shown, None) if long is removed else ("added", [], None, a.shown) for a in alone]

    # One row for each key: a function called for many keys at once costs far less than one call for each group.
    line = F.struct("texts", F.col("shown").cast("string").alias("shown"))
    sides = [F.collect_list(F.when(F.col("is_old") == old_side, line)) for old_side in (True, False)]
    match_lines = F.udf(match, "array<struct<status: string, changed: array<string>, old: string, new: string>>")
    paired = rest.groupBy(*keys).agg(match_lines(*sides).alias("pairs")).select(*keys, F.inline("pairs"))
    paired = paired.withColumns({c: F.col(c).cast(value) for c in ("old", "new")})
    return same.unionByName(paired).withColumnsRenamed({"old": f"old_{shown}", "new": f"new_{shown}"})
