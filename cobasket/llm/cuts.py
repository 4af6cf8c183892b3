"""Keys at which the running weight of a group's rows reaches a target, found without sorting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 50
STEP_BITS = 10


def per_group(values: list[int], group: Column) -> Column:
    """``values[group]`` as a constant of the plan."""
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), group)


def weighted_cuts(rows: DataFrame, targets: list[float]) -> list[int]:
    """For each group ``i`` the key below which the weights sum up nearest to ``targets[i]``.

    ``rows`` has ``grp`` (0 to len(targets) - 1), ``key`` (long, 0 to 2^50 - 1) and
    ``weight`` (long, 0 or more). Each round sums weights in up to 1024 equal slices of every
    group's open key range and goes on in the slice that holds the target, so what reaches
    the driver depends on the number of groups, not of rows. A range is closed when its slice
    has a single row, or a single key: rows of equal key stay on one side.
    """
    count = len(targets)
    low, below, cut = [0] * count, [0] * count, [None] * count
    bits = KEY_BITS
    while bits > 0 and any(c is None for c in cut):
        bits -= STEP_BITS
        # Closed groups get a start beyond all keys.
        starts = [2**KEY_BITS if c is not None else lo for c, lo in zip(cut, low)]
        offset = F.col("key") - per_group(starts, F.col("grp"))
        sums = (
            rows.select("grp", "weight", offset.alias("offset"))
            .where((F.col("offset") >= 0) & (F.col("offset") < 1 << (bits + STEP_BITS)))
            .groupBy("grp", F.shiftright("offset", bits).alias("slice"))
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
            .collect()
        )
        found: dict[int, list] = {}
        for row in sums:
            found.setdefault(row["grp"], []).append((row["slice"], row["weight"], row["n"]))
        for i in range(count):
            if cut[i] is not None:
                continue
            cut[i] = low[i] + (1 << (bits + STEP_BITS))
            for at, weight, n in sorted(found.get(i, [])):
                if below[i] + weight <= targets[i]:
                    below[i] += weight
                    continue
                start = low[i] + (at << bits)
                if n == 1 or bits == 0:
                    over, under = below[i] + weight - targets[i], targets[i] - below[i]
                    cut[i] = start + (1 << bits) if over < under else start
                else:
                    cut[i], low[i] = None, start
                break
    return cut
