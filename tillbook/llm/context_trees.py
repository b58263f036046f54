"""Context-tree weighting over bytes, computed level by level as Spark aggregations and joins.

A byte is encoded as eight binary decisions. Each decision has a tree of contexts: the byte's bit
prefix plus 0 to ``depth`` preceding bytes. A node holds the Krichevsky-Trofimov estimate for its
counts of zeros and ones, and its weighted probability is the mean of that estimate and the product
of its children's weighted probabilities (Willems, Shtarkov and Tjalkens, 1995).

These values depend only on counts, not on observation order, so the tree can be built in parallel.
With the trained tree held fixed, a bit's probability is a mixture of the estimates along its path,
each weighted by the posterior probability that the source's memory ends at that node.

An n-gram is packed into an integer, with the byte to encode lowest and the preceding bytes above
it. A node id has the same layout, but its lowest byte is a 1 followed by the bit prefix.
"""

import math
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import RaggedArray
from tillbook.scratch import Store

MAX_DEPTH = 6

# Never occurs in UTF-8. Pads the context at the start of a text and is encoded once at its end.
BOUNDARY = 0xFF


def grams(texts: pa.Array, depth: int) -> RaggedArray:
    """Return the packed n-gram for each byte of each text, including its end-of-text marker."""
    text_bytes = RaggedArray.of(texts)
    terminated = RaggedArray.sized(
        np.insert(text_bytes.values, text_bytes.bounds[1:], BOUNDARY),
        text_bytes.sizes + 1,
    )
    padded = np.concatenate([np.zeros(7, np.uint8), terminated.values])
    values = np.ndarray(
        len(terminated.values), ">i8", padded, strides=1
    ) & _context_mask(depth)
    for offset in range(depth):
        # These bytes have only ``offset`` bytes of context in their own text, so pad the rest.
        values[
            terminated.bounds[:-1][terminated.sizes > offset] + offset
        ] |= _context_mask(depth) ^ _context_mask(offset)
    return RaggedArray(pa.array(values), terminated.bounds)


def code_lengths(counts: DataFrame, depth: int, store: Store) -> DataFrame:
    """Return each n-gram's ``key``, ``occurrences`` and its last byte's code length in ``bits``.

    The model is trained on the ``marked`` counts of the materialized n-grams, which may be 0. A
    node has at most 256 children, so there is no key skew and the tree can be of any size.

    All joins are forced to sort-merge. Spark would choose broadcast joins from the compressed file
    size, which is a small fraction of the in-memory size and ignores the eight decisions per n-gram.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between 0 and {MAX_DEPTH}")
    decisions = counts.select("*", F.inline(F.array(*map(_bit_decision, range(8)))))
    leaves = decisions.groupBy("node").agg(
        F.sum(F.col("marked") * (1 - F.col("bit"))).alias("zeros"),
        F.sum(F.col("marked") * F.col("bit")).alias("ones"),
    )
    levels = [
        store(leaves.withColumns({"weighted": _log_kt(), "stop": F.lit(1.0)}), "level")
    ]
    for parent_depth in reversed(range(depth)):
        levels.append(store(_aggregate_parents(levels[-1], parent_depth), "level"))

    initial_mixture = {
        "p_zero": F.lit(0.0),
        "p_one": F.lit(0.0),
        "undecided": F.lit(1.0),
    }
    mixture = _update_mixture(levels.pop().withColumns(initial_mixture))
    for parent_depth in range(depth):
        nodes = levels.pop().withColumn(
            "parent", F.col("node").bitwiseAND(_context_mask(parent_depth))
        )
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = _update_mixture(nodes.join(parents.hint("merge"), "parent"))

    probability = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(F.col("p_zero"))
    return (
        decisions.join(mixture.hint("merge"), "node")
        .groupBy("key", "occurrences")
        .agg(F.sum(-F.log2(probability)).alias("bits"))
    )


def _context_mask(context_bytes: int) -> int:
    """Return a bitmask for the lowest byte of an n-gram or node plus ``context_bytes`` above it."""
    return 256 ** (context_bytes + 1) - 1


def _bit_decision(decided: int) -> Column:
    ngram = F.col("key")
    byte = ngram.bitwiseAND(0xFF)
    node = ngram - byte + F.shiftright(byte + 256, 8 - decided)
    return F.struct(
        node.alias("node"), F.shiftright(byte, 7 - decided).bitwiseAND(1).alias("bit")
    )


def _aggregate_parents(children: DataFrame, context_bytes: int) -> DataFrame:
    """Build the parent level. ``stop`` is the posterior probability that the context ends there."""
    nodes = children.groupBy(
        F.col("node").bitwiseAND(_context_mask(context_bytes)).alias("node")
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("weighted").alias("split"),
    )
    log_kt, log_split = F.col("own"), F.col("split")
    log_sum = F.greatest(log_kt, log_split) + F.log1p(F.exp(-F.abs(log_kt - log_split)))
    return nodes.withColumn("own", _log_kt()).select(
        "node",
        "zeros",
        "ones",
        (log_sum - math.log(2)).alias("weighted"),
        (1 / (1 + F.exp(log_split - log_kt))).alias("stop"),
    )


def _update_mixture(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to the mixture accumulated from its ancestors."""
    weight = F.col("undecided") * F.col("stop") / (F.col("zeros") + F.col("ones") + 1)
    return nodes.select(
        "node",
        (F.col("p_zero") + weight * (F.col("zeros") + 0.5)).alias("p_zero"),
        (F.col("p_one") + weight * (F.col("ones") + 0.5)).alias("p_one"),
        (F.col("undecided") * (1 - F.col("stop"))).alias("undecided"),
    )


def _log_kt() -> Column:
    """Return the Krichevsky-Trofimov log probability of any sequence with a node's counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``x + 8``, where the error is below 1e-11."""
    z = x + 8
    square = z * z
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square) / z
    rising_factorial = reduce(mul, (x + step for step in range(8)))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
