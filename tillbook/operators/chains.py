"""Expected visits in an absorbing Markov chain, computed by distributed block elimination.

Given the transition matrix Q, the fundamental matrix N = (I - Q)^-1 holds the expected visits
between all states. Only its diagonal and the goal state's column are needed. I - Q is split into
dense square tiles and stored block-sparse. Rare states are ordered first because they have few
neighbours, so eliminating them causes little fill-in. Selected inversion then computes N on the
stored tiles only (Takahashi, Fagan and Chin, 1973). No state or path is dropped, and a task never
holds more than a few tiles.

Matrices are DataFrames of ``row``, ``column`` and ``tile``, a compressed array of doubles.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.scratch import Store, materialize, workspace

# The absorbing state whose absorption probability is computed.
GOAL_STATE = -1

TILE_STATES = 512

TILE_KEYS = ["row", "column"]
MATRIX_SCHEMA = "row long, column long, tile binary"


def solve_markov_chain(
    transitions: DataFrame, num_states: int, tile_states: int = TILE_STATES
) -> DataFrame:
    """Compute the expected self-visits and the probability of reaching the goal from each state.

    ``transitions`` is Q as ``source``, ``target`` and ``weight``, including transitions to
    ``GOAL_STATE``. States must be numbered consecutively from 0, rarest first. Returns ``state``,
    ``own_visits`` and ``goal_chance``.
    """
    num_blocks = math.ceil((num_states + 1) / tile_states)
    tile_size = math.ceil((num_states + 1) / num_blocks)
    with workspace(transitions.sparkSession) as store:
        ops = _TiledMatrixOps(tile_size, store)
        visits = ops.inverse(ops.system(transitions, num_blocks))
        own_visits = ops.entries(
            visits.filter("row = column"), np.diagonal, "own_visits"
        )
        last_column = visits.filter(F.col("column") == num_blocks - 1)
        goal_probs = ops.entries(last_column, lambda tile: tile[:, -1], "goal_chance")
        return materialize(
            own_visits.join(goal_probs, "state").filter(F.col("state") < num_states),
            "chain",
        )


class _TiledMatrixOps:
    """Linear algebra on block-sparse matrices with square tiles of the given size."""

    def __init__(self, tile_size: int, store: Store):
        self._side, self._store = tile_size, store

        # Nested functions are pickled by value, so executors do not need this package installed.
        def serialize(tile: np.ndarray) -> bytes:
            return pa.compress(tile.tobytes(), "lz4", asbytes=True)

        def deserialize(cell: pa.Scalar) -> np.ndarray:
            data = pa.decompress(cell.as_buffer(), 8 * tile_size * tile_size, "lz4")
            return np.frombuffer(data).reshape(tile_size, tile_size)

        self._packed = serialize
        self._unpacked = deserialize

    def system(self, transitions: DataFrame, num_blocks: int) -> DataFrame:
        """Build I - Q with the goal as its last state and a symmetric block sparsity pattern."""
        tile_size, serialize = self._side, self._packed
        goal = F.lit(num_blocks * tile_size - 1)
        target = F.when(F.col("target") == GOAL_STATE, goal).otherwise(F.col("target"))
        all_states = transitions.sparkSession.range(num_blocks * tile_size)
        entries = (
            transitions.select("source", target, -F.col("weight"))
            .union(all_states.select("id", "id", F.lit(1.0)))
            .union(all_states.select("id", goal, F.lit(0.0)))
            .toDF("i", "j", "x")
        )

        def build_tile(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            tile = np.zeros((tile_size, tile_size))
            for batch in batches:
                i, j, x = (batch[name].to_numpy() for name in "ijx")
                np.add.at(tile, (i % tile_size, j % tile_size), x)
            yield pa.record_batch(
                {"row": key[:1], "column": key[1:], "tile": [serialize(tile)]}
            )

        mirrored = entries.selectExpr(
            "inline(array((i, j, x), (j AS i, i AS j, 0D AS x)))"
        )
        keyed = mirrored.selectExpr(
            "*", f"i DIV {tile_size} AS row", f"j DIV {tile_size} AS column"
        )
        return self._store(
            keyed.groupBy(*TILE_KEYS).applyInArrow(build_tile, MATRIX_SCHEMA), "tiles"
        )

    def inverse(self, matrix: DataFrame) -> DataFrame:
        """Compute the selected inverse, covering at least the tiles present in ``matrix``."""
        levels = []
        while pivots := self._first_among_their_neighbours(matrix):
            in_row = F.col("row").isin(pivots)
            in_column = F.col("column").isin(pivots)
            diagonal = matrix.filter(in_row & in_column)
            inverted = diagonal.withColumn("tile", self._applied(np.linalg.inv, "tile"))
            inverted = self._store(inverted, "tiles")
            trailing = matrix.filter(~in_row & ~in_column)
            if trailing.isEmpty():
                break
            row_panel = matrix.filter(in_row & ~in_column)
            lower = self._summed(
                self._minus_products(matrix.filter(~in_row & in_column), inverted)
            )
            levels.append(
                (
                    inverted,
                    lower,
                    self._summed(self._minus_products(inverted, row_panel)),
                )
            )
            matrix = self._summed(trailing.union(self._products(lower, row_panel)))

        visits = inverted
        for inverted, lower, upper in reversed(levels):
            lower_tiles = self._summed(self._products(visits, lower, only=lower))
            diagonal_terms = inverted.union(
                self._products(upper, lower_tiles, only=inverted)
            )
            upper_tiles = self._summed(
                diagonal_terms.union(self._products(upper, visits, only=upper))
            )
            visits = visits.union(lower_tiles).union(upper_tiles)
        return visits

    def entries(self, matrix: DataFrame, selector: Callable, name: str) -> DataFrame:
        """Extract a vector from each tile with ``selector`` and return one row per ``state``."""
        deserialize = self._unpacked

        @F.arrow_udf("array<double>")
        def extract_values(tiles: pa.Array) -> pa.Array:
            return pa.array([selector(deserialize(tile)).tolist() for tile in tiles])

        values = matrix.select(
            "row", F.posexplode(extract_values("tile")).alias("place", name)
        )
        return values.select(
            (F.col("row") * self._side + F.col("place")).alias("state"), name
        )

    @staticmethod
    def _first_among_their_neighbours(matrix: DataFrame) -> list[int]:
        """Find pivot blocks that share no tile and can therefore be eliminated in parallel."""
        pivots = (
            matrix.groupBy("row")
            .agg(F.min("column").alias("first"))
            .filter("row = first")
        )
        return [block.row for block in pivots.collect()]

    def _applied(self, function: Callable, *column_names: str) -> Column:
        serialize = self._packed
        deserialize = self._unpacked

        def apply(*columns: pa.Array) -> pa.Array:
            return pa.array(
                [
                    serialize(function(*map(deserialize, cells)))
                    for cells in zip(*columns)
                ]
            )

        return F.arrow_udf(apply, "binary")(*column_names)

    def _products(
        self,
        left: DataFrame,
        right: DataFrame,
        only: DataFrame | None = None,
        sign: int = 1,
    ) -> DataFrame:
        """Compute the partial tile products, optionally restricted to the tile keys in ``only``."""
        left = left.toDF("row", "via", "a")
        right = right.toDF("via", "column", "b")
        terms = left.drop("a").join(right.drop("b"), "via")
        if only is not None:
            terms = terms.join(only.select(*TILE_KEYS), TILE_KEYS, "semi")
        paired = terms.join(left, ["row", "via"]).join(right, ["via", "column"])
        product = self._applied(lambda a, b: sign * (a @ b), "a", "b")
        return paired.repartition("row", "via", "column").select(
            *TILE_KEYS, product.alias("tile")
        )

    def _minus_products(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return self._products(left, right, sign=-1)

    def _summed(self, terms: DataFrame) -> DataFrame:
        serialize = self._packed
        deserialize = self._unpacked

        def sum_tiles(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            tile = sum(deserialize(term) for batch in batches for term in batch["tile"])
            yield pa.record_batch(
                {"row": key[:1], "column": key[1:], "tile": [serialize(tile)]}
            )

        return self._store(
            terms.groupBy(*TILE_KEYS).applyInArrow(sum_tiles, MATRIX_SCHEMA), "tiles"
        )
