"""Removal effect of each session medium in a first-order Markov chain of user paths.

A path runs from Start through the user's touches to Buy or Lost. Let N[i, j] be the expected
number of visits to medium j from medium i, b[j] the conversion probability from j, and v[j] the
expected visits to j from Start. The probability of ever reaching j is then v[j] / N[j, j], and
removing j lowers the overall conversion probability by that value times b[j]. A single
fundamental matrix N therefore gives the removal effect of every medium.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import (
    PURCHASE,
    SESSION_START,
    event_name_in,
    touch_medium,
    visitor_events,
)
from tillbook.operators.chains import GOAL_STATE, TILE_STATES, solve_markov_chain
from tillbook.operators.running import with_preceding_aggregates
from tillbook.scratch import materialize

# Sentinel end timestamp for the path of a user with no purchase.
MAX_TIMESTAMP = 2**63 - 1


def removal_effects(events: DataFrame, tile_states: int = TILE_STATES) -> DataFrame:
    """Return each medium's touch count and the conversion probability with and without it."""
    transitions = materialize(count_transitions(events), "moves")
    states = materialize(_state_stats(transitions), "states")
    num_states, num_paths, num_conversions = states.agg(
        F.count("*"), F.sum("starts"), F.sum("buys")
    ).first()
    solution = solve_markov_chain(
        _transition_probabilities(transitions, states), num_states, tile_states
    )

    # In a chain fitted to complete paths, expected visits and outcomes equal the observed ones.
    conversion_prob = F.lit(num_conversions / num_paths if num_paths else 0.0)
    reach_prob = F.col("touches") / F.lit(num_paths) / F.col("own_visits")
    prob_after_removal = F.greatest(
        conversion_prob - reach_prob * F.col("goal_chance"), F.lit(0.0)
    )
    return states.join(solution, "state").select(
        F.col("medium").alias("touch_medium"),
        "touches",
        conversion_prob.alias("buy_probability"),
        prob_after_removal.alias("buy_probability_without"),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``source`` to ``target`` across all paths, as ``moves``.

    A null source is Start. A null target is an absorbing state: Buy if ``bought``, otherwise Lost.
    """
    is_terminal = F.col("medium").isNull()
    with_previous = with_preceding_aggregates(
        _path_nodes(events).withColumn("is_end", is_terminal),
        [USER],
        ["instant", "is_end", "medium"],
        maxima={
            "ended": is_terminal,
            "previous": F.when(~is_terminal, F.struct("instant", "medium")),
        },
    )
    on_path = ~F.col("ended").eqNullSafe(True) & (
        ~is_terminal | F.col("previous").isNotNull()
    )

    def build_transition(source_col: str, count: Column) -> Column:
        return F.struct(
            F.col(source_col).alias("source"), count.cast("bigint").alias("moves")
        )

    incoming_and_self_loops = F.array(
        build_transition("previous.medium", F.lit(1)),
        build_transition("medium", F.col("n") - 1),
    )
    return (
        with_previous.filter(on_path)
        .select(
            F.inline(incoming_and_self_loops),
            F.col("medium").alias("target"),
            (is_terminal & (F.col("instant") < MAX_TIMESTAMP)).alias("bought"),
        )
        .filter("moves > 0")
        .groupBy("source", "target", "bought")
        .agg(F.sum("moves").alias("moves"))
    )


def _path_nodes(events: DataFrame) -> DataFrame:
    """Return each user's touches, with duplicates counted in ``n``, plus one terminal node.

    The terminal node has a null medium and the timestamp of the first purchase, or
    ``MAX_TIMESTAMP`` if there is none. Every event emits a candidate end timestamp, so the
    aggregation that counts touches can also select the earliest end.
    """
    event_ts = F.col("event_timestamp")
    path_events = visitor_events(events).filter(event_name_in(SESSION_START, PURCHASE))
    mediums = F.explode(F.array_distinct(F.array(touch_medium(), F.lit(None)))).alias(
        "medium"
    )
    candidate_end_ts = (
        F.when(event_name_in(PURCHASE), event_ts).otherwise(MAX_TIMESTAMP).alias("end")
    )
    is_touch = F.col("medium").isNotNull()
    return (
        path_events.select(USER, event_ts, candidate_end_ts, mediums)
        .groupBy(USER, "medium", F.when(is_touch, event_ts).alias("touched_at"))
        .agg(
            F.min("end").alias("end"),
            F.when(is_touch, F.count("*")).otherwise(1).alias("n"),
        )
        .select(USER, "medium", F.coalesce("touched_at", "end").alias("instant"), "n")
    )


def _state_stats(transitions: DataFrame) -> DataFrame:
    """Count touches, path starts and conversions per medium; index states by ascending touches."""
    count = F.col("moves")
    medium_stats = transitions.groupBy(
        F.coalesce("target", "source").alias("medium")
    ).agg(
        F.sum(F.when(F.col("target").isNotNull(), count)).alias("touches"),
        F.sum(F.when(F.col("source").isNull(), count).otherwise(0)).alias("starts"),
        F.sum(F.when(F.col("bought"), count).otherwise(0)).alias("buys"),
    )
    return with_preceding_aggregates(
        medium_stats, [], ["touches", "medium"], sums={"state": F.lit(1)}
    )


def _transition_probabilities(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute medium-to-medium and medium-to-Buy transition probabilities, keyed by state index."""
    sources = states.select(F.col("medium").alias("source"), "state", "touches")
    targets = states.select(
        F.col("medium").alias("target"), F.col("state").alias("next_state")
    )
    indexed_transitions = transitions.join(sources, "source").join(targets, "target")
    to_medium = indexed_transitions.select(
        "state", "next_state", F.col("moves") / F.col("touches")
    )
    to_buy = states.select("state", F.lit(GOAL_STATE), F.col("buys") / F.col("touches"))
    return to_medium.union(to_buy).toDF("source", "target", "weight")
