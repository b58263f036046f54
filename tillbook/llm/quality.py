"""Filter low-quality documents with a fixed base rule and a decision list learned from labels.

Statistics are computed over each full text. The rules compile to one ordered CASE expression over
them, so each rejection has a reason and applying the rules needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import decision_lists
from tillbook.llm.batches import sanitize_text
from tillbook.llm.decision_lists import Rule
from tillbook.llm.text_statistics import compute_text_counts, compute_text_features
from tillbook.operators.joins import broadcast_if_small
from tillbook.scratch import working_copy

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BASE_RULE = "base"

MAX_EXAMPLES = 50_000


def learn_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that identify documents whose ``quality`` in ``labels`` is 0 rather than 1.

    The training set is the ``max_examples`` labelled ids with the lowest hashes; only their
    features are collected to the driver. Null ids, other label values and ids with conflicting
    labels are ignored, and duplicate rows count once. The base rule is applied first, so examples
    that it rejects are excluded. No rules are returned if either class has no examples left.
    """
    examples = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter("worst = best")
        .select("doc_id", (F.col("best") == 0).alias("junk"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with working_copy(examples, "examples") as sample_df:
        labelled_df = documents.select("doc_id", "text").join(
            broadcast_if_small(sample_df, 32), "doc_id"
        )
        counts_df = labelled_df.select(
            "doc_id", "junk", compute_text_counts(sanitize_text()).alias("counts")
        )
        features = compute_text_features(F.col("counts"))
        table = (
            counts_df.filter(~_fails_base_rule(F.col("counts")))
            .distinct()
            .orderBy(F.xxhash64("doc_id", "counts"))
            .limit(max_examples)
            .select("junk", *(value.alias(name) for name, value in features.items()))
            .toArrow()
        )
    columns = {name: table[name].to_numpy() for name in features}
    return decision_lists.fit_rules(columns, table["junk"].to_numpy())


def assess_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``rejected_by`` for each row.

    A text fails the base rule if it has fewer than 10 words (including null and empty texts) or if
    more than 20% of its words are in repeated n-grams. ``rejected_by`` is then 'base'. Otherwise it
    is the first matching rule in ``rules``, or null if the document is kept.
    """
    counts = F.col("counts")
    reason = _rejected_by(counts, rules)
    return documents.select(
        "doc_id", compute_text_counts(sanitize_text()).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        _fails_base_rule(counts).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with their columns unchanged."""
    counts_df = documents.select(
        F.struct("*").alias("row"), compute_text_counts(sanitize_text()).alias("counts")
    )
    return counts_df.filter(_rejected_by(F.col("counts"), rules).isNull()).select(
        "row.*"
    )


def _fails_base_rule(counts: Column) -> Column:
    n_words = counts["n_words"]
    n_repeated = counts["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _rejected_by(counts: Column, rules: Sequence[Rule]) -> Column:
    matched_rule = decision_lists.first_match(rules, compute_text_features(counts))
    return F.when(_fails_base_rule(counts), BASE_RULE).otherwise(matched_rule)
