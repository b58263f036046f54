"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the input data directory. Its
output is checkpointed as Parquet in shared storage, so losing an executor recomputes at most part
of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import near_duplicates, packing, quality, secret_scans
from tillbook.llm.queries import SEQUENCE_TOKENS, build_pieces
from tillbook.llm.tables import read_table
from tillbook.scratch import materialize, workspace


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rule and the rules learned from ``labels``.

    Null and empty texts are dropped. Duplicate rows get the same verdict. If there are no labels,
    only the base rule applies.
    """
    return quality.filter_by_quality(
        docs, quality.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact or near duplicates.

    Identical rows also count as duplicates, as do all texts without words. Null ids sort last.
    """
    return near_duplicates.deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and update ``n_chars`` to the new length.

    No rows are dropped. A null text stays null and keeps its original ``n_chars``.
    """
    redacted_df = secret_scans.redact(docs, secret_scans.build_word_ranks(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece: ``tokens``, ``sequence_id``, ``offset``.

    Every row is packed; a null or empty text yields only the end-of-text token. Use
    ``packing.sequences`` to aggregate the result to one row per sequence.
    """
    return packing.pack(build_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_junk),
    ("near_dedup", drop_copies),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    *cleaning_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for name, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
