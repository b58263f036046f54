"""Queries that run each corpus operator on a full input table, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    bpe,
    chat,
    near_duplicates,
    neighbours,
    packing,
    quality,
    scoring,
    secret_scans,
    sharding,
    token_files,
)
from tillbook.llm.tables import read_table
from tillbook.llm.tokenizing import resolve_tokenizer_path
from tillbook.operators.projection import select_with_pushdown_barrier
from tillbook.scratch import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"

END_ID = 2
SEQUENCE_TOKENS = 1024

FOLDS, HELD_OUT_FOLD = 7, 2
QUERY_EVERY, NEIGHBOURS = 20, 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning digests of the token ids and the decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    encoded = bpe.encode(_read_documents(spark, data_dir), ranks).select(
        "doc_id", "ids"
    )
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.classes(_read_documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    return packing.pack(
        build_pieces(_read_documents(spark, data_dir)).drop("tokens"), SEQUENCE_TOKENS
    )


def build_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into chunks for packing, with ``tokens`` and an ``ids_crc32`` checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    chunks = packing.tokenize_and_split(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("tokens"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules learned from the labels."""
    documents = _read_documents(spark, data_dir)
    rules = quality.learn_rules(documents, read_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed_df = quality.assess_quality(documents, rules)
    return assessed_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text and return each document's shard."""
    sharded_df = sharding.write_shards(
        _read_documents(spark, data_dir), new_scratch_path(spark, "shards")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded_df.select(
        "doc_id", "shard_id", "shard_prefix", n_bytes.alias("n_bytes")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read back and summarise each one."""
    path = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(STORAGE_TOKENIZER)
    token_files.write(_read_documents(spark, data_dir), path, tokenizer_path, END_ID)
    tokens_df = token_files.read(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return scoring.score(
        _read_documents(spark, data_dir), held_out=fold == HELD_OUT_FOLD
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with a match count for each pattern.

    A pattern's span covers its whole match, which for an assignment includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    documents = _read_documents(spark, data_dir)
    kinds = secret_scans.PATTERNS
    ranks = secret_scans.build_word_ranks(documents)
    return secret_scans.scan(documents, ranks, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        _sha256(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.guess_cost").alias("lowest_guess_cost"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and summarise what is parsed back from each one's text and loss mask.

    A digest needs the full conversation, so the few multipart conversations are reassembled first.
    """
    loss_text = chat.extract_loss_text(F.col("text"), F.col("loss_spans"))
    parts = chat.format_parts(turns).withColumn("trained", loss_text)
    reassembled = (
        parts.filter(~F.col("is_whole"))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "text", "trained"))).alias(
                "parts"
            )
        )
        .select(
            "conv_id", F.array_join("parts.text", ""), F.array_join("parts.trained", "")
        )
    )
    conversations = select_with_pushdown_barrier(
        parts.filter("is_whole")
        .select("conv_id", "text", "trained")
        .union(reassembled),
        "conv_id",
        chat.parse_turns(F.col("text")).alias("turns"),
        "trained",
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _sha256(F.col("trained")).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
