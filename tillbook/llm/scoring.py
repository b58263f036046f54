"""Score every document with a language model trained on part of the same corpus.

The model is context-tree weighting over bytes, so it needs no vocabulary and suits any language. A
word unigram model with add-one smoothing serves as a baseline. Both use ASCII-lower-cased text, and
both are built from exact counts over all training documents.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import context_trees, counting
from tillbook.llm.batches import sanitize_text
from tillbook.llm.words import split_words
from tillbook.scratch import materialize, workspace

CONTEXT_BYTES = 4

WORD_EXTRACTOR = counting.KeyExtractor(
    lambda texts: split_words(pc.ascii_lower(texts)), "binary"
)


def score(
    documents: DataFrame, held_out: Column, depth: int = CONTEXT_BYTES
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score all rows.

    To score one corpus against another, union them and hold out the one to score. Output columns:

    - ``doc_id`` and ``held_out``;
    - ``n_tokens`` (words plus an end token), ``n_known`` (those seen in training), ``train_tokens``
      and ``base_score``, the sum of log10((count + 1) / (train_tokens + distinct tokens + 1));
    - ``score``, the log10 probability of the bytes and end token given ``depth`` bytes of context,
      and ``bits_per_byte``, their mean code length.

    A null or empty text has only the end token. Duplicate rows are counted separately. Without
    training rows, every byte costs eight bits and the base score is 0.
    """
    texts = documents.select(
        "doc_id",
        sanitize_text().alias("text"),
        (~F.coalesce(held_out, F.lit(False))).alias("marked"),
    )
    ngram_extractor = counting.KeyExtractor(
        lambda batch: context_trees.grams(pc.ascii_lower(batch), depth), "long"
    )
    with workspace(documents.sparkSession) as store:
        with workspace(documents.sparkSession) as store_temp:
            ngram_counts = store_temp(counting.count(texts, ngram_extractor), "grams")
            code_lengths = store(
                context_trees.code_lengths(ngram_counts, depth, store_temp), "costs"
            )

        word_counts = store(counting.count(texts, WORD_EXTRACTOR), "words")
        train_count = F.col("marked")
        n_train_words, vocab_size = word_counts.agg(
            F.sum(train_count), F.count_if(train_count > 0)
        ).first()
        word_lookup = word_counts.select(
            "key",
            "occurrences",
            F.lit(1).cast("long").alias("words"),
            (train_count > 0).cast("long").alias("known"),
            F.log10(train_count + 1).alias("log_counts"),
        )
        # The end token occurs once in each training document.
        n_end_tokens = texts.filter("marked").count()
        train_tokens = (n_train_words or 0) + n_end_tokens
        end_in_vocab = int(n_end_tokens > 0)
        log_total = F.log10(F.lit(train_tokens + vocab_size + end_in_vocab + 1))

        texts_with_size = texts.withColumn("bytes", F.octet_length("text"))
        sums = counting.with_lookup_sums(
            texts_with_size,
            [(WORD_EXTRACTOR, word_lookup), (ngram_extractor, code_lengths)],
            store,
        )
        n_tokens = F.col("words") + 1
        log_counts = F.col("log_counts") + F.log10(F.lit(n_end_tokens + 1))
        scores = sums.select(
            "doc_id",
            (~F.col("marked")).alias("held_out"),
            n_tokens.alias("n_tokens"),
            (F.col("known") + end_in_vocab).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
            (F.col("bits") / (F.col("bytes") + 1)).alias("bits_per_byte"),
        )
        return materialize(scores, "scores")
