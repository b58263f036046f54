"""Small test corpora. All texts in this module are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.rows import make_df
from tillbook.llm.tokenizing import TOKEN_DTYPE

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Force large-data code paths on small inputs: shuffle joins, many partitions, small Arrow batches.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  two   spaces, isn't it?\n\n \n'LL 'll''s a.b,c. 12,345.6 ",
    "naïve ΣΟΦΟΣ İstanbul é ́x 日本語 🔔👩‍👩‍👧 ﬁn",
    "no  break    \u0085 wide　 x \x1c \x00 nul﻿ .",
    "<|endoftext|> and <|startoftext|>",
    "same line\nsame line\n\n\nsame line\r\n \n \n",
]

# Column names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row count key node bucket component fingerprint signature ids decoded counts kept tokens pieces
    piece start length size number rank offset sequence_id class_id leads address depth index
    shard_id part marked bytes words score secrets junk quality block width blocks
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = Random(seed)
    syllables = "ka lo mi ren tu sa bé on ith wa del fu".split()
    parts = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0]
        for _ in range(num_words)
    ]
    return "".join(parts).strip().capitalize()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, duplicate rows and ids, and null and negative ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
                generate_text(2, 40),
                generate_text(3, 700),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(4, 25)),
        (None, generate_text(5, 30)),
        (-7, generate_text(6, 12)),
    ]


def documents(rows: Iterable[tuple]) -> DataFrame:
    return make_df(DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    tokenizer_path: str, texts: Iterable[str | None], eos_id: int = 2
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [eos_id]
        for t in texts
    ]


def token_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, TOKEN_DTYPE).tobytes()
