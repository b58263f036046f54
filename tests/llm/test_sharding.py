"""Test extendible hash sharding against a reference that splits buckets recursively."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tillbook.llm import queries, sharding


def text_size_bytes(text: str | None) -> int:
    return len((text or "").encode())


def reference_prefixes(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Return each document's expected shard prefix, given (doc_id, text, hash bits) rows."""
    if len(rows) < 2 or sum(text_size_bytes(text) for _, text, _ in rows) <= max_bytes:
        return {doc_id: prefix for doc_id, _, _ in rows}
    left, right = (
        [row for row in rows if row[2].startswith(prefix + bit)] for bit in "01"
    )
    return reference_prefixes(left, max_bytes, prefix + "0") | reference_prefixes(
        right, max_bytes, prefix + "1"
    )


def assigned_prefixes(rows: list[tuple], max_bytes: int) -> dict[int, str]:
    assigned = sharding.assign(
        documents(rows), sharding.directory(documents(rows), max_bytes)
    )
    return dict(assigned.select("doc_id", "shard_prefix").collect())


@pytest.mark.parametrize("bits_per_pass", [2, 10])
def test_splits_only_oversized_buckets(as_if_large, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    rows = [(n, generate_text(n, 900 if n % 97 == 0 else n % 40)) for n in range(400)]
    hashed = documents(rows).withColumn(
        "bits", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    )
    expected = reference_prefixes(hashed.collect(), 3000)
    assert assigned_prefixes(rows, 3000) == expected
    assert len(set(map(len, expected.values()))) > 3


def test_shard_at_exact_size_limit_is_not_split(spark):
    rows = [(1, "éé"), (2, "ab"), (3, None)]
    assert set(assigned_prefixes(rows, 6).values()) == {""}
    assert assigned_prefixes(rows, 5)[1] != assigned_prefixes(rows, 5)[2]


def test_adding_documents_only_extends_prefixes(spark):
    rows = [(n, generate_text(n, 20)) for n in range(300)]
    before = assigned_prefixes(rows[:200], 2500)
    after = assigned_prefixes(rows, 2500)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert 0 < sum(after[doc_id] == prefix for doc_id, prefix in before.items()) < 200


def test_edge_case_rows_are_written_once_and_only_single_row_shards_exceed_limit(
    spark, tmp_path
):
    rows = (
        edge_case_rows()
        + [(77, generate_text(8, 20))] * 200
        + [(None, generate_text(n, 20)) for n in range(100)]
    )
    input_df = with_conflicting_columns(documents(rows))
    stored = sharding.write_shards(input_df, str(tmp_path / "shards"), 4000)
    assert_same_rows(
        stored.select("doc_id", "text", "depth"), [(*row, "x") for row in rows]
    )
    shard_bytes, row_counts = Counter(), Counter()
    for shard_id, text in stored.select("shard_id", "text").collect():
        shard_bytes[shard_id] += text_size_bytes(text)
        row_counts[shard_id] += 1
    assert all(
        shard_bytes[shard] <= 4000 or row_counts[shard] == 1 for shard in shard_bytes
    )
    assert len(list(tmp_path.glob("shards/shard_id=*/*.parquet"))) == len(shard_bytes)


def test_empty_table_has_one_empty_shard(spark, tmp_path):
    assert_same_rows(sharding.directory(documents([])), [(1, 0)])
    assert (
        sharding.write_shards(documents([]), str(tmp_path / "shards")).collect() == []
    )


def test_shards_query(spark, small_data):
    rows = stored_rows(small_data, "documents", "doc_id", "text")
    result = queries.document_shards(spark, small_data).select("doc_id", "n_bytes")
    assert_same_rows(result, [(doc_id, text_size_bytes(text)) for doc_id, text in rows])
