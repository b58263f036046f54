"""Test that encoding distinct words matches full-text encoding by the tokenizers library."""

from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, reference_token_ids
from tillbook.llm import queries
from tillbook.llm.tokenizing import (
    TextEncoder,
    as_token_bytes,
    make_document_encoder,
    resolve_tokenizer_path,
)


def edge_case_texts() -> list[str | None]:
    rng = Random(3)
    alphabet = [*"  \n\t'.,!sSta1éΣİ \u0085 \x1c日̸́", "'ll"]
    random_texts = ["".join(rng.choices(alphabet, k=n % 25)) for n in range(4000)]
    code_point_texts = [
        f"the{c}= x{c}  {c}<\u0338 {c}.." for c in map(chr, range(0x900))
    ]
    return EDGE_CASE_TEXTS + random_texts + code_point_texts


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.STORAGE_TOKENIZER])
def test_token_ids_match_full_text_encoding(spark, name):
    path = resolve_tokenizer_path(name)
    texts = edge_case_texts()
    ids = make_document_encoder(spark, path, 2)(pa.array(texts))
    assert ids.lists().to_pylist() == reference_token_ids(path, texts)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    ids = make_document_encoder(spark, path, 9)(pa.array(edge_case_texts()))
    assert ids.lists().to_pylist() == reference_token_ids(path, edge_case_texts(), 9)


def test_added_tokens_are_not_split(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    tokenizer.add_tokens(["<tool>", "New York"])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    texts = ["a <tool> from New York"]
    ids = make_document_encoder(spark, path, 2)(pa.array(texts))
    assert ids.lists().to_pylist() == reference_token_ids(path, texts)


def test_repeated_words_are_encoded_once():
    seen_chunks = []

    def encode_one_id_per_byte(chunks: pa.Array) -> pa.Array:
        seen_chunks.extend(chunks.to_pylist())
        return as_token_bytes(list(map(list, chunks.to_pylist())))

    encoder = TextEncoder(encode_one_id_per_byte)
    seen_chunks.clear()
    for text in ("The cat, the café cat!", "The café!"):
        assert encoder.encode(pa.array([text])).values.tolist() == list(text.encode())
    assert b"|".join(seen_chunks).decode() == "The| cat|,| the| café|!"
