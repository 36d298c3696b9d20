"""Test BPE encoding against tiktoken and decoding against the original text."""

import base64
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from feedmart.llm import bpe, queries
from feedmart.llm.tokens import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    unpack_token_ids,
    resolve_tokenizer_path,
)
from tests.helpers import sort_rows, get_physical_plan, rows
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        resolve_tokenizer_path(queries.RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


def test_hash_is_minimal_and_perfect():
    keys = np.random.default_rng(5).integers(0, 2**64, 50_000, np.uint64)
    assert sorted(bpe.PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_encoding_matches_tiktoken_on_mixed_whitespace_and_scripts(
    vocabulary, expected_ids
):
    rng = random.Random(6)
    spaces = [chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()]
    parts = [*spaces, *"     \n\naé€語😀'1².́᠎​\x00", "'s", "'ll", "the", "aaa"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    encoded = TextEncoder(vocabulary.encode).encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded] == list(
        map(expected_ids, texts)
    )


def test_handles_edge_case_rows(spark, vocabulary, expected_ids):
    records = [(1, None), (2, ""), (None, "<|endoftext|>"), (4, "ab" * 20_000)]
    records += [(5, "so on " * 10**6), (6, "it's twice"), (6, "it's twice")]
    result = bpe.decode(bpe.encode(documents(spark, records), vocabulary), vocabulary)
    assert rows(
        result.select("doc_id", unpack_token_ids("ids"), "decoded")
    ) == sort_rows(
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in records
    )
    single_pass_df = bpe.round_trip(documents(spark, records), vocabulary)
    assert rows(single_pass_df, "ids", "decoded") == rows(result, "ids", "decoded")
    assert (
        rows(bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)) == []
    )


def test_sample_corpus_round_trips(spark, sample_dir, sample_documents, expected_ids):
    def expected_summary(text):
        ids = np.array(expected_ids(text), TOKEN_ID_DTYPE)
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    result = queries.bpe_round_trip(spark, sample_dir)
    assert rows(result) == [
        (row["doc_id"], *expected_summary(row["text"])) for row in sample_documents
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([np.array([10**6], TOKEN_ID_DTYPE).tobytes()]))
