"""Test the pipeline end to end on a corpus that exercises every stage."""

import random

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from feedmart.llm.queries import TOKENIZER_FILE
from feedmart.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from feedmart.sources.scratch import materialize
from tests.helpers import rows
from tests.llm.corpus import table, words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    tokens = words(rng, 200)
    long_text = " ".join(words(rng, 60_000, 10**6))
    # Rewrap the near-duplicate to a different line length so line deduplication keeps it.
    rewrapped = "\n".join(
        " ".join(tokens[start : start + 20]) for start in range(2, 200, 20)
    )
    records = [
        (1, " ".join(tokens), "en"),
        (2, " ".join(tokens), "en"),
        (3, rewrapped, None),
        *[(4, f"{long_text}\n{' '.join(tokens[1:])}", "en")] * 2,
        (5, "404 !!!", "en"),
        (6, None, None),
        (7, "", "en"),
        (None, "nameless", "en"),
    ]
    docs_df = input_df = table(spark, DOCUMENT_SCHEMA, records)
    *cleaning_stages, (_, last_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [[1, 2, 3, 4, 4, None], [1, 3, 4, 4], [1, 4]]
    for (_, stage), expected in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert rows(docs_df, "doc_id", "row") == [
            (doc_id, "clash") for doc_id in expected
        ]
    assert rows(docs_df, "doc_id", "text", "n_chars")[1] == (
        4,
        long_text,
        len(long_text),
    )

    pieces = rows(
        last_stage(spark, docs_df, str(tmp_path)).filter("doc_id = 4"), "piece", "ids"
    )
    *ids, eos_id = np.frombuffer(
        b"".join(ids for _, ids in pieces), TOKEN_ID_DTYPE
    ).tolist()
    assert (
        Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE))).decode(ids),
        eos_id,
    ) == (long_text, 2)


def test_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_job_writes_sequences_and_refuses_to_overwrite_output(spark, tmp_path):
    records = [
        (1, "one two", "en"),
        (2, "one two", "en"),
        (3, "three", "en"),
        (4, "404", "en"),
    ]
    table(spark, DOCUMENT_SCHEMA, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = [str(tmp_path), str(tmp_path / "sequences")]
    corpus_pipeline.main(args)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
    (sequence,) = spark.read.parquet(args[1]).collect()
    assert (
        sorted(sequence.doc_ids) == [1, 3]
        and len(sequence.ids) == 5 * TOKEN_ID_DTYPE.itemsize
    )
