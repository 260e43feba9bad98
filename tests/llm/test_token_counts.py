"""Test the token length histogram against counts from tokenizing each text locally."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tensortables.llm import queries, token_counts
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|> </s>",
    *(generate_text(key % 20, key % 20) for key in range(50)),
]


def vocabulary(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_token_lengths(texts, filename="byte_bpe_50k.json"):
    texts = [text or "" for text in texts]
    if filename.endswith(".model"):
        return np.array(
            list(map(len, SentencePieceProcessor(vocabulary(filename)).encode(texts)))
        )
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return np.array(
        list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))
    )


def expected_length_distribution(lengths):
    return [
        (
            n,
            (lengths == n).sum(),
            (lengths >= n).sum(),
            lengths[lengths >= n].sum(),
            lengths.clip(max=n).sum(),
            (lengths <= n).mean(),
            len(lengths),
            lengths.sum(),
        )
        for n in np.unique(lengths)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@pytest.mark.usefixtures("as_if_large")
def test_histogram_truncated_totals_and_quantiles_match_reference(spark, name):
    lengths = get_token_lengths(TEXTS, name)
    docs_df = documents(spark, [(None, text) for text in TEXTS])
    histogram_df = token_counts.length_histogram(docs_df, vocabulary(name))
    assert collect_sorted_rows(histogram_df) == expected_length_distribution(lengths)
    limits = [0, 1, 7, 2048, 10**9]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    truncated = token_counts.truncated_totals(histogram_df, limits)
    assert truncated == {limit: lengths.clip(max=limit).sum() for limit in limits}
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert token_counts.quantiles(histogram_df, probabilities) == dict(
        zip(probabilities, expected)
    )


def test_token_count_is_exact_for_long_whitespace_run(spark):
    text = "before" + "\n" * 1_200_000 + " after"
    count_col = token_counts.token_count(
        spark, "text", token_counts.default_vocabulary()
    )
    assert (
        documents(spark, [(1, text)]).select(count_col).first()[0]
        == get_token_lengths([text])[0]
    )


def test_empty_table_and_unsupported_vocabulary_file(spark):
    histogram_df = token_counts.length_histogram(
        documents(spark, []), token_counts.default_vocabulary()
    )
    assert histogram_df.collect() == []
    assert token_counts.truncated_totals(histogram_df, [8]) == {8: 0}
    assert token_counts.quantiles(histogram_df, [0.5]) == {0.5: None}
    with pytest.raises(ValueError, match="is not one of"):
        token_counts.token_count(spark, "text", "words.txt")


def test_query_matches_reference(spark, tiny_dir):
    lengths = get_token_lengths(
        row["text"] for row in read_stored_rows(tiny_dir, "documents")
    )
    assert collect_sorted_rows(
        queries.token_lengths(spark, tiny_dir)
    ) == expected_length_distribution(lengths)
