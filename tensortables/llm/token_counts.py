"""Exact token statistics from a histogram of encoded lengths.

Each text is tokenized once, in full, and only its length is kept. The histogram has one row per
distinct length. Totals, quantiles and truncation statistics are derived from its suffix sums
without rescanning the corpus.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensortables.llm import words
from tensortables.llm.running_totals import with_exclusive_running_totals
from tensortables.sources.storage import truncate_lineage

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern, applied before the byte-level BPE merges of a rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LENGTHS_PER_BUCKET = 1024
# tiktoken's built-in splitter overflows its stack on whitespace runs much longer than this.
_MAX_WHITESPACE_RUN = 200_000

TokenCounter = Callable[[list[str]], list[int]]


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "pass a vocabulary file, or set TOKENIZER_DIR to a folder of them"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def token_count(spark: SparkSession, text: Column | str, vocabulary: str) -> Column:
    """Return the number of tokens in a text, excluding special tokens, or 0 for null.

    ``vocabulary`` is a local ``.tiktoken``, ``.json`` or ``.model`` file. It is broadcast, so the
    executors need no local copy. Special token strings in the input are encoded as ordinary text.
    """
    loaders = {
        ".tiktoken": _load_tiktoken_counter,
        ".json": _load_huggingface_counter,
        ".model": _load_sentencepiece_counter,
    }
    if Path(vocabulary).suffix not in loaders:
        raise ValueError(f"{vocabulary} is not one of {', '.join(loaders)}")
    load_counter = loaders[Path(vocabulary).suffix]
    content = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = load_counter(content.value)
        for texts in batches:
            chunks = words.chunk_batches([pa.record_batch({"text": texts})])
            lengths = [
                n for chunk in chunks for n in count_tokens(chunk["text"].to_pylist())
            ]
            yield pa.array(lengths, pa.int64())

    return count(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Return one row per distinct token count of ``text``.

    Besides ``n_tokens`` and ``n_docs``, each row has the number of documents of at least that
    length (``docs_at_least``), their token total (``tokens_at_least``), the token total after
    truncating every document to that length (``truncated_tokens``), the fraction of documents of
    at most that length (``quantile``), ``total_docs`` and ``total_tokens``.

    Null and empty texts have length 0, duplicate rows are counted separately, other columns are
    ignored, and empty input produces an empty histogram.
    """
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    lengths = documents.select(
        token_count(documents.sparkSession, "text", vocabulary).alias("n_tokens")
    )
    counts = truncate_lineage(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )
    total_docs, total_tokens = (
        F.lit(total).cast("bigint")
        for total in counts.agg(F.sum(n_docs), F.sum(n_docs * length)).first()
    )
    sum_columns = {"shorter_docs": n_docs, "shorter_tokens": n_docs * length}
    bucket = F.floor(length / _LENGTHS_PER_BUCKET)
    docs_at_least = total_docs - F.col("shorter_docs")
    return with_exclusive_running_totals(
        counts, sum_columns, [], bucket, ["n_tokens"]
    ).select(
        length,
        n_docs,
        docs_at_least.alias("docs_at_least"),
        (total_tokens - F.col("shorter_tokens")).alias("tokens_at_least"),
        (F.col("shorter_tokens") + length * docs_at_least).alias("truncated_tokens"),
        ((F.col("shorter_docs") + n_docs) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Return the total token count after truncating documents to each context limit."""

    def truncated_total(limit: int) -> Column:
        # The excess is maximized by the histogram suffix of documents longer than the limit.
        excess = F.max(F.col("tokens_at_least") - limit * F.col("docs_at_least"))
        return F.zeroifnull(F.max("total_tokens") - F.greatest(excess, F.lit(0)))

    return dict(
        zip(limits, histogram.agg(F.array(*map(truncated_total, limits))).first()[0])
    )


def quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> dict[float, int | None]:
    """Return the smallest length that reaches each quantile, or None if there are no documents."""
    min_lengths = (
        F.min(F.when(F.col("quantile") >= p, F.col("n_tokens"))) for p in probabilities
    )
    return dict(zip(probabilities, histogram.agg(F.array(*min_lengths)).first()[0]))


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    import regex
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def build_encoder(pattern: str) -> Callable[[str], list[int]]:
        options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
        return tiktoken.Encoding("vocabulary", **options).encode_ordinary

    encode_text = build_encoder(SPLIT_PATTERN)

    def count_tokens(text: str) -> int:
        whitespace_runs = (
            regex.findall(r"\s{2,}", text) if len(text) > _MAX_WHITESPACE_RUN else ()
        )
        if all(len(run) <= _MAX_WHITESPACE_RUN for run in whitespace_runs):
            return len(encode_text(text))
        encode_piece = build_encoder("(?s).+")
        return sum(
            len(encode_piece(piece[0])) for piece in regex.finditer(SPLIT_PATTERN, text)
        )

    return lambda texts: list(map(count_tokens, texts))


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
