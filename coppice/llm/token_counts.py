"""Count tokens exactly, encoding long documents in parallel as overlapping chunks.

A byte-level tokenizer splits text into pre-tokens from left to right with no lookbehind, and no
token spans two pre-tokens. A chunk that starts inside a pre-token is split incorrectly at first,
but once it hits a true boundary it matches the full text's splits until near its own end. The first
chunk starts on a true boundary. So a boundary is correct if a chunk reports it well before its end
and the next chunk reports it too, and the two counts are spliced there. If two chunks share no such
boundary, as inside one very long pre-token, the document is retried with a larger overlap.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from coppice.llm.tables import ROW_KEY, row_key, select_texts
from coppice.llm.texts import WordCache, slices, split_at_spaces, segment_sums
from coppice.llm.tokenizer_files import BYTE_LEVEL_FAMILY, read_tokenizer
from coppice.operators.joins import broadcast_if_small
from coppice.runtime import broadcast_object, checkpoint

CHUNK_GROWTH_FACTOR = 8
WORDS_PER_BATCH = 4_096

# The split pattern looks at most this many characters beyond the end of a pre-token.
LOOKAHEAD = 3


class _TokenCounter:
    """A tokenizer and a cache of per-word token counts, reused for a Python worker's lifetime."""

    def __init__(self, spec: dict):
        self._definition = json.dumps(spec)
        self._memo = WordCache(pa.int64())
        special_token_lengths = [
            len(token["content"]) for token in spec["added_tokens"]
        ]
        # Splits this close to a chunk's end are unreliable, e.g. if a special token is truncated.
        self.unstable_chars = LOOKAHEAD + max(special_token_lengths, default=0)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _count_words(self, words: pa.Array) -> pa.Array:
        def count_batch(batch: tuple[str, ...]) -> pa.Array:
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            return pa.array(encoded.word_ids, pa.int64()).value_counts().field("counts")

        batch_counts = map(count_batch, batched(words.to_pylist(), WORDS_PER_BATCH))
        return pa.chunked_array(batch_counts, pa.int64()).combine_chunks()

    def count_whole(self, texts: pa.Array) -> pa.Array:
        """Count tokens in single-chunk texts.

        These need no token offsets, so each distinct word is encoded only once.
        """
        words, offsets = split_at_spaces(texts)
        counts = self._memo.results(words, self._count_words).to_numpy()
        return pa.array(segment_sums(counts, offsets))


def _count_short_text_tokens(
    batches: Iterator[pa.RecordBatch], counter: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n_tokens = counter.value.count_whole(batch["text"])
        yield batch.drop_columns("text").append_column("n_tokens", n_tokens)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks that start ``step`` characters apart and overlap by ``overlap``."""
    for batch in slices(batches):
        chunks = [
            (row_idx, start, text[start : start + step + overlap])
            for row_idx, text in enumerate(batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap, 1), step)
        ]
        row_indices, starts, texts = map(pa.array, zip(*chunks))
        doc_metadata = batch.drop_columns("text").take(row_indices)
        yield doc_metadata.append_column("start", starts).append_column("text", texts)


def _piece_starts(
    encoding: Encoding, token_indices: range, span: range
) -> Iterator[tuple[int, int]]:
    """Yield ``(character offset in span, token index)`` for each pre-token starting in ``span``."""
    for i in token_indices:
        start = encoding.token_to_chars(i)[0]
        if start >= span.stop if token_indices.step > 0 else start < span.start:
            return
        is_boundary = not i or encoding.token_to_word(i - 1) != encoding.token_to_word(
            i
        )
        if is_boundary and start in span:
            yield start - span.start, i


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], counter: Broadcast, step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's token count and the stable boundaries in its head and tail overlaps."""
    stable_chars = overlap - counter.value.unstable_chars
    boundary_type = pa.map_(pa.int32(), pa.int64())
    summary_type = pa.struct(
        {"n_tokens": pa.int64(), "head": boundary_type, "tail": boundary_type}
    )

    def summarise_chunk(text: str) -> tuple:
        encoding = counter.value.encode(text)
        token_indices = range(len(encoding))
        head = _piece_starts(encoding, token_indices, range(stable_chars))
        tail = _piece_starts(
            encoding, token_indices[::-1], range(step, step + stable_chars)
        )
        return len(token_indices), list(head), list(tail)

    for batch in slices(batches):
        summaries = pa.array(
            map(summarise_chunk, batch["text"].to_pylist()), summary_type
        )
        yield batch.drop_columns("text").append_column("chunk", summaries)


def _count_chunked_tokens(
    texts: DataFrame, counter: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Return ``(key, n_bytes, copies, n_tokens, n_chunks)`` for each distinct document.

    ``n_tokens`` is null if any adjacent chunks failed to align.
    """
    doc_schema = f"key {ROW_KEY}, n_bytes bigint"
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, step=step, overlap=overlap),
        f"{doc_schema}, start bigint, text string",
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(n_partitions, "key", "start")
    distinct_chunks = repartitioned.groupBy(*chunks.columns).agg(
        F.count("*").alias("copies")
    )
    encoded = distinct_chunks.mapInArrow(
        partial(_encode_chunks, counter=counter, step=step, overlap=overlap),
        f"""{doc_schema}, start bigint, copies bigint,
        chunk struct<n_tokens: bigint, head: map<int, bigint>, tail: map<int, bigint>>""",
    )

    tail = F.col("chunk.tail")
    head = F.col("next_head")
    splice = F.array_min(F.array_intersect(F.map_keys(tail), F.map_keys(head)))
    # Count tokens up to the splice point, minus those the next chunk counts before that point.
    net_tokens = F.when(head.isNull(), F.col("chunk.n_tokens")).otherwise(
        tail[splice] - head[splice]
    )
    doc_window = Window.partitionBy("key").orderBy("start")
    with_next_head = encoded.withColumn(
        "next_head", F.lead("chunk.head").over(doc_window)
    )
    return with_next_head.groupBy("key", "n_bytes", "copies").agg(
        F.when(F.every(net_tokens.isNotNull()), F.sum(net_tokens)).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_chunks)`` per row, using a byte-level BPE tokenizer.

    Counts match the ``tokenizers`` library on the full text, with no special tokens added. A
    special token that appears in the text counts as one token. Chunk sizes do not affect token
    counts.

    Null text is treated as empty and has zero tokens. Texts are never truncated, but each pre-token
    must fit in one task. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input gives empty output.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    spec = read_tokenizer(tokenizer_file, BYTE_LEVEL_FAMILY)
    counter = broadcast_object(docs.sparkSession, _TokenCounter(spec))
    texts = select_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("bigint")
    )
    is_long = F.col("n_bytes") > chunk_chars

    short_counts = texts.filter(~is_long).mapInArrow(
        partial(_count_short_text_tokens, counter=counter),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    results = [short_counts.withColumn("n_chunks", F.lit(1).cast("bigint"))]
    long_texts = pending = texts.filter(is_long).select(
        row_key().alias("key"), "n_bytes", "text"
    )
    while True:
        step = max(chunk_chars, overlap_chars)
        long_counts = checkpoint(
            _count_chunked_tokens(pending, counter, step, overlap_chars)
        )
        copy_number = F.explode(F.sequence(F.lit(1), "copies"))
        aligned = long_counts.dropna(subset="n_tokens").withColumn("copy", copy_number)
        results.append(aligned.select("key.doc_id", "n_bytes", "n_tokens", "n_chunks"))
        failed_keys = long_counts.filter(F.col("n_tokens").isNull()).select("key")
        if not (n_failed := failed_keys.count()):
            return reduce(DataFrame.union, results)
        pending = long_texts.join(
            broadcast_if_small(failed_keys, n_failed), "key", "left_semi"
        )
        overlap_chars *= CHUNK_GROWTH_FACTOR
