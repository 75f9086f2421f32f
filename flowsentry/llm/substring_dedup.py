"""Remove passages that repeat across documents using sharded Aho-Corasick automata.

Streaming every document through every shard's automaton would take quadratic time. Instead, each
window of words gets an *anchor* (minimizer), the minimum hash of its short n-grams, so equal
windows have equal anchors (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). Adjacent windows usually share an anchor and form a *segment*.

1. Compute the anchors of all documents. An anchor found in only one document cannot be part of a
   repeat, which prunes most of the corpus.
2. Deduplicate the remaining segments and shard them by anchor. Each shard verifies its repeated
   passages, compiles them into an automaton and locates all their occurrences.
3. Join the matched spans back to their documents and remove them.

Very frequent n-grams are used as anchors only when a window has no alternative, so boilerplate that
appears in many different contexts does not skew one shard.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from flowsentry.llm.arrays import (
    Lists,
    find_sorted_indices,
    concat_ranges,
    find_run_offsets,
)
from flowsentry.llm.phrases import find_first_occurrences
from flowsentry.llm.sampling import find_frequent_hashes
from flowsentry.llm.words import hash_ngrams, decode_texts, hash_words
from flowsentry.llm.workers import Columns, map_batches, map_groups, shard_count
from flowsentry.storage.scratch import Steps

_SHARD_BYTES = 1 << 19
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_ANCHORS_SCHEMA = "doc_id long, text_hash long, anchor long"
_SEGMENTS_SCHEMA = f"{_ANCHORS_SCHEMA}, offset int, text string"
_SPANS_SCHEMA = "stretch binary, start int, end int, holder long"
_TRIMMED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, removed array<array<int>>"
)


def _hash_anchor_ngrams(texts: Sequence[str], window: int) -> Lists:
    return hash_ngrams(hash_words(texts), _anchor_word_count(window))


def _anchor_word_count(window: int) -> int:
    return max(window // 3, 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class _AnchorSegmenter:
    """Splits texts into segments, giving a window the same anchor wherever it occurs."""

    window: int
    frequent: Broadcast

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        text_indices, anchors, _, _ = self._stretches(decode_texts(batch["text"]))
        return *batch.select(_ROW_KEY_COLUMNS).take(text_indices).columns, anchors

    def recurring_stretches(self, batch: pa.RecordBatch) -> Columns:
        """Return segments with a repeated anchor, normalizing whitespace to single spaces."""
        texts = decode_texts(batch["text"])
        segments = self._stretches(texts)
        is_repeated = np.isin(segments[1], Lists.from_arrow(batch["anchors"]).values)
        text_indices, anchors, starts, ends = (
            column[is_repeated] for column in segments
        )
        bounds = find_run_offsets(text_indices)
        segment_texts = []
        for run_start, run_end in zip(bounds, bounds[1:]):
            words = texts[text_indices[run_start]].encode().split()
            spans = zip(
                starts[run_start:run_end].tolist(), ends[run_start:run_end].tolist()
            )
            segment_texts.extend(b" ".join(words[start:end]) for start, end in spans)
        return (
            *batch.select(_ROW_KEY_COLUMNS).take(text_indices).columns,
            anchors,
            starts,
            segment_texts,
        )

    def _stretches(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the text index, anchor, start word and exclusive end word of each segment.

        A segment contains at most ``window`` windows.
        """
        ngrams = _hash_anchor_ngrams(texts, self.window)
        is_frequent = find_sorted_indices(self.frequent.value, ngrams.values) >= 0
        ranks = ngrams.values >> 1 | is_frequent.astype(np.uint64) << 63
        width = self.window - _anchor_word_count(self.window) + 1
        window_counts = np.maximum(ngrams.lengths - width + 1, 0)
        anchors = _sliding_minimum(ranks, width)[
            concat_ranges(ngrams.starts, window_counts)
        ].view(np.int64)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        positions = concat_ranges(0, window_counts)
        starts = np.flatnonzero(
            concat_ranges(0, np.diff(find_run_offsets(text_indices, anchors)))
            % self.window
            == 0
        )
        end_words = (
            positions[starts] + np.diff(starts, append=len(anchors)) + self.window - 1
        )
        return text_indices[starts], anchors[starts], positions[starts], end_words


def _find_repeated_segments(texts: DataFrame, window: int, steps: Steps) -> DataFrame:
    """Return every occurrence of a segment whose anchor appears in multiple documents.

    The ``stretch`` column identifies a segment by a digest of its text.
    """
    frequent_hashes = find_frequent_hashes(
        texts, lambda batch: _hash_anchor_ngrams(batch, window)
    )
    segmenter = _AnchorSegmenter(
        window, texts.sparkSession.sparkContext.broadcast(frequent_hashes)
    )
    anchors = steps.save(map_batches(texts, segmenter.anchors, _ANCHORS_SCHEMA))
    is_repeated = (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    repeated_anchors = steps.save(
        anchors.groupBy("anchor").agg(is_repeated).where("recurs")
    )
    candidates = steps.save(
        anchors.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("text_hash")
        .agg(collect_set("anchor").alias("anchors"))
    )
    steps.free(anchors, repeated_anchors)
    candidate_texts = texts.join(candidates, "text_hash")
    segments = map_batches(
        candidate_texts, segmenter.recurring_stretches, _SEGMENTS_SCHEMA
    )
    return steps.save(
        segments.withColumn("stretch", unhex(sha2("text", 256)).substr(1, 16))
    )


def _locate_repeated_spans(segments: DataFrame, window: int, steps: Steps) -> DataFrame:
    """Find repeated spans in each distinct segment, with their first document id as ``holder``."""

    def locate_spans(shard: pa.Table) -> Columns:
        min_doc_ids = shard["first"].to_numpy()
        max_doc_ids = shard["last"].to_numpy()
        indices, *spans = find_first_occurrences(
            decode_texts(shard["text"]), min_doc_ids, max_doc_ids, window
        )
        return shard["stretch"].combine_chunks().take(indices), *spans

    distinct_segments = steps.save(
        segments.groupBy("anchor", "stretch", "text").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
    )
    total_bytes = distinct_segments.agg(F.sum(octet_length("text"))).first()[0]
    num_shards = shard_count(segments.sparkSession, total_bytes, _SHARD_BYTES)
    sharded_df = distinct_segments.withColumn("shard", pmod("anchor", lit(num_shards)))
    return steps.save(map_groups(sharded_df, ["shard"], locate_spans, _SPANS_SCHEMA))


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Remove the words in each text's ``spans``, along with their trailing whitespace."""
    rows = []
    for text, spans in zip(decode_texts(batch["text"]), batch["spans"].to_pylist()):
        content = text.encode()
        if not spans:
            rows.append((content, len(content.split()), 0, []))
            continue
        merged_spans = []
        for start, end in sorted(spans):
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            else:
                merged_spans.append([start, end])
        words, bounds = _WORD_AND_SPACE.findall(content), [
            0,
            *np.ravel(merged_spans),
            None,
        ]
        kept_words = [
            word
            for start, end in zip(bounds[::2], bounds[1::2])
            for word in words[start:end]
        ]
        leading_whitespace = content[: len(content) - len(content.lstrip())]
        rows.append(
            (
                leading_whitespace + b"".join(kept_words),
                len(words),
                len(words) - len(kept_words),
                merged_spans,
            )
        )
    return batch["doc_id"], *zip(*rows)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove each sequence of ``window`` words that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed``, and the ``removed`` spans as zero-based [start, end) word offsets. Words are
    split on ASCII whitespace and compared without normalization. Windows are matched against the
    full, original input texts.

    Null texts are treated as empty. Repeats within a document, or among rows that share an id, are
    kept. Rows with a null id are left unchanged and cause no removals from other rows. Other
    columns are ignored. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    text_hash = xxhash64("text").alias("text_hash")
    texts = documents.select(col("doc_id").cast("long"), "text", text_hash)
    with Steps(documents.sparkSession, "passages") as steps:
        segments = _find_repeated_segments(texts.dropna(), window, steps)
        span = array(col("offset") + col("start"), col("offset") + col("end"))
        spans = steps.result(
            segments.join(_locate_repeated_spans(segments, window, steps), "stretch")
            .where(col("holder") < col("doc_id"))
            .groupBy(*_ROW_KEY_COLUMNS)
            .agg(collect_set(span).alias("spans"))
        )
    # Use a sort-merge join to avoid a broadcast: spans grow with the amount of repeated text and
    # take far more memory than their file size suggests.
    texts_with_spans = texts.join(spans.hint("merge"), _ROW_KEY_COLUMNS, "left")
    return map_batches(
        texts_with_spans.drop("text_hash"), _remove_spans, _TRIMMED_SCHEMA
    )
