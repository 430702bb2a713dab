"""Finding benchmark text in a training corpus with suffix arrays.

Every task cuts its documents into shards, builds each shard's suffix array over words, and binary-searches
every suffix of every benchmark item in it. The corpus is never shuffled. The benchmark is measured and
broadcast in blocks of about ``block_bytes``, with one pass over the corpus for each.

Words are runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased. Positions count
words from 0. Null and empty texts have no words. Items without an ``item_id`` go by the empty string, and
rows that share one count as one item, though no window spans two of them. Either table may be empty.
"""

from collections.abc import Iterator
from functools import partial, reduce
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.arrays import (
    Texts,
    build_byte_mask,
    concat_ranges,
    text_batch_slices,
)
from shelfcast.llm.suffix_array import matching_ranges, suffix_array
from shelfcast.llm.words import coalesce_empty
from shelfcast.workspace import stash

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_IS_WORD_BYTE = build_byte_mask(ascii_letters + digits, beyond_ascii=True)
_SEPARATOR_ID = -1
_MATCHES_SCHEMA = "n_words long, longest_match long, spans array<struct<item_id: string, start: long, stop: long>>"
_LONGEST_MATCH_SCHEMA = (
    "item_id string, length long, doc_id long, start long, item_start long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """What every row of ``docs``, repeated or not, shares with the benchmark.

    A window is ``window_words`` consecutive words of an item, or all of a shorter one. Beside ``doc_id``:

    - ``n_words``, and ``n_hit``: how many of them lie inside an occurrence of a window;
    - ``item_ids``: the items whose windows occur, as sorted strings;
    - ``spans``: the stretches ``item_id, start, stop`` that each item's windows cover;
    - ``longest_match``: the most words of one item that a hit repeats verbatim, or 0.
    """
    searched = _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    hit_words = flatten(
        transform("found.spans", lambda span: sequence(span["start"], span["stop"] - 1))
    )
    return searched.select(
        "row.doc_id",
        "found.n_words",
        size(array_distinct(hit_words)).cast("long").alias("n_hit"),
        sort_array(array_distinct("found.spans.item_id")).alias("item_ids"),
        sort_array("found.spans").alias("spans"),
        "found.longest_match",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the rows, with all their columns, in which no window of the benchmark occurs."""
    return (
        _with_benchmark_matches(docs, benchmark, window_words, block_bytes)
        .filter(size("found.spans") == 0)
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Each item's longest verbatim match in the whole corpus, however short.

    The columns are ``item_id, length, doc_id, start, item_start``. Of equally long matches any one is
    named. An item none of whose words occurs has no row.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    by_block = [
        texts.mapInArrow(
            partial(_find_longest_matches_by_shard, block), _LONGEST_MATCH_SCHEMA
        )
        for block in blocks
    ]
    best = F.max(struct("length", "doc_id", "start", "item_start"))
    return (
        reduce(DataFrame.union, by_block)
        .groupBy("item_id")
        .agg(best.alias("best"))
        .select("item_id", "best.*")
    )


class _EncodedTexts:
    """Texts as one array of word numbers, in which a gap follows each text."""

    def __init__(self, texts: pa.Array):
        words, bounds = Texts.of(pc.ascii_lower(texts)).words(_IS_WORD_BYTE)
        self.vocabulary = words.dictionary
        self.sizes = np.diff(bounds)
        self.words = np.insert(words.indices.to_numpy(), bounds[1:], _SEPARATOR_ID)
        self.starts = bounds + np.arange(len(bounds))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


class _BenchmarkBlock(_EncodedTexts):
    """A block of the benchmark."""

    def __init__(self, items: pa.Table):
        super().__init__(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()


class _Shard(_EncodedTexts):
    """Some documents with their suffix array."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        # Every gap becomes a word of its own, so that no two suffixes agree past a document's end.
        self.words[self.starts[1:] - 1] = len(self.vocabulary) + np.arange(len(texts))
        self.order = suffix_array(self.words)

    def search(
        self, items: _BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        own_numbers = (
            pc.index_in(items.vocabulary, self.vocabulary)
            .fill_null(_SEPARATOR_ID)
            .to_numpy()
        )
        return matching_ranges(
            self.words, self.order, np.append(own_numbers, _SEPARATOR_ID)[items.words]
        )

    def findings(self, items: _BenchmarkBlock, window_words: int) -> pa.StructArray:
        window_sizes = np.minimum(items.sizes, window_words)
        reach = np.zeros(len(self.words), np.int64)
        windows = [np.empty((3, 0), np.int64)]
        shortest = window_sizes[window_sizes > 0].min(initial=window_words)
        for length, suffixes, low, high in self.search(items):
            if length < shortest:
                continue
            item = items.text_at(suffixes)
            windows.append(np.stack([item, low, high])[:, window_sizes[item] == length])
            low, first = np.unique(low, return_index=True)
            reach[self.order[concat_ranges(low, high[first] - low)]] = length

        item, low, high = np.unique(np.hstack(windows), axis=1)
        item = np.repeat(item, high - low)
        start = self.order[concat_ranges(low, high - low)]
        longest = np.zeros(len(self.sizes), np.int64)
        np.maximum.at(longest, self.text_at(start), reach[start])
        spans = self._spans(items, item, start, start + window_sizes[item])
        return pa.StructArray.from_arrays(
            [self.sizes, longest, spans], ["n_words", "longest_match", "spans"]
        )

    def _spans(
        self,
        items: _BenchmarkBlock,
        item: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
    ) -> pa.ListArray:
        """Merge each item's touching occurrences, and list them by document."""
        item, start, stop = np.stack([item, start, stop])[:, np.lexsort([start, item])]
        opens = np.ones(len(item) + 1, bool)
        opens[1:-1] = (item[1:] != item[:-1]) | (start[1:] > stop[:-1])
        merged = np.stack([item[opens[:-1]], start[opens[:-1]], stop[opens[1:]]])
        item, start, stop = merged[:, np.argsort(merged[1])]
        origin = self.starts[self.text_at(start)]
        spans = pa.StructArray.from_arrays(
            [items.ids.take(item), start - origin, stop - origin],
            ["item_id", "start", "stop"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(start, self.starts).astype(np.int32), spans
        )


def _find_longest_matches_by_shard(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = _BenchmarkBlock(block.value)
    for batch in batches:
        for rows in text_batch_slices(batch["text"]):
            shard = _Shard(batch["text"][rows])
            lengths, starts, item_starts = np.zeros((3, len(items.sizes)), np.int64)
            for length, suffixes, low, _ in shard.search(items):
                item, first = np.unique(items.text_at(suffixes), return_index=True)
                lengths[item], starts[item] = length, shard.order[low[first]]
                item_starts[item] = suffixes[first] - items.starts[item]
            doc = shard.text_at(starts)
            columns = [
                items.ids,
                lengths,
                batch["doc_id"][rows].take(doc),
                starts - shard.starts[doc],
                item_starts,
            ]
            yield pa.record_batch(
                columns, ["item_id", "length", "doc_id", "start", "item_start"]
            ).filter(lengths > 0)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        coalesce_empty(col("item_id").cast("string")).alias("item_id"),
        coalesce_empty("text").alias("text"),
    )
    total_bytes = (
        items.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0] or 0
    )
    count = total_bytes // block_bytes + 1
    for number in range(count):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(count)) == number
        ).distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(block.toArrow())


def _find_block_matches(text: Column, block: Broadcast, window_words: int) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _BenchmarkBlock(block.value)
        for texts in batches:
            for rows in text_batch_slices(texts):
                yield _Shard(texts[rows]).findings(items, window_words)

    # Otherwise a filter on the result would be given a second search of its own.
    return search_shards.asNondeterministic()(coalesce_empty(text))


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Each row as the struct ``row``, with what all blocks ``found`` in it."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word: {window_words}")
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    text = col("row.text")
    rows = docs.select(struct("*").alias("row")).withColumn(
        "found", _find_block_matches(text, next(blocks), window_words)
    )
    for block in blocks:
        merged = struct(
            "found.n_words",
            greatest("found.longest_match", "more.longest_match").alias(
                "longest_match"
            ),
            concat("found.spans", "more.spans").alias("spans"),
        )
        rows = (
            stash(rows)
            .withColumn("more", _find_block_matches(text, block, window_words))
            .select("row", merged.alias("found"))
        )
    return rows
