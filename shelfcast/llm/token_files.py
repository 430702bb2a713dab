"""Read and write a tokenized corpus as length-delimited binary records, with an offset index for shuffled reads.

A folder contains shards in the ``shelfcast.llm.records`` format and a Parquet table, ``manifest``, with columns
``shard, n_records, n_tokens, start``, where ``start`` defines the shard order. The manifest is written last,
so a folder without one is incomplete. Task retries are idempotent: they write the same bytes to the same paths.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import count, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import sizes_to_offsets, text_batch_slices
from shelfcast.llm.records import (
    CorruptRecord,
    Record,
    ShardReader,
    serialize_record,
    write_shard,
)
from shelfcast.llm.tokenizing import shared_encoder
from shelfcast.llm.words import coalesce_empty
from shelfcast.operators.ordering import with_running_total
from shelfcast.sources.files import Folder
from shelfcast.workspace import stash

SHARD_BYTES = 64 << 20

_SHARDS_SCHEMA = "shard string, n_records long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARDS_SCHEMA}, start long"
_RECORDS_PER_BATCH = 512
_ID_RANGE_SCHEMA = pa.schema(
    {"split": pa.string(), "first": pa.int64(), "last": pa.int64(), "rises": pa.bool_()}
)
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
    | {"shard": pa.string(), "record": pa.int64()}
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    order: Sequence[str | Column] | None = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write one record per row, sorted ascending by ``order``.

    With ``order=None`` there is no shuffle, and rows read directly from a table keep their file order.

    Token ids are stored as uint16 if they all fit, otherwise as uint32. A null or empty text yields only ``end_id``.
    Null document ids are kept and sort last. Ties are broken by a hash of the text, and duplicate rows are all
    written. An empty table produces an empty manifest. Raises ``FileExistsError`` if the folder was already written to.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    target = Folder(spark, folder)
    if target.has("tokenizer.json"):
        raise FileExistsError(f"{target.uri} already holds token files")
    metadata = {
        "name": Path(tokenizer_file).name,
        "sha256": sha256(tokenizer_json.encode()).hexdigest(),
        "end_id": end_id,
    }
    target.create_text("tokenizer.json", json.dumps(metadata))

    ordered_docs = (
        _with_file_split(docs) if order is None else _sort_documents(docs, order)
    )
    writer = _PartitionWriter(
        target.uri, spark.sparkContext.broadcast(tokenizer_json), end_id, shard_bytes
    )
    shards = stash(
        ordered_docs.mapInArrow(writer.write, f"split string, {_SHARDS_SCHEMA}")
    ).withColumn("all", lit(0))
    totals = with_running_total(
        shards, "all", ["split", "shard"], col("n_tokens"), "stop"
    )
    manifest = totals.select(
        "shard", "n_records", "n_tokens", (col("stop") - col("n_tokens")).alias("start")
    )
    manifest.hint("rebalance").write.parquet(f"{target.uri}/manifest")


def is_sorted_by_id(docs: DataFrame) -> bool:
    """Return whether rows read directly from a table are stored in ascending ``doc_id`` order and need no sort.

    Reads only the ids and collects one summary row per file split. Returns False if any id is null or duplicated.
    """
    id_ranges = (
        _with_file_split(docs)
        .drop("text")
        .mapInArrow(_id_ranges, from_arrow_schema(_ID_RANGE_SCHEMA))
    )
    splits = id_ranges.toArrow().sort_by("split")
    first_ids, last_ids, is_increasing = (
        splits[name].to_numpy() for name in ("first", "last", "rises")
    )
    return bool(is_increasing.all() and (last_ids[:-1] < first_ids[1:]).all())


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read all records using the offset index. Raises ``CorruptRecord`` on corrupt data.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` (checksum of the ids as
    little-endian 32-bit integers), ``shard`` (path), ``record`` (index within the shard), and ``ids`` if ``with_ids``.
    """
    uri = Folder(spark, folder).uri
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    columns = (
        _SUMMARY_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _SUMMARY_SCHEMA
    )
    shards = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    return shards.mapInArrow(
        partial(_read_shards, uri, columns), from_arrow_schema(columns)
    )


def _with_file_split(docs: DataFrame) -> DataFrame:
    """Tag each row with a ``split`` key that sorts in file order, since Spark assigns file splits to tasks by size."""
    file_name = input_file_name()
    split = format_string(
        "%05d %s %019d", length(file_name), file_name, input_file_block_start()
    )
    return docs.select(col("doc_id").cast("long"), coalesce_empty("text"), split).toDF(
        "doc_id", "text", "split"
    )


def _id_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("split")
    ):
        doc_ids = [row["doc_id"] for row in rows]
        is_increasing = None not in doc_ids and all(
            prev_id < next_id for prev_id, next_id in pairwise(doc_ids)
        )
        yield pa.record_batch(
            [[split], doc_ids[:1], doc_ids[-1:], [is_increasing]], _ID_RANGE_SCHEMA
        )


def _sort_documents(docs: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    sort_keys = [f"key{i}" for i in range(len(order))]
    df = docs.select(
        col("doc_id").cast("long"), coalesce_empty("text"), *order, spark_partition_id()
    )
    df = df.toDF("doc_id", "text", *sort_keys, "origin").withColumn(
        "digest", xxhash64("text")
    )
    sort_order = [asc_nulls_last(name) for name in (*sort_keys, "doc_id", "digest")]
    # Salt with the source partition id so that a large group of identical rows can be spread across tasks.
    df = df.repartitionByRange(*sort_order, "origin").sortWithinPartitions(*sort_order)
    return df.select("doc_id", "text", lit("").alias("split"))


@dataclass(frozen=True)
class _PartitionWriter:
    """Writes a partition as shards and yields a manifest entry for each. A shard never spans two file splits."""

    uri: str
    definition: Broadcast
    end_id: int
    shard_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_names = (
            f"{TaskContext.get().partitionId():08d}-{shard_idx:05d}"
            for shard_idx in count()
        )
        for split, records in groupby(self._records(batches), itemgetter(0)):
            for frames, n_tokens in self._shards(map(itemgetter(1), records)):
                shard_name = next(shard_names)
                write_shard(f"{self.uri}/{shard_name}", frames)
                entry = {
                    "split": split,
                    "shard": shard_name,
                    "n_records": len(frames),
                    "n_tokens": n_tokens,
                }
                yield pa.RecordBatch.from_pylist([entry])

    def _shards(self, records: Iterator[Record]) -> Iterator[tuple[list[bytes], int]]:
        frames, n_bytes, n_tokens = [], 0, 0
        for record in records:
            frames.append(serialize_record(record))
            n_bytes = n_bytes + len(frames[-1])
            n_tokens = n_tokens + len(record.ids)
            if n_bytes >= self.shard_bytes:
                yield frames, n_tokens
                frames.clear()
                n_bytes = n_tokens = 0
        if frames:
            yield frames, n_tokens

    def _records(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, Record]]:
        for batch in batches:
            encoder = shared_encoder(self.definition.value)
            id_dtype = (
                np.uint16
                if max(encoder.largest_id, self.end_id) < 1 << 16
                else np.uint32
            )
            for row_slice in text_batch_slices(batch["text"]):
                encoded = encoder.encode(batch["text"][row_slice])
                end_offsets = encoded.offsets.to_numpy()[1:]
                ids = np.insert(
                    encoded.values.to_numpy().astype(id_dtype), end_offsets, self.end_id
                )
                sequences = np.split(
                    ids, end_offsets[:-1] + np.arange(1, len(end_offsets))
                )
                records = map(Record, batch["doc_id"][row_slice].to_pylist(), sequences)
                yield from zip(batch["split"][row_slice].to_pylist(), records)


def _read_shards(
    uri: str, columns: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard_uri = f"{uri}/{entry['shard']}"
        with ShardReader(shard_uri) as shard:
            token_offset = entry["start"]
            for batch_start in range(0, len(shard), _RECORDS_PER_BATCH):
                record_indices = range(len(shard))[
                    batch_start : batch_start + _RECORDS_PER_BATCH
                ]
                doc_ids, sequences = zip(*(shard[i] for i in record_indices))
                offsets = token_offset + sizes_to_offsets(
                    [len(ids) for ids in sequences]
                )
                batch_data = {
                    "doc_id": doc_ids,
                    "start": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in sequences],
                    "shard": [shard_uri] * len(record_indices),
                    "record": record_indices,
                    "ids": sequences,
                }
                yield pa.RecordBatch.from_pydict(batch_data, columns)
                token_offset = offsets[-1]
            if (len(shard), token_offset - entry["start"]) != (
                entry["n_records"],
                entry["n_tokens"],
            ):
                raise CorruptRecord(f"{shard_uri} does not hold what the manifest says")
