"""Store a corpus as a single stream of token ids in grammar-compressed shards with random access.

A store is a directory of two Parquet datasets, so it works on any file system that Spark can write to:

``shards``  One row per shard: its ``part`` (the partition that wrote it), its ``offset`` in that part, ``n_ids``, its
            documents' ``doc_ids`` and ``doc_lengths``, and the fields of its ``Grammar`` as little-endian arrays.
``parts``   The start offset of each part in the stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapbars.llm import arrays, grammar
from swapbars.llm.frames import get_shuffle_partitions, text_or_empty
from swapbars.llm.tokenizing import Encoder
from swapbars.scale.joins import prepare_lookup_table
from swapbars.session import SHUFFLE_PARTITIONS, temporary_settings

_SHARD_SCHEMA = (
    "offset long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "n_terminals long, rules binary, expansion_lengths binary, sequence binary"
)
# Shards are megabytes each. Small row groups keep reader memory low and allow skipping to a position.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
# Range partitioning balances row counts, not bytes. Over-partition so that AQE can coalesce into evenly sized parts.
_RANGES_PER_PART = 4


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the token store in ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_json: str,
        end_id: int,
        shard_bytes: int = 6 << 20,
        part_bytes: int = 256 << 20,
    ) -> None:
        """Tokenize all documents with the given tokenizer definition and write them in ascending ``doc_id`` order.

        Each document ends with ``end_id``, the only token of a null or empty one. Null ids sort first, duplicate rows
        are kept, and different texts with the same id are ordered deterministically. A shard holds whole documents
        totalling about ``shard_bytes`` of text, or one longer document. The partition count is derived from the total
        text size so that each task gets at most about ``part_bytes``. An existing store is never overwritten.
        """
        tokenizer_broadcast = self.spark.sparkContext.broadcast(tokenizer_json)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, offset = None, 0
            for block in arrays.iter_row_blocks(batches, shard_bytes):
                encoder = encoder or Encoder(tokenizer_broadcast.value)
                ids, lengths = encoder.encode(block["text"], end_id)
                pa.default_memory_pool().release_unused()
                compressed = grammar.compress(ids, max(encoder.n_ids, end_id + 1))
                yield _build_shard_row(offset, block["doc_id"], lengths, compressed)
                offset += len(ids)

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = (
            texts.orderBy("doc_id", F.xxhash64("text"))
            .mapInArrow(build_shards, _SHARD_SCHEMA)
            .withColumn("part", F.spark_partition_id())
        )
        settings = {
            SHUFFLE_PARTITIONS: max(
                get_shuffle_partitions(docs),
                math.ceil(_RANGES_PER_PART * n_bytes / part_bytes),
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": part_bytes,
            # A batch includes the row that exceeds this limit, so leave headroom for it to fit in one shard.
            "spark.sql.execution.arrow.maxBytesPerBatch": shard_bytes
            - shard_bytes // 16,
        }
        with temporary_settings(self.spark, settings):
            shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                f"{self.folder}/shards"
            )
        # The unpartitioned window is safe: it sees only one row per write task.
        part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
        parts = self._stored_shards().groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
        parts.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.folder}/parts"
        )

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its ``start`` offset in the stream."""
        parts = prepare_lookup_table(
            self.spark.read.schema("part int, part_start long").parquet(
                f"{self.folder}/parts"
            )
        )
        return (
            self._stored_shards()
            .join(parts, "part")
            .withColumn("start", F.col("part_start") + F.col("offset"))
        )

    def documents(self) -> DataFrame:
        """Return every document as ``doc_id, start, n_tokens, ids``, with ``ids`` packed as little-endian uint32."""

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in arrays.iter_rows(batches):
                bounds = arrays.lengths_to_offsets(np.array(shard["doc_lengths"]))
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": arrays.to_binary_array(
                            _load_grammar(shard).decode_all().view(np.uint8), 4 * bounds
                        ),
                    }
                )

        return self.shards().mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions ``[start, stop)`` as one ``start, ids`` row per overlapping shard."""

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in arrays.iter_rows(batches):
                local_start = max(start - shard["start"], 0)
                local_stop = min(stop - shard["start"], shard["n_ids"])
                ids = _load_grammar(shard).decode(local_start, local_stop)
                yield pa.record_batch(
                    {"start": [shard["start"] + local_start], "ids": [ids.tobytes()]}
                )

        overlapping = self.shards().filter(
            F.greatest("start", F.lit(start))
            < F.least(F.col("start") + F.col("n_ids"), F.lit(stop))
        )
        # Collect the bounds as literals so that predicate pushdown skips all other row groups.
        bounds = overlapping.agg(
            F.min("part"), F.max("part"), F.min("offset"), F.max("offset")
        ).first()
        pushdown_filter = F.col("part").between(*bounds[:2]) & F.col("offset").between(
            *bounds[2:]
        )
        return overlapping.filter(pushdown_filter).mapInArrow(
            decode_range, "start long, ids binary"
        )

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            f"{self.folder}/shards"
        )


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace each document's token ids with their CRC-32 checksum."""
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _build_shard_row(
    offset: int, doc_ids: pa.Array, lengths: np.ndarray, compressed: grammar.Grammar
) -> pa.RecordBatch:
    list_offsets = np.array([0, len(lengths)])
    return pa.record_batch(
        {
            "offset": [offset],
            "n_ids": [int(lengths.sum())],
            "doc_ids": arrays.to_list_array(doc_ids, list_offsets),
            "doc_lengths": arrays.to_list_array(lengths, list_offsets),
            "n_terminals": [compressed.n_terminals],
            "rules": [compressed.rules.tobytes()],
            "expansion_lengths": [compressed.expansion_lengths.tobytes()],
            "sequence": [compressed.sequence.tobytes()],
        }
    )


def _load_grammar(shard: dict) -> grammar.Grammar:
    symbol_dtype = grammar.choose_symbol_dtype(shard["n_terminals"])
    return grammar.Grammar(
        shard["n_terminals"],
        np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
        np.frombuffer(shard["expansion_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_dtype),
    )
