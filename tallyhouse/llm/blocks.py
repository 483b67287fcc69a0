"""Corpus-wide lookups for every byte or word, without exploding to one row per word or shuffling the text.

Documents are written once, in blocks of a few megabytes, to a table bucketed by block. Each block sends arrays of
deduplicated requests to shards, partitioned by key. A shard receives all requests for its keys and computes the
responses, which are shuffled back to the buckets. This limits skew from hot keys: a block requests each key only
once, and a shard receives requests only from a bounded cohort of blocks.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.arrays import changes, to_list_array, mix64, lengths_to_offsets
from tallyhouse.llm.texts import Texts, slice_by_bytes
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20

# Parquet options for multi-megabyte rows. By default, the writer buffers 100 rows before checking their size.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

MESSAGE_SCHEMA = "topic string, block bigint, shard bigint, body binary"


@dataclass(frozen=True)
class Block:
    """A batch of whole documents and the response messages addressed to it."""

    number: int
    rows: pa.StructArray
    texts: Texts
    inbox: pa.Table | None

    @classmethod
    def of(
        cls, block_id: pa.Scalar, rows: pa.ListScalar, inbox: pa.Table | None = None
    ) -> "Block":
        """Create a block from one row of the stored table."""
        return cls(
            block_id.as_py(),
            rows.values,
            Texts.from_arrow(rows.values.field("text")),
            inbox,
        )


@dataclass(frozen=True)
class RequestHandler:
    """Callbacks that compute the responses to requests.

    `solve` computes responses given all requests for a set of keys. `merge` combines duplicate requests and also
    returns the inverse indices. `pass_on` maps the responses to merged requests back to the original requests.
    """

    solve: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    pass_on: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Topic:
    """A request/response channel with NumPy record payloads. Each key is routed to shard `key mod shards`.

    With multiple `cohorts`, blocks are hashed across the cohorts and each cohort has its own set of shards.
    """

    name: str
    shards: int
    question: np.dtype
    answer: np.dtype
    compressed: bool = False
    cohorts: int = 1

    def ask(self, block_id: int, keys: np.ndarray, requests: np.ndarray) -> pa.Table:
        """Partition `requests` by their `keys` and return one message per target shard."""
        order = self._mailing_order(keys)
        cohort = int(mix64(np.array([block_id], np.uint64))[0]) % self.cohorts
        shard_ids = keys[order] % self.shards + cohort * self.shards
        shard_starts = np.flatnonzero(changes(shard_ids))
        bodies = self._bodies(
            requests[order].astype(self.question, copy=False),
            np.append(shard_starts, len(keys)),
        )
        if self.compressed:
            bodies = self._recoded(bodies, zstandard.ZstdCompressor(level=1).compress)
        return self._messages(
            np.full(len(shard_starts), block_id), shard_ids[shard_starts], bodies
        )

    def questions(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode a shard's messages into a flat array of requests and the offset of each message within it."""
        bodies = Texts.from_arrow(messages["body"])
        if self.compressed:
            bodies = self._recoded(bodies, zstandard.ZstdDecompressor().decompress)
        return (
            np.frombuffer(bodies.data, self.question),
            bodies.offsets // self.question.itemsize,
        )

    def reply(
        self, messages: pa.Table, handle_requests: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        """Build a shard's response messages. `handle_requests` takes all its requests and returns one response each."""
        requests, offsets = self.questions(messages)
        bodies = self._bodies(
            handle_requests(requests).astype(self.answer, copy=False), offsets
        )
        return self._messages(messages["block"], messages["shard"], bodies)

    def solve(self, messages: DataFrame, handler: RequestHandler) -> DataFrame:
        """Process all request messages and return the response messages.

        With multiple cohorts, a shard sees only some of the requests for its keys, so it merges them and forwards
        them to a second level of global shards. In that case, each request must have a `key` field.
        """
        by_shard = messages.groupBy("shard")
        if self.cohorts == 1:
            return by_shard.applyInArrow(
                lambda shard_messages: self.reply(shard_messages, handler.solve),
                MESSAGE_SCHEMA,
            )
        global_topic = replace(self, shards=self.shards * self.cohorts, cohorts=1)

        def forward_requests(shard_messages: pa.Table) -> pa.Table:
            merged = handler.merge(self.questions(shard_messages)[0])[0]
            return global_topic.ask(
                shard_messages["shard"][0].as_py(), merged["key"], merged
            )

        def relay_responses(shard_messages: pa.Table, inbox: pa.Table) -> pa.Table:
            def expand_responses(requests: np.ndarray) -> np.ndarray:
                merged, inverse = handler.merge(requests)
                return handler.pass_on(
                    global_topic.answers(inbox, merged["key"])[inverse],
                    merged[inverse],
                    requests,
                )

            return self.reply(shard_messages, expand_responses)

        global_responses = global_topic.solve(
            by_shard.applyInArrow(forward_requests, MESSAGE_SCHEMA), handler
        )
        return by_shard.cogroup(global_responses.groupBy("block")).applyInArrow(
            relay_responses, MESSAGE_SCHEMA
        )

    def answers(self, inbox: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return the response for each key. `keys` must be in the same order as when passed to `ask`."""
        messages = inbox.filter(pc.equal(inbox["topic"], self.name)).sort_by("shard")
        responses = np.empty(len(keys), self.answer)
        responses[self._mailing_order(keys)] = np.frombuffer(
            Texts.from_arrow(messages["body"]).data, self.answer
        )
        return responses

    def _mailing_order(self, keys: np.ndarray) -> np.ndarray:
        return np.argsort(
            (keys % self.shards).astype(np.min_scalar_type(self.shards)), kind="stable"
        )

    def _messages(
        self, block_ids: np.ndarray, shard_ids: np.ndarray, bodies: Texts
    ) -> pa.Table:
        topics = pa.repeat(self.name, len(bodies))
        payloads = bodies.to_arrow().cast(pa.binary())
        return pa.table(
            {"topic": topics, "block": block_ids, "shard": shard_ids, "body": payloads}
        )

    @staticmethod
    def _bodies(records: np.ndarray, offsets: np.ndarray) -> Texts:
        return Texts(records.tobytes(), offsets * records.itemsize)

    @staticmethod
    def _recoded(bodies: Texts, codec: Callable[[bytes], bytes]) -> Texts:
        payloads = list(map(codec, bodies))
        return Texts(b"".join(payloads), lengths_to_offsets(list(map(len, payloads))))


class BlockStore:
    """Rows with a `text` column, written as blocks to shared storage so that block IDs survive executor loss."""

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[part]
                for batch in batches
                for part in slice_by_bytes(batch["text"], block_bytes)
            ):
                size = pc.sum(
                    pc.binary_length(chunk["text"]), min_count=0
                ).as_py() + len(chunk)
                yield pa.record_batch(
                    {
                        "size": [size],
                        "rows": to_list_array(chunk.to_struct_array(), [0, len(chunk)]),
                    }
                )

        spark = rows.sparkSession
        table_name = f"tallyhouse_blocks_{uuid.uuid4().hex}"
        rows = rows.withColumn("text", F.col("text").cast("binary"))
        blocks = rows.mapInArrow(
            to_blocks,
            StructType().add("size", "long").add("rows", ArrayType(rows.schema)),
        )
        num_buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        writer = blocks.withColumn(
            "block", F.monotonically_increasing_id()
        ).write.bucketBy(num_buckets, "block")
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "blocks"),
            compression="zstd",
            **WIDE_ROW_OPTIONS,
        )
        self._table = spark.table(table_name)
        # Spark reads bucketing metadata only from the catalog. The DataFrame retains it, so the entry can be dropped.
        spark.sql(f"DROP TABLE {table_name}")
        self.size: int = self._table.agg(F.sum("size")).first()[0] or 0

    def shards(self, bytes_per_shard: int) -> int:
        """Return the shard count for `bytes_per_shard` of text each, rounded up to a prime to spread keys evenly."""
        candidates = count(max(3, math.ceil(self.size / bytes_per_shard)))
        return next(
            n
            for n in candidates
            if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
        )

    def send(self, build_requests: Callable[[Block], pa.Table]) -> DataFrame:
        """Apply `build_requests` to each block and return the resulting messages."""

        def generate_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"], batch["rows"], strict=True):
                    yield from build_requests(Block.of(block_id, rows)).to_batches()

        return self._table.mapInArrow(generate_messages, MESSAGE_SCHEMA)

    def receive(
        self,
        responses: DataFrame,
        process_block: Callable[[Block], pa.Table | Mapping],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `process_block` to each block with its responses in `inbox`. Only the responses are shuffled."""
        cogrouped = self._table.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda stored, inbox: pa.table(
                process_block(Block.of(stored["block"][0], stored["rows"][0], inbox))
            ),
            schema,
        )
