"""Score documents with distributed, count-based language models trained on a whole corpus.

A model is a DataFrame of counts that can be saved and reused on other documents. It is never collected or
broadcast: each block of documents requests the values of its distinct keys from the shards. Each shard serves a
bounded cohort of blocks, so even a hot key that occurs in every document does not overload a single task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.llm.arrays import distinct, segment_sums
from tallyhouse.llm.blocks import BLOCK_BYTES, MESSAGE_SCHEMA, Block, BlockStore, Topic
from tallyhouse.llm.texts import Texts, select_id_and_text, map_text_batches
from tallyhouse.operators.frames import union_by_name
from tallyhouse.scratch import materialize

# Maps texts to 64-bit keys, one per model prediction, and the offset of each text in the key array.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

COHORT_BLOCKS = 256

_EOS_TOKEN = 0


@dataclass(frozen=True)
class LanguageModel:
    """Functions to extract keys, look up a `value` per `key`, and aggregate each text's values into columns."""

    keys: KeyExtractor
    values: Callable[[DataFrame], DataFrame]
    summarise: Callable[[np.ndarray, np.ndarray], dict]
    schema: str


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the `count` of each `key` across all texts. Each batch is pre-aggregated before the shuffle."""

    def count_batch(texts: Texts, _: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("key", "count"),
                np.unique(extract_keys(texts)[0], return_counts=True),
                strict=True,
            )
        )

    partial_counts = map_text_batches(
        docs.select("text"), count_batch, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(*alias_columns(count="sum(count)"))


def _hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lower().words()
    hashes = np.insert(words.hashes().view(np.int64), words.offsets[1:], _EOS_TOKEN)
    return hashes, words.offsets + np.arange(len(words.offsets))


def count_words(docs: DataFrame) -> DataFrame:
    """Compute the token counts for `build_unigram_model`. Words are keyed by a 64-bit hash."""
    return count_keys(docs, _hash_tokens)


def build_unigram_model(counts: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Build a unigram baseline whose tokens are the words, with A-Z lowercased, plus one EOS token per text.

    The output columns are `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` and `base_score`, a base-10
    log probability. `smoothing` is added to every count, and unknown tokens share one extra vocabulary entry.
    """
    counts = materialize(counts)
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    log_denominator = math.log10(total_tokens + smoothing * (vocab_size + 1))

    def summarise(token_counts: np.ndarray, offsets: np.ndarray) -> dict:
        return {
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(token_counts > 0, offsets),
            "train_tokens": np.full(len(offsets) - 1, total_tokens),
            "base_score": segment_sums(
                np.log10(token_counts + smoothing) - log_denominator, offsets
            ),
        }

    return LanguageModel(
        _hash_tokens,
        lambda keys_df: keys_df.join(counts, "key", "left").select(
            "key", *alias_columns(value="double(coalesce(count, 0))")
        ),
        summarise,
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double",
    )


def _lookup_key_values(
    blocks: BlockStore,
    topic: Topic,
    extract_keys: KeyExtractor,
    lookup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Look up the values of each block's keys and return them as reply messages."""

    def build_requests(block: Block) -> pa.Table:
        unique_keys = np.unique(extract_keys(block.texts)[0], return_counts=True)[0]
        return topic.ask(block.number, unique_keys, unique_keys)

    def build_replies(messages: pa.Table, key_values: pa.Table) -> pa.Table:
        values_by_key = key_values.sort_by("key")["value"].to_numpy()
        return topic.reply(
            messages, lambda requested_keys: values_by_key[distinct(requested_keys)[1]]
        )

    def list_requested_keys(messages: pa.Table) -> pa.Table:
        requested_keys = distinct(topic.questions(messages)[0])[0]
        return pa.table(
            {
                "key": requested_keys,
                "shard": pa.repeat(messages["shard"][0], len(requested_keys)),
            }
        )

    requests_by_shard = blocks.send(build_requests).groupBy("shard")
    keys_df = requests_by_shard.applyInArrow(
        list_requested_keys, "key bigint, shard bigint"
    )
    values_df = keys_df.join(lookup(keys_df.select("key").distinct()), "key")
    return requests_by_shard.cogroup(values_df.groupBy("shard")).applyInArrow(
        build_replies, MESSAGE_SCHEMA
    )


def score_documents(
    docs: DataFrame,
    *models: LanguageModel,
    block_bytes: int = BLOCK_BYTES,
    cohort_blocks: int = COHORT_BLOCKS,
) -> DataFrame:
    """Score the full text of each document, returning `doc_id` and the output columns of all `models`.

    `block_bytes` and `cohort_blocks` limit per-task memory and do not affect the results.

    Null text is treated as empty and scored on its EOS token alone. Identical texts get identical scores. Each
    input row produces one output row, even if its id is null or duplicated. Other columns are ignored, and empty
    input gives empty output. A model trained on no documents assigns the same probability to everything.
    """
    blocks = BlockStore(select_id_and_text(docs), block_bytes)
    num_cohorts = blocks.size // (cohort_blocks * block_bytes) + 1
    topic_args = (
        blocks.shards(4 * block_bytes * num_cohorts),
        np.dtype("<i8"),
        np.dtype("<f8"),
    )
    topics = [
        Topic(f"model {index}", *topic_args, cohorts=num_cohorts)
        for index in range(len(models))
    ]
    replies = union_by_name(
        _lookup_key_values(blocks, topic, model.keys, model.values)
        for topic, model in zip(topics, models, strict=True)
    )
    scorers = [
        (topic, model.keys, model.summarise)
        for topic, model in zip(topics, models, strict=True)
    ]

    def score_block(block: Block) -> dict:
        columns = {"doc_id": block.rows.field("doc_id")}
        for topic, extract_keys, summarise in scorers:
            keys, offsets = extract_keys(block.texts)
            unique_keys, inverse = distinct(keys)
            columns |= summarise(
                topic.answers(block.inbox, unique_keys)[inverse], offsets
            )
        return columns

    return blocks.receive(
        replies,
        score_block,
        ", ".join(["doc_id bigint", *(model.schema for model in models)]),
    )
