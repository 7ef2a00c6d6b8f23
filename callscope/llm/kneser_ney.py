"""Train and apply an interpolated modified Kneser-Ney word n-gram model (Chen and Goodman 1998) on Spark.

The model is a table of sorted hash arrays, one per order and shard, and grows with the corpus. Each n-gram has
one weight: its log-probability gain over backing off, plus its own log backoff weight as a context. A text's
log-probability is then the sum of the weights of all its n-grams, so shards can compute partial sums
independently.

Every text is followed by `order - 1` boundary tokens, which are predicted like words and also serve as the context
of a first word. Each word is identified by a hash of `64 // order` bits. An n-gram's key is an invertible mix of its
word hashes, so the keys of its context and its lower-order suffix can be derived from it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callscope.errors import SettingError
from callscope.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    search_sorted_keys,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from callscope.llm.corpus import compute_num_groups, small_arrow_batches, text_bytes
from callscope.llm.parcels import (
    iter_blocks,
    group_round_robin,
    packed_lengths,
    passthrough_group,
    select_keyed_texts,
    pack,
    build_record_batch,
    replace_columns,
    unpack,
)
from callscope.llm.words import TokenizedTexts, chunks
from callscope.session import stage, stage_with_metrics, temporary_stages

ORDER = 2
MAX_ORDER = 4
NUM_PASSES = 4
MAX_BROADCAST_ENTRIES = 2_000_000
TEXT_BYTES_PER_SHARD = 16 << 20

_BOUNDARY_HASH = 1
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_COMBINE_BUFFER_SIZE = 3_000_000
_TEXT_CHUNK_BYTES = 1 << 18
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.5, 1.0, 1.5])
# Weights are quantized to multiples of this step so that sums are exact regardless of summation order.
_WEIGHT_STEP = 2.0**-16

# An n-gram's count, then its context statistics: total successor count and number of successors with count 1, 2, 3+.
_COUNTS_DTYPE = np.dtype((np.float32, 5))
# Per-n-gram inputs to the next order: probability, total successor count and backoff weight.
_ESTIMATE_DTYPE = np.dtype((np.float32, 3))
_COUNT_STATS_COLUMNS = ["once", "twice", "thrice", "four_times", "distinct", "total"]
_SHUFFLE_FIELDS = {
    "shard": pa.int32(),
    "origin": pa.int64(),
    "keys": pa.binary(),
    "values": pa.binary(),
}
_MESSAGE_SCHEMA = pa.schema(_SHUFFLE_FIELDS)
_COUNTS_SCHEMA = pa.schema(
    _SHUFFLE_FIELDS
    | {"order": pa.int32()}
    | dict.fromkeys(_COUNT_STATS_COLUMNS, pa.int64())
)
_WEIGHTS_SCHEMA = pa.schema(
    {"shard": pa.int32()}
    | dict.fromkeys(["keys", "weights", "ranks", "values"], pa.binary())
)
_LOOKUP_SCHEMA = pa.schema(
    _SHUFFLE_FIELDS
    | {
        "rows": pa.binary(),
        "row_keys": pa.list_(pa.string()),
        "sums": pa.binary(),
        "n_tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class _ShardLayout:
    """Encodes n-grams as keys and range-partitions them into shards, so sorting by key also sorts by shard."""

    order: int
    shards: int
    waves: int

    @property
    def word_bits(self) -> int:
        return 64 // self.order

    def keys(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each token, one array per order starting from 1."""
        padding = self.order - 1
        tokens = np.full(
            len(words.starts) + padding * (len(words.counts) + 1),
            _BOUNDARY_HASH,
            np.uint64,
        )
        text_starts = lengths_to_offsets(words.counts + padding)[:-1] + padding
        tokens[concat_ranges(text_starts, words.counts)] = np.maximum(
            words.hashes() >> (64 - self.word_bits), _BOUNDARY_HASH + 1
        )
        ngrams = np.zeros(len(tokens) - padding, np.uint64)
        for lag in range(self.order):
            ngrams |= tokens[padding - lag : len(tokens) - lag] << (
                self.word_bits * lag
            )
            yield ngrams * HASH_MULTIPLIER

    def parts(self, keys: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the context keys (last word dropped) and suffix keys (first word dropped) of the n-grams."""
        ngrams = keys * _HASH_MULTIPLIER_INVERSE
        return (ngrams >> self.word_bits) * HASH_MULTIPLIER, (
            ngrams & np.uint64((1 << self.word_bits * (order - 1)) - 1)
        ) * HASH_MULTIPLIER

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(self.shards) >> 32).view(np.int64)

    def shards_in(self, wave: int) -> range:
        return range(
            self.shards * wave // self.waves, self.shards * (wave + 1) // self.waves
        )

    def in_wave(self, keys: np.ndarray, wave: int) -> np.ndarray:
        """Return the indices of the keys whose shards are processed in pass `wave`."""
        shard_range = self.shards_in(wave)
        start_key, end_key = (
            -(-(shard << 32) // self.shards) << 32
            for shard in (shard_range.start, shard_range.stop)
        )
        return np.flatnonzero(
            (keys >= np.uint64(start_key)) & (keys <= np.uint64(end_key - 1))
        )

    def deal(self, keys: np.ndarray, **payloads: np.ndarray) -> dict:
        """Partition sorted keys and their payloads into packed binary columns, one row per shard."""
        shard_ids = self.shard_of(keys)
        offsets = run_offsets(shard_ids)
        packed_columns = {
            name: pack(values, offsets)
            for name, values in {"keys": keys, **payloads}.items()
        }
        return {"shard": shard_ids[offsets[:-1]], **packed_columns}


@dataclass(frozen=True)
class NgramModel:
    """A trained model: sorted hash arrays (`shard`, `keys`, `weights`, `ranks`) and the unknown-word log-probability."""

    arrays: DataFrame
    unknown: float
    layout: _ShardLayout


def train_ngram_model(
    documents: DataFrame,
    order: int = ORDER,
    keep_singletons: bool = False,
    num_passes: int = NUM_PASSES,
) -> NgramModel:
    """Count all n-grams in each full `text` and estimate the model. Null text is treated as empty.

    Highest-order singletons contribute to all counts and discounts, but unless `keep_singletons` is set they are
    pruned and their probability mass goes to the backoff. Otherwise a training document would inflate its own
    likelihood. Each step processes the shards in `num_passes` passes, trading extra scans for less scratch space.
    """
    if not 2 <= order <= MAX_ORDER or num_passes < 1:
        raise SettingError(
            f"order must lie between 2 and {MAX_ORDER}, and waves must be positive"
        )
    spark = documents.sparkSession
    total_bytes = documents.agg(F.sum(text_bytes())).first()[0] or 0
    layout = _ShardLayout(
        order,
        max(compute_num_groups(spark, total_bytes, TEXT_BYTES_PER_SHARD), num_passes),
        num_passes,
    )
    with temporary_stages(spark), small_arrow_batches(spark):
        counts_df, count_stats = _counted(documents, layout, keep_singletons)
        discounts = {n: _estimate_discounts(count_stats[n]) for n in count_stats}
        if not keep_singletons:
            discounts[order] = np.array([1.0, *discounts[order][1:]])
        n1, n2, *_, vocab_size, total = count_stats[1]
        backoff = (
            discounts[1] @ [n1, n2, vocab_size - n1 - n2] / total if total else 1.0
        )
        base_estimate = np.array([[1 / (vocab_size + 1), total, backoff]])
        weight_dfs = [
            _compute_unigram_weights(
                counts_df.where("order = 1"), base_estimate, layout, discounts
            )
        ]
        for n in range(2, order + 1):
            weight_dfs.append(
                _compute_order_weights(
                    counts_df.where(f"order = {n}"),
                    weight_dfs[-1],
                    layout,
                    n,
                    discounts,
                )
            )
    return NgramModel(
        reduce(DataFrame.union, weight_dfs).drop("values"),
        float(np.log(backoff / (vocab_size + 1))),
        layout,
    )


def compute_log_perplexities(
    documents: DataFrame,
    model: NgramModel,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return `row_key` and `log_perplexity` (natural log, per token) for each distinct document.

    Up to `max_broadcast_entries` of the most frequent n-grams are broadcast to keep hot keys out of the
    shuffle. All other n-grams are looked up in their shards, so the limit does not affect the result.
    """
    spark = documents.sparkSession
    layout = model.layout
    top_ngrams = spark.sparkContext.broadcast(
        _collect_top_ngrams(model.arrays, max_broadcast_entries)
    )
    partial_sums = []
    for wave in range(layout.waves):
        requests = _map_in_arrow(
            select_keyed_texts(documents),
            partial(_ask, layout, wave, top_ngrams),
            _LOOKUP_SCHEMA,
        )
        model_shards = _split_by_pass(model.arrays, layout)[wave].select(
            "shard", "keys", "weights"
        )
        cogrouped = _group_by_shard(requests, layout).cogroup(
            _group_by_shard(model_shards, layout)
        )
        responses = cogrouped.applyInArrow(_lookup_weights, requests.schema)
        doc_weights = responses.groupBy("origin").applyInArrow(
            _sum_weights_by_document, "row_key STRING, n_tokens BIGINT, weight DOUBLE"
        )
        with small_arrow_batches(spark):
            partial_sums.append(stage(doc_weights.withColumn("wave", F.lit(wave))))
    total_weight = " + ".join(
        f"max(if(wave = {wave}, weight, NULL))" for wave in range(layout.waves)
    )
    mean_log_prob = F.expr(f"({total_weight}) / max(n_tokens)") + model.unknown
    return (
        reduce(DataFrame.union, partial_sums)
        .groupBy("row_key")
        .agg((-mean_log_prob).alias("log_perplexity"))
    )


def _map_in_arrow(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(func, from_arrow_schema(schema))


def _split_by_pass(df: DataFrame, layout: _ShardLayout) -> list[DataFrame]:
    return [
        df.where(F.col("shard").between(shards[0], shards[-1]))
        for shards in map(layout.shards_in, range(layout.waves))
    ]


def _group_by_shard(
    wave: DataFrame, layout: _ShardLayout, column: str = "shard"
) -> GroupedData:
    return group_round_robin(wave, column, -(-layout.shards // layout.waves))


def _counted(
    documents: DataFrame, layout: _ShardLayout, keep_singletons: bool
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Compute n-gram counts and count statistics for every order, releasing the intermediate stages afterwards."""
    count_dfs, count_stats = [], {}
    partial_counts = [
        _map_in_arrow(
            documents.select("text"),
            partial(_count_ngrams, layout, wave),
            _MESSAGE_SCHEMA,
        )
        for wave in range(layout.waves)
    ]
    with temporary_stages(documents.sparkSession):
        for n in range(layout.order, 0, -1):
            counts_df, count_stats[n] = _aggregate_order_counts(
                partial_counts,
                layout,
                n,
                pruned=n == layout.order and not keep_singletons,
            )
            count_dfs.append(
                counts_df.where(f"order = {n}").select(
                    "order", "shard", "keys", "values"
                )
            )
            partial_counts = _split_by_pass(counts_df.where(f"order < {n}"), layout)
        return stage(reduce(DataFrame.union, count_dfs), lasting=True), count_stats


def _iter_word_chunks(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Tokenize the texts in chunks small enough for their arrays to fit in the CPU cache."""
    return (TokenizedTexts(texts[rows]) for rows in chunks(texts, _TEXT_CHUNK_BYTES))


def _count_ngrams(
    layout: _ShardLayout, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's highest-order n-grams, using a bounded buffer for map-side combining."""
    key_buffer = []

    def flush_buffer() -> pa.RecordBatch:
        keys = np.concatenate(key_buffer)
        key_buffer.clear()
        keys.sort()
        offsets = run_offsets(keys)
        return build_record_batch(
            _MESSAGE_SCHEMA,
            **layout.deal(
                keys[offsets[:-1]], values=np.diff(offsets).astype(np.float32)
            ),
        )

    for words in (
        words for batch in batches for words in _iter_word_chunks(batch["text"])
    ):
        *_, keys = layout.keys(words)
        key_buffer.append(keys[layout.in_wave(keys, wave)])
        if sum(map(len, key_buffer)) >= _COMBINE_BUFFER_SIZE:
            yield flush_buffer()
    if key_buffer:
        yield flush_buffer()


def _aggregate_order_counts(
    partial_counts: list[DataFrame], layout: _ShardLayout, order: int, pruned: bool
) -> tuple[DataFrame, np.ndarray]:
    """Return one order's aggregated counts plus partial counts for the next lower order, and its count statistics."""
    count_dfs = []
    count_stats = np.zeros(len(_COUNT_STATS_COLUMNS))
    for pass_df in partial_counts:
        by_shard = _group_by_shard(pass_df.select("shard", "keys", "values"), layout)
        counts_df = by_shard.applyInArrow(
            lambda table: _aggregate_shard_counts(layout, order, pruned, table),
            from_arrow_schema(_COUNTS_SCHEMA),
        )
        counts_df, metrics = stage_with_metrics(
            counts_df, **{name: F.sum(name) for name in _COUNT_STATS_COLUMNS}
        )
        count_dfs.append(counts_df)
        count_stats += [metrics[name] or 0 for name in _COUNT_STATS_COLUMNS]
    return reduce(DataFrame.union, count_dfs), count_stats


def _aggregate_shard_counts(
    layout: _ShardLayout, order: int, pruned: bool, table: pa.Table
) -> pa.Table:
    width = 1 if order == layout.order else _COUNTS_DTYPE.shape[0]
    keys, count_matrix = _sum_by_key(
        unpack(table["keys"], np.uint64),
        unpack(table["values"], np.float32).reshape(-1, width),
    )
    counts = count_matrix[:, 0]
    count_stats = [
        *(np.count_nonzero(counts == count) for count in (1, 2, 3, 4)),
        len(keys),
        int(counts.sum(dtype=float)),
    ]
    keep_mask = counts > pruned
    columns = {
        "keys": pack(keys[keep_mask]),
        "values": pack(count_matrix[keep_mask]),
        "shard": table["shard"][0].as_py(),
    }
    batches = [
        build_record_batch(
            _COUNTS_SCHEMA,
            **columns,
            order=order,
            **dict(zip(_COUNT_STATS_COLUMNS, count_stats)),
        )
    ]
    if order > 1:
        lower_order_keys, lower_order_counts = _continuation_counts(
            *layout.parts(keys, order), counts
        )
        batches.append(
            build_record_batch(
                _COUNTS_SCHEMA,
                **layout.deal(lower_order_keys, values=lower_order_counts),
                order=order - 1,
            )
        )
    return pa.Table.from_batches(batches)


def _continuation_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower-order Kneser-Ney continuation counts (distinct preceding words) and context statistics."""
    suffixes, continuation_counts = np.unique(suffixes, return_counts=True)
    contexts, context_indices = np.unique(contexts, return_inverse=True)
    count_matrix = np.zeros(len(suffixes) + len(contexts), _COUNTS_DTYPE)
    count_matrix[: len(suffixes), 0] = continuation_counts
    for column, values in enumerate([counts, counts == 1, counts == 2, counts > 2], 1):
        count_matrix[len(suffixes) :, column] = np.bincount(context_indices, values)
    return _sum_by_key(np.concatenate([suffixes, contexts]), count_matrix)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, group_ids = np.unique(keys, return_inverse=True)
    return keys, np.stack(
        [np.bincount(group_ids, column).astype(np.float32) for column in values.T],
        axis=1,
    )


def _estimate_discounts(count_stats: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts."""
    counts_of_counts = count_stats[:4]
    counts = np.arange(1, 4)
    if not counts_of_counts.all():
        return _FALLBACK_DISCOUNTS
    discounts = (
        counts
        - (counts + 1)
        * counts_of_counts[0]
        / (counts_of_counts[0] + 2 * counts_of_counts[1])
        * counts_of_counts[1:]
        / counts_of_counts[:-1]
    )
    return discounts if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _compute_unigram_weights(
    counts_df: DataFrame,
    base_estimate: np.ndarray,
    layout: _ShardLayout,
    discounts: dict,
) -> DataFrame:
    def compute_weights(table: pa.Table) -> pa.Table:
        return _compute_shard_weights(
            layout, 1, discounts, table, np.zeros(1, np.uint64), base_estimate
        )

    weights_df = group_round_robin(counts_df, "shard", layout.shards).applyInArrow(
        compute_weights, from_arrow_schema(_WEIGHTS_SCHEMA)
    )
    return stage(weights_df, lasting=True)


def _compute_order_weights(
    counts_df: DataFrame,
    lower_order_df: DataFrame,
    layout: _ShardLayout,
    order: int,
    discounts: dict,
) -> DataFrame:
    """Compute one order's weights. Each shard looks up one lower-order estimate per distinct context or suffix."""

    def compute_weights(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        lower_order_keys = unpack(answers["keys"], np.uint64)
        estimates = unpack(answers["values"], _ESTIMATE_DTYPE)
        return _compute_shard_weights(
            layout, order, discounts, table, lower_order_keys, estimates
        )

    weight_dfs = []
    estimates_by_shard = group_round_robin(
        lower_order_df.select("shard", "keys", "values"), "shard", layout.shards
    )
    for pass_df in _split_by_pass(counts_df, layout):
        requests = _map_in_arrow(
            pass_df.select("shard", "keys"),
            partial(_request_lower_order_estimates, layout, order),
            _MESSAGE_SCHEMA,
        )
        cogrouped_requests = group_round_robin(
            requests, "shard", layout.shards
        ).cogroup(estimates_by_shard)
        responses = cogrouped_requests.applyInArrow(_lookup_estimates, requests.schema)
        cogrouped_responses = _group_by_shard(pass_df, layout).cogroup(
            _group_by_shard(responses, layout, "origin")
        )
        weight_dfs.append(
            stage(
                cogrouped_responses.applyInArrow(
                    compute_weights, from_arrow_schema(_WEIGHTS_SCHEMA)
                ),
                lasting=True,
            )
        )
    return reduce(DataFrame.union, weight_dfs)


def _request_lower_order_estimates(
    layout: _ShardLayout, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            lookup_keys = np.sort(
                np.concatenate(
                    layout.parts(unpack(batch["keys"][row : row + 1], np.uint64), order)
                )
            )
            yield build_record_batch(
                _MESSAGE_SCHEMA,
                **layout.deal(lookup_keys[run_offsets(lookup_keys)[:-1]]),
                origin=shard,
            )


def _lookup_estimates(questions: pa.Table, estimates: pa.Table) -> pa.Table:
    _, indices = search_sorted_keys(
        unpack(estimates["keys"], np.uint64), unpack(questions["keys"], np.uint64)
    )
    values = pack(
        unpack(estimates["values"], _ESTIMATE_DTYPE)[indices],
        lengths_to_offsets(packed_lengths(questions["keys"], np.uint64)),
    )
    return replace_columns(questions, values=values)


def _compute_shard_weights(
    layout: _ShardLayout,
    order: int,
    discounts: dict,
    table: pa.Table,
    lower_order_keys: np.ndarray,
    estimates: np.ndarray,
) -> pa.Table:
    """Build one shard's sorted hash array from its counts and the `estimates` for `lower_order_keys`."""
    is_context = order < layout.order
    keys = unpack(table["keys"], np.uint64)
    count_matrix = (
        unpack(table["values"], np.float32)
        .reshape(-1, _COUNTS_DTYPE.shape[0] if is_context else 1)
        .astype(float)
    )
    context_estimates, suffix_estimates = (
        estimates[np.searchsorted(lower_order_keys, lookup_keys)].astype(float)
        for lookup_keys in layout.parts(keys, order)
    )
    counts = count_matrix[:, 0]
    backoff_prob = context_estimates[:, 2] * suffix_estimates[:, 0]
    prob = (
        counts - discounts[order][np.minimum(counts, 3).astype(int) - 1]
    ) / context_estimates[:, 1] + backoff_prob
    gain = prob / backoff_prob
    frequency = counts
    packed_estimates = None
    if is_context:
        frequency = count_matrix[:, 1]
        backoff = (count_matrix[:, 2:] * discounts[order + 1]).sum(axis=1) / frequency
        gain = gain * backoff
        packed_estimates = pack(
            np.stack([prob, frequency, backoff], axis=1).astype(np.float32)
        )
    weights = (np.round(np.log(gain) / _WEIGHT_STEP) * _WEIGHT_STEP).astype(np.float32)
    ranks = (4 * np.log2(frequency)).astype(np.uint8)
    columns = {
        "keys": pack(keys),
        "weights": pack(weights),
        "ranks": pack(ranks),
        "values": packed_estimates,
    }
    return pa.Table.from_batches(
        [
            build_record_batch(
                _WEIGHTS_SCHEMA, **columns, shard=table["shard"][0].as_py()
            )
        ]
    )


def _collect_top_ngrams(
    arrays: DataFrame, max_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and weights of the highest frequency ranks that together fit within `max_entries`."""

    def count_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(unpack(batch["ranks"], np.uint8))
            yield pa.record_batch({"rank": np.arange(len(counts)), "count": counts})

    def filter_by_rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_frequent = unpack(batch["ranks"], np.uint8) >= min_rank
            keys = unpack(batch["keys"], np.uint64)
            weights = unpack(batch["weights"], np.float32)
            yield pa.record_batch(
                {"keys": pack(keys[is_frequent]), "weights": pack(weights[is_frequent])}
            )

    rank_counts = (
        arrays.select("ranks")
        .mapInArrow(count_ranks, "rank BIGINT, count BIGINT")
        .groupBy("rank")
        .sum("count")
    )
    min_rank = int(
        np.sum(
            np.cumsum(
                [count for _, count in sorted(rank_counts.collect(), reverse=True)]
            )
            > max_entries
        )
    )
    return _merged(
        arrays.mapInArrow(filter_by_rank, "keys BINARY, weights BINARY").toArrow()
    )


def _merged(arrays: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = unpack(arrays["keys"], np.uint64)
    sort_indices = np.argsort(keys)
    return keys[sort_indices], unpack(arrays["weights"], np.float32)[sort_indices]


def _ask(
    layout: _ShardLayout, wave: int, head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield shard lookup requests and a row of document keys, token counts and broadcast weight sums."""
    broadcast_keys, broadcast_weights = head.value
    for block_id, block in iter_blocks(batches):
        keys, row_indices, n_tokens = _sorted_ngram_keys(layout, wave, block["text"])
        found, indices = search_sorted_keys(broadcast_keys, keys)
        yield build_record_batch(
            _LOOKUP_SCHEMA,
            **layout.deal(keys[~found], rows=row_indices[~found]),
            origin=block_id,
        )
        sums = np.bincount(
            row_indices[found], broadcast_weights[indices], len(n_tokens)
        ).astype(float)
        doc_columns = {
            "row_keys": [block["row_key"].to_pylist()],
            "sums": pack(sums),
            "n_tokens": pack(n_tokens),
        }
        yield build_record_batch(
            _LOOKUP_SCHEMA,
            **doc_columns,
            origin=block_id,
            shard=-1 - passthrough_group(block_id, layout.shards),
        )


def _sorted_ngram_keys(
    layout: _ShardLayout, wave: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return this pass's sorted n-gram keys of all orders, the row index of each key, and each row's token count."""
    key_chunks = []
    positions = []
    token_counts = []
    token_offset = 0
    for words in _iter_word_chunks(texts):
        for keys in layout.keys(words):
            indices = layout.in_wave(keys, wave)
            key_chunks.append(keys[indices])
            positions.append(indices + token_offset)
        token_counts.append(words.counts + layout.order - 1)
        token_offset += token_counts[-1].sum()
    keys = np.concatenate(key_chunks)
    n_tokens = np.concatenate(token_counts)
    sort_indices = np.argsort(keys)
    return (
        keys[sort_indices],
        segment_ids(n_tokens)[np.concatenate(positions)].astype(np.uint16)[
            sort_indices
        ],
        n_tokens,
    )


def _lookup_weights(questions: pa.Table, arrays: pa.Table) -> pa.Table:
    keys, weights = _merged(arrays)
    found, indices = search_sorted_keys(keys, unpack(questions["keys"], np.uint64))
    offsets = np.searchsorted(
        np.flatnonzero(found),
        lengths_to_offsets(packed_lengths(questions["keys"], np.uint64)),
    )
    packed_rows = pack(unpack(questions["rows"], np.uint16)[found], offsets)
    return replace_columns(
        questions,
        keys=pa.nulls(len(packed_rows), pa.binary()),
        rows=packed_rows,
        values=pack(weights[indices], offsets),
    )


def _sum_weights_by_document(answers: pa.Table) -> pa.Table:
    sums = unpack(answers["sums"], float)
    n_tokens = unpack(answers["n_tokens"], np.int64)
    sums = sums + np.bincount(
        unpack(answers["rows"], np.uint16),
        unpack(answers["values"], np.float32),
        len(sums),
    )
    return pa.table(
        {
            "row_key": answers["row_keys"].combine_chunks().flatten(),
            "n_tokens": n_tokens,
            "weight": sums,
        }
    )
