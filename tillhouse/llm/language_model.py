"""Scoring texts with an n-gram model kept in a log-frequency Bloom filter.

The filter holds no n-grams and no counts, only bits (Talbot and Osborne, 2007). An n-gram seen c
times is entered once for each level up to 1 + floor(log2 c), and is looked up by probing level
after level until one fails. Beside the filter, the model has the exact count of every word.

The filter grows with the corpus, as no n-gram is pruned. It is built in parts, one per range of
hashes. Up to a size limit it is broadcast; beyond that the probes travel to the parts instead. Both
ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import bloom
from tillhouse.llm.batches import (
    GOLDEN_RATIO_64,
    RaggedArray,
    bounds_of,
    hash_words,
    mix64,
    iter_chunk_slices,
)
from tillhouse.llm.frames import document_key, workspace
from tillhouse.llm.packed import (
    PART,
    SHARD,
    SHARD_BYTES,
    ShuffleRoute,
    pack_responses,
    group_by_shard,
    get_distinct_keys,
    pack_array,
    get_partition_ids,
    pack_by_partition,
    packed_row_schema,
    compute_shard_count,
    sum_counts_by_key,
    unpack_array,
)
from tillhouse.sources.scratch import materialize

# The keys of words are odd and those of longer n-grams even. The end of a text counts as a word.
_END_TOKEN = np.uint64(1)

# With 10 bits per entry, about 2 in 100 probes for an absent entry succeed.
_BITS_PER_ENTRY = 10

# A context seen c times gives its own counts the weight _MOST_TRUST * c / (c + _HALF_TRUST_COUNT).
_MAX_INTERPOLATION_WEIGHT = 0.5
_HALF_WEIGHT_COUNT = 20

_PART_SCHEMA = f"{PART} long, bits binary, words binary, counts binary, tokens long"
_SCORE_FIELDS = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A trained model: a table of parts, the route to them, and the totals over all of them."""

    parts: DataFrame
    route: ShuffleRoute
    order: int
    tokens: int
    vocabulary: int
    size_bytes: int

    @property
    def n_parts(self) -> int:
        """The number of parts. Those without a key have no row."""
        return self.route.parts


def train_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in all texts, repeated rows included.

    The tokens of a text are its words with A to Z lower-cased, and one end mark. A null text is an
    empty one. The end mark is also the context of a text's first token.
    """
    route = ShuffleRoute.for_text(_total_text_bytes(docs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A whole task is one sender, so a second attempt sends each key the same way.
        sender = TaskContext.get().partitionId() * route.fan % route.parts
        for batch in batches:
            for piece in iter_chunk_slices(batch["text"], SHARD_BYTES):
                grams = _Ngrams.of(batch["text"][piece], order)
                keys, counts = np.unique(grams.keys[grams.valid], return_counts=True)
                counts = counts.astype(np.uint32)
                yield from pack_by_partition(
                    keys, route.fan, sender, keys=keys, counts=counts
                ).to_batches()

    def forward(rows: pa.Table, parts: int, sender: int) -> pa.Table:
        keys, counts, _ = sum_counts_by_key(rows)
        return pack_by_partition(keys, parts, sender, keys=keys, counts=counts)

    with workspace(docs.sparkSession):
        counted = docs.select("text").mapInArrow(
            count, packed_row_schema("keys", "counts")
        )
        at_parts = route.deliver(counted, forward).groupBy(PART)
        parts = materialize(at_parts.applyInArrow(_build_model_partition, _PART_SCHEMA))
    sums = [F.sum("tokens"), F.sum(F.length("words")), F.sum(F.length("bits"))]
    tokens, word_bytes, filter_bytes = (
        total or 0 for total in parts.agg(*sums).first()
    )
    return NgramModel(
        parts, route, order, tokens, word_bytes // 8, 2 * word_bytes + filter_bytes
    )


def score_documents(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = 192 << 20
) -> DataFrame:
    """Return for each row its ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the text's log10 probability, with each order interpolated with the one below.
    ``base_score`` is the same under exact word counts plus one half, a yardstick for what context
    adds. ``n_known`` counts the tokens seen in training.

    A null or empty text is scored as its end mark alone, and a long one whole. Repeated rows get
    equal results. An empty table gives no rows, and a model of nothing scores every text 0.
    """
    texts = docs.select("doc_id", "text")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORE_FIELDS)])
    if model.size_bytes <= max_broadcast_bytes:
        return _score_with_broadcast(texts, model, schema)
    return _score_with_shuffle(texts, model, schema)


class _Ngrams(NamedTuple):
    """Some texts' ``tokens``. ``keys[n - 1]`` has the n-gram that ends at each, if ``valid``."""

    tokens: RaggedArray
    keys: np.ndarray
    valid: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _Ngrams:
        words, bounds = hash_words(texts)
        tokens = RaggedArray(
            np.insert(words | 1, bounds[1:], _END_TOKEN),
            bounds + np.arange(len(bounds)),
        )
        keys = [tokens.values]
        for _ in range(order - 1):
            keys.append(
                mix64(np.roll(keys[-1], 1) * GOLDEN_RATIO_64 + tokens.values) >> 1 << 1
            )
        return cls(
            tokens, np.stack(keys), tokens.places() + 1 >= np.arange(order)[:, None]
        )

    def scores(
        self, exact: np.ndarray, levels: np.ndarray, mass: float
    ) -> dict[str, np.ndarray]:
        """Score the texts from each token's ``exact`` count and the ``levels`` of all keys."""
        chance = (_dequantize_counts(levels[0]) + 0.5) / mass
        level = levels[0]
        for longer, valid in zip(levels[1:], self.valid[1:]):
            context = np.roll(level, 1) * valid
            # No n-gram is more frequent than its parts, which undoes most false positives.
            level = np.minimum(longer, np.minimum(context, level))
            seen = _dequantize_counts(context)
            share = _MAX_INTERPOLATION_WEIGHT / (seen + _HALF_WEIGHT_COUNT)
            chance = share * _dequantize_counts(level) + (1 - share * seen) * chance
        return {
            "n_tokens": self.tokens.sizes(),
            "n_known": self.tokens.sums(exact > 0),
            "base_score": self.tokens.sums(np.log10((exact + 0.5) / mass)),
            "score": self.tokens.sums(np.log10(np.minimum(chance, 1))),
        }


class _ModelPartitions(NamedTuple):
    """Consecutive parts in memory: their filters' ``bits``, and their sorted words with counts."""

    bits: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key that is a known word, and otherwise 0."""
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        nearest = np.minimum(self.words.searchsorted(keys), len(self.words) - 1)
        return self.counts[nearest] * (self.words[nearest] == keys)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return how many probes in a row succeed for each key."""
        part = get_partition_ids(keys, len(self.bounds) - 1)
        starts = self.bounds[part]
        sizes = np.diff(self.bounds).astype(np.uint64)[part]
        levels = np.zeros(len(keys), np.uint8)
        alive = np.flatnonzero(sizes)
        for level in range(1, 64):
            entries = _hash_filter_entries(keys[alive], level)
            held = self.bits[
                starts[alive] + bloom.get_word_indices(entries, sizes[alive])
            ]
            alive = alive[bloom.members(held, entries)]
            if not len(alive):
                break
            levels[alive] = level
        return levels


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & 1).astype(bool)


def _hash_filter_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(keys * GOLDEN_RATIO_64 + level)


def _dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the middle of the counts that each level stands for."""
    return np.where(levels > 0, np.ldexp(0.75, levels.astype(np.int32)) - 0.5, 0)


def _total_text_bytes(docs: DataFrame) -> int | None:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0]


def _build_model_partition(rows: pa.Table) -> pa.Table:
    keys, counts, _ = sum_counts_by_key(rows)
    levels = np.frexp(counts)[1]
    bits = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        bloom.add(bits, _hash_filter_entries(keys[levels >= level], level))
    is_word = _is_unigram(keys)
    arrays = {"bits": bits, "words": keys[is_word], "counts": counts[is_word]}
    contents = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {PART: rows[PART][:1], **contents, "tokens": [counts[is_word].sum()]}
    )


def _smoothed_mass(model: NgramModel) -> float:
    return model.tokens + 0.5 * (model.vocabulary + 1)


def _load_model_partitions(
    rows: pa.Table, n_parts: int, first: int = 0
) -> _ModelPartitions:
    rows = rows.sort_by(PART)
    sizes = np.zeros(n_parts, np.int64)
    sizes[rows[PART].to_numpy() - first] = [
        bits.as_buffer().size // 8 for bits in rows["bits"]
    ]
    words = unpack_array(rows["words"], np.uint64)
    counts = unpack_array(rows["counts"], np.int64)
    return _ModelPartitions(
        unpack_array(rows["bits"], np.uint64), bounds_of(sizes), words, counts
    )


def _collect_model_partitions(model: NgramModel) -> _ModelPartitions:
    """Fetch all parts one partition at a time, straight into arrays of their final size."""
    kinds = {"bits": np.uint64, "words": np.uint64, "counts": np.int64}
    sizes = np.zeros((model.n_parts, len(kinds)), np.int64)
    for part, *lengths in model.parts.select(PART, *map(F.length, kinds)).collect():
        sizes[part] = np.array(lengths) // 8
    bounds = dict(zip(kinds, map(bounds_of, sizes.T)))
    arrays = {name: np.empty(bounds[name][-1], kind) for name, kind in kinds.items()}
    for row in model.parts.toLocalIterator():
        for name, kind in kinds.items():
            start, end = bounds[name][row[PART] : row[PART] + 2]
            arrays[name][start:end] = np.frombuffer(row[name], kind)
    return _ModelPartitions(bounds=bounds["bits"], **arrays)


def _score_with_broadcast(
    texts: DataFrame, model: NgramModel, schema: StructType
) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(
        tuple(_collect_model_partitions(model))
    )
    order, mass = model.order, _smoothed_mass(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _ModelPartitions(*shared.value)
        for batch in batches:
            for piece in iter_chunk_slices(batch["text"]):
                grams = _Ngrams.of(batch["text"][piece], order)
                words, index = np.unique(grams.keys[0], return_inverse=True)
                levels = [
                    parts.levels(words)[index],
                    *map(parts.levels, grams.keys[1:]),
                ]
                scores = grams.scores(
                    parts.exact_counts(words)[index], np.stack(levels), mass
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][piece], **scores})

    return texts.mapInArrow(score, schema)


def _score_with_shuffle(
    texts: DataFrame, model: NgramModel, schema: StructType
) -> DataFrame:
    """Have each shard of the texts ask the parts about its distinct n-grams."""
    order = model.order
    route = model.route
    mass = _smoothed_mass(model)
    shards = compute_shard_count(_total_text_bytes(texts))

    def ask(shard: pa.Table) -> pa.Table:
        grams = _Ngrams.of(shard["text"].combine_chunks(), order)
        keys, _ = np.unique(grams.keys, return_counts=True)
        return pack_by_partition(keys, route.fan, shard[SHARD][0].as_py(), keys=keys)

    def forward(questions: pa.Table, parts: int, sender: int) -> pa.Table:
        keys, _ = get_distinct_keys(questions)
        return pack_by_partition(keys, parts, sender, keys=keys)

    def answer(key: tuple, questions: pa.Table, stored: pa.Table) -> pa.Table:
        part = _load_model_partitions(stored, 1, key[0].as_py())
        keys = unpack_array(questions["keys"], np.uint64)
        return _pack_lookup_responses(
            questions,
            keys,
            part.levels(keys),
            part.exact_counts(keys[_is_unigram(keys)]),
        )

    def answer_at_parts(questions: DataFrame) -> DataFrame:
        # Scoring many times the training text takes as many copies of each part.
        copies = F.lit(max(shards // route.parts, 1)).cast("long")
        stored = model.parts.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), copies - 1))
        )
        asked = questions.withColumn("copy", F.col(SHARD) % copies)
        at_parts = asked.groupBy(PART, "copy").cogroup(stored.groupBy(PART, "copy"))
        return at_parts.applyInArrow(answer, packed_row_schema("levels", "exact"))

    def pass_back(questions: pa.Table, answers: pa.Table) -> pa.Table:
        keys, index = get_distinct_keys(questions)
        levels, exact = _unpack_lookup_responses(answers, keys)
        asked = keys[index]
        return _pack_lookup_responses(
            questions, asked, levels[index], exact[index[_is_unigram(asked)]]
        )

    def score(shard: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _Ngrams.of(shard["text"].combine_chunks(), order)
        keys, index = np.unique(grams.keys, return_inverse=True)
        index = index.reshape(grams.keys.shape)
        levels, exact = _unpack_lookup_responses(answers, keys)
        scores = grams.scores(exact[index[0]], levels[index], mass)
        each_copy = np.repeat(np.arange(len(shard)), shard["copies"].to_numpy())
        return pa.table({"doc_id": shard["doc_id"], **scores}).take(each_copy)

    identified = texts.withColumn("row_id", F.xxhash64(document_key("text")))
    dealt = group_by_shard(identified, "row_id", shards)
    questions = dealt.applyInArrow(ask, packed_row_schema("keys"))
    answers = route.ask(questions, forward, answer_at_parts, pass_back)
    return dealt.cogroup(answers.groupBy(SHARD)).applyInArrow(score, schema)


def _pack_lookup_responses(
    questions: pa.Table, keys: np.ndarray, levels: np.ndarray, exact: np.ndarray
) -> pa.Table:
    """Pack the ``levels`` of all ``keys`` asked for, and the ``exact`` counts of the words."""
    words_asked = RaggedArray(keys, bounds_of(questions["size"].to_numpy())).sums(
        _is_unigram(keys)
    )
    return pack_responses(questions, levels=levels).append_column(
        "exact", pack_array(exact, words_asked)
    )


def _unpack_lookup_responses(
    answers: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the level of each of the sorted ``keys``, and its exact count if it is a word."""
    answers = answers.sort_by(PART)
    exact = np.zeros(len(keys), np.int64)
    exact[_is_unigram(keys)] = unpack_array(answers["exact"], np.int64)
    return unpack_array(answers["levels"], np.uint8), exact
