"""A toxicity classifier using mean-pooled subword embeddings and a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
Subwords are a word's character n-grams of length 3 to 6, including word boundaries, so an unseen
misspelling shares most of its embeddings with the known word.

Spark samples the training data, counts its subwords and selects the vocabulary; out-of-vocabulary
subwords map to the zero vector. The embeddings and softmax are then trained jointly in NumPy.
Scoring is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    shiftright,
    transform,
    xxhash64,
)

from gatetally.llm.batches import (
    iter_chunks,
    normalize_texts,
    map_batches,
    partial_value_counts,
    make_text_udf,
)
from gatetally.llm.columns import let, shingles, words
from gatetally.operators.dedup import earliest_by
from gatetally.session import staged

MAX_SUBWORD_LENGTH = 6
BUCKET_BITS = 22

# Cap on a subword's count per text. Further occurrences add no evidence for the text's label.
_SATURATION = 3

# Multipliers for FNV hashing and Fibonacci hashing, respectively.
_ROLL = np.uint32(0x01000193)
_SCATTER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `rows_per_class` bounds the sample size, and `rows_per_class * vocabulary` bounds the data
    collected to the driver.
    """

    rows_per_class: int = 8000
    vocabulary: int = 4096
    dimensions: int = 16
    steps: int = 150
    embedding_rate: float = 1.0
    softmax_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Model parameters. Row i of `embeddings` embeds the subwords that hash to `buckets[i]`."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        margin_sums, subword_counts = np.zeros((2, len(texts)))
        for text_idx, bucket_ids in _iter_subwords_by_length(texts):
            margin_sums += np.bincount(
                text_idx, self._margin_by_bucket.take(bucket_ids), len(texts)
            )
            subword_counts += np.diff(
                np.searchsorted(text_idx, np.arange(len(texts) + 1))
            )
        return self.probability(margin_sums / np.maximum(subword_counts, 1))

    def margins(self) -> np.ndarray:
        """Return each embedding's logit margin. Their mean equals the mean embedding's margin."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((margin + self.bias[1] - self.bias[0]) / 2)

    @cached_property
    def _margin_by_bucket(self) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.margins()
        return table


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= 0.5) for each row.

    Text that is null or has no alphanumeric characters is scored as the zero vector. Duplicate rows
    are scored separately, null ids are preserved, and other columns are not read.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model_bc.value.scores(texts)),
        "double",
    )
    scored = docs.select("doc_id", score_udf("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Classes are weighted equally. A document with both labels is treated as toxic; null ids and
    labels are ignored. With no examples every score is 0.5, and with only one class the model
    always predicts that class.
    """
    sample = staged(_sample_training_data(docs, labels, config))
    vocab_buckets, g_scores = _select_toxic_subwords(sample, config.vocabulary)
    bag_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _build_embedding_bags(texts, vocab_buckets),
        "array<struct<row: int, share: float>>",
    )
    examples = sample.select("draw", "toxic", bag_udf("text").alias("bag")).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    rng = np.random.default_rng(config.seed)
    model = SubwordModel(
        vocab_buckets,
        np.zeros((len(vocab_buckets), config.dimensions)),
        rng.normal(size=(config.dimensions, 2)),
        np.zeros(2),
    )
    bags = examples["bag"].combine_chunks()
    targets = examples["toxic"].to_numpy()
    _train(model, bags, targets, g_scores, config)
    return model


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every subword occurrence."""
    return tuple(map(np.concatenate, zip(*_iter_subwords_by_length(texts))))


def _iter_subwords_by_length(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    characters, offsets = normalize_texts(texts)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(offsets, append=len(characters))
    )
    hashes = characters[:-1] * _ROLL + characters[1:]
    within_word = np.ones(len(hashes), bool)
    for length in range(3, MAX_SUBWORD_LENGTH + 1):
        hashes = hashes[:-1] * _ROLL + characters[length - 1 :]
        within_word = within_word[:-1] & (characters[length - 2 : -1] > 0)
        positions = np.flatnonzero(within_word)
        yield text_idx.take(positions), (hashes.take(positions) * _SCATTER) >> (
            32 - BUCKET_BITS
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample a bounded number of texts per class and remove most near-duplicates.

    Without deduplication, every subword of a heavily duplicated text would look predictive of its
    label. Near-duplicates tend to share a MinHash (minimum shingle hash). Ids are sampled first, so
    only sampled texts are shuffled.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    id_hash = xxhash64("doc_id", lit(config.seed))
    negatives, positives = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(id_hash)
        .limit(config.rows_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    word_shingles = let(words("text"), lambda tokens: shingles(tokens, 3))
    minhash = array_min(transform(word_shingles, lambda shingle: xxhash64(shingle)))
    texts = texts.withColumns(
        {"family": coalesce(minhash, id_hash), "draw": xxhash64(id_hash, "text")}
    )
    unique_docs = earliest_by(texts, ["doc_id"], "draw")
    deduped = earliest_by(unique_docs, ["family", "toxic"], "draw").select(
        "draw", "toxic", "text"
    )
    return deduped.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def _select_toxic_subwords(
    sample: DataFrame, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with toxicity, sorted by id, and their G statistics."""

    def iter_labelled_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_chunks(
                    batch["text"].filter(batch["toxic"].to_numpy() == label)
                ):
                    _, bucket_ids, freqs = _count_buckets(*hash_subwords(texts))
                    yield pa.array(
                        np.repeat(
                            2 * bucket_ids + label, np.minimum(freqs, _SATURATION)
                        )
                    )

    partial_counts = map_batches(
        sample,
        lambda batches: partial_value_counts(iter_labelled_buckets(batches)),
        "value long, n long",
    )
    counts = staged(
        partial_counts.groupBy(shiftright("value", 1).alias("bucket")).agg(
            F.sum("n").alias("n"), F.sum(col("value") % 2 * col("n")).alias("toxic")
        )
    )
    base_rate = counts.agg((F.sum("toxic") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    n, n_toxic = col("n"), col("toxic")
    g_score = sum(
        observed * log(greatest(observed, lit(1)) / (n * expected_rate))
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n - n_toxic, 1 - base_rate),
        )
    )
    candidates = counts.filter(n_toxic > n * base_rate).withColumn("evidence", g_score)
    vocab = (
        candidates.orderBy(desc("evidence"), "bucket")
        .limit(vocab_size)
        .toArrow()
        .sort_by("bucket")
    )
    return vocab["bucket"].to_numpy(), vocab["evidence"].to_numpy()


def _count_buckets(
    text_idx: np.ndarray, bucket_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = np.unique(text_idx << BUCKET_BITS | bucket_ids, return_counts=True)
    return pairs >> BUCKET_BITS, pairs & (1 << BUCKET_BITS) - 1, counts


def _build_embedding_bags(texts: pa.Array, vocab_buckets: np.ndarray) -> pa.Array:
    """Return each text's embedding row indices and their mean-pooling weights."""
    text_idx, bucket_ids = hash_subwords(texts)
    subword_counts = np.bincount(text_idx, minlength=len(texts))
    in_vocab = np.isin(bucket_ids, vocab_buckets, kind="table")
    text_idx, bucket_ids, counts = _count_buckets(
        text_idx[in_vocab], bucket_ids[in_vocab]
    )
    row_idx = np.searchsorted(vocab_buckets, bucket_ids)
    bag_weights = counts / subword_counts[text_idx]
    entries = pa.StructArray.from_arrays(
        [row_idx.astype("i4"), bag_weights.astype("f4")], ["row", "share"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
    )


def _train(
    model: SubwordModel,
    bags: pa.Array,
    targets: np.ndarray,
    g_scores: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Minimise cross-entropy with Adam, updating the embeddings, weights and bias jointly.

    Each embedding's learning rate is proportional to its G statistic. A few words determine the
    label of a long text, and with a uniform rate the model would overfit the other words first.
    Both moment estimates decay quickly so that updates do not vanish once easy examples are fitted.
    """
    text_idx = bags.value_parent_indices().to_numpy()
    row_idx, bag_weights = (field.to_numpy() for field in bags.flatten().flatten())
    sample_weights = 1 / np.bincount(targets, minlength=2)[targets]
    embedding_lr = (
        config.embedding_rate * g_scores[:, None] / g_scores.max(initial=1e-9)
    )
    parameters = (model.embeddings, model.weights, model.bias)
    learning_rates = (embedding_lr, config.softmax_rate, config.softmax_rate)
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, config.steps + 1):
        margin = np.bincount(
            text_idx, bag_weights * model.margins()[row_idx], len(targets)
        )
        error = (model.probability(margin) - targets) * sample_weights
        logit_grads = np.outer(
            np.bincount(row_idx, bag_weights * error[text_idx], len(model.buckets)),
            [-1, 1],
        )
        gradients = (
            logit_grads @ model.weights.T,
            model.embeddings.T @ logit_grads,
            error.sum() * np.r_[-1, 1],
        )
        for param, lr, (exp_avg, exp_avg_sq), gradient in zip(
            parameters, learning_rates, moments, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.1 * (gradient**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq * (1 - 0.9**step)) + 1e-12)
