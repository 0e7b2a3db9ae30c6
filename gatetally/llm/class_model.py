"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Frequent words are clustered individually. Rare words have too little data for that, so they are
clustered in groups by suffix, and an out-of-vocabulary word takes the class of its suffix. Every
word keeps its own count regardless of vocabulary size: the counts stay in a table and only its head
(the most frequent words) is broadcast. This keeps hot keys out of the join that looks up the rest.

Texts are ASCII-lowercased, split into words and terminated with one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    right,
)

from gatetally.llm import exchange, neighbours
from gatetally.llm.batches import (
    iter_chunks,
    map_batches,
    partial_value_counts,
    make_text_udf,
)
from gatetally.operators.joins import join_many_to_one
from gatetally.session import staged

END_TOKEN = ""
SUFFIX_LENGTH = 3

# Pseudocount added to every word's count and assigned to each class's unknown word.
SMOOTHING_COUNT = 0.1

_MAX_HEAD_WORD_LENGTH = 64
_CHUNK_BYTES = 1 << 22
_PARTIAL_SCORE_SCHEMA = """struct<n_tokens: long, n_known: long, log_counts: double, log_classes: double,
                   rare: array<struct<word: string, times: long>>>"""


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters.

    A word or suffix is clustered individually if it occurs at least `least_count` times. `backoff`
    is the weight of the class unigram probability in each transition. The broadcast head holds all
    clustered words, plus rarer ones up to `head_words` in total; this affects speed but not scores.
    """

    classes: int = 48
    least_count: int = 10
    sweeps: int = 6
    backoff: float = 0.1
    head_words: int = 1 << 17


@dataclass(frozen=True)
class ClusterUnits:
    """The units to cluster: the end token, frequent words, frequent suffixes and a catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH)
        suffix_ids = pc.index_in(suffixes, self.endings).fill_null(len(self.endings))
        word_ids = pc.index_in(words, self.words)
        return pc.coalesce(word_ids, pc.add(suffix_ids, len(self.words))).to_numpy()


@dataclass(frozen=True)
class Scorer:
    """The broadcast part of a model.

    `log_steps[a, b]` is log10(P(b | a) / smoothed token count of class b). Adding log10 of a
    word's smoothed count gives its log probability.
    """

    units: ClusterUnits
    class_of: np.ndarray
    log_steps: np.ndarray
    head_words: pa.Array
    head_counts: np.ndarray

    def parts(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores and the rare words missing from the broadcast head."""
        vocab, token_ids, text_ids = _encode_tokens(texts)
        classes = self.class_of[self.units.of(vocab)][token_ids]
        head_indices = pc.index_in(vocab, self.head_words).fill_null(-1).to_numpy()
        counts = np.append(self.head_counts, 0)[head_indices]
        in_head = (counts > 0)[token_ids]
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING_COUNT), 0)[
            token_ids
        ]
        pairs, freqs = np.unique(
            text_ids[~in_head] << 32 | token_ids[~in_head], return_counts=True
        )
        rare_words = pa.record_batch(
            {"word": vocab.take(pairs & 0xFFFFFFFF), "times": freqs}
        )
        rare_offsets = np.searchsorted(pairs >> 32, range(len(texts) + 1))
        log_transitions = self.log_steps[np.roll(classes, 1), classes]
        partial_scores = {
            "n_tokens": np.bincount(text_ids, minlength=len(texts)),
            "n_known": np.bincount(text_ids[in_head], minlength=len(texts)),
            "log_counts": np.bincount(text_ids, log_counts, len(texts)),
            "log_classes": np.bincount(text_ids, log_transitions, len(texts)),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, rare_words.to_struct_array()
            ),
        }
        return pa.StructArray.from_arrays(
            list(partial_scores.values()), list(partial_scores)
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `counts` (`word`, `n`) covers `tokens` tokens, `distinct` of them unique."""

    counts: DataFrame
    tokens: int
    distinct: int
    scorer: Scorer

    def classes_of(self, words: list[str]) -> list[int]:
        return self.scorer.class_of[self.scorer.units.of(pa.array(words))].tolist()


def fit(docs_df: DataFrame, config: ModelConfig = ModelConfig()) -> ClassModel:
    """Fit a model on the `text` column. Nulls count as empty and rows are not deduplicated."""
    texts_df = docs_df.select("text")
    counts_df = staged(_count_words(texts_df))
    num_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    is_frequent = (col("n") >= config.least_count) | (col("word") == END_TOKEN)
    head = (
        counts_df.filter(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    rare_df = counts_df.filter(~is_frequent)
    units, unit_sizes = _build_units(
        head["word"].combine_chunks(), rare_df, vocab_size, config.least_count
    )
    if (free_slots := config.head_words - len(head)) > 0:
        short_df = rare_df.filter(octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
        head = pa.concat_tables(
            [head, short_df.orderBy(desc("n"), "word").limit(free_slots).toArrow()]
        )
    bigrams = _count_bigrams(texts_df, units, num_tokens)
    class_ids, transitions = exchange.cluster(bigrams, config.classes, config.sweeps)
    class_sizes = np.bincount(class_ids, unit_sizes, config.classes)
    log_transitions = _compute_log_transitions(transitions, class_sizes, config.backoff)
    scorer = Scorer(
        units,
        class_ids,
        log_transitions,
        head["word"].combine_chunks(),
        head["n"].to_numpy(),
    )
    return ClassModel(counts_df, num_tokens, vocab_size, scorer)


def score(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

    Scores are log10 probabilities: `score` under the model, `base_score` under a smoothed unigram
    baseline. A null or empty text has only the end token. A model fitted on an empty corpus treats
    every token as unknown and still gives finite scores. Duplicate rows are scored separately,
    null IDs are passed through, and other columns are ignored.
    """
    spark = docs_df.sparkSession
    scorer = spark.sparkContext.broadcast(model.scorer)
    score_udf = make_text_udf(
        spark,
        lambda texts: scorer.value.parts(texts),
        _PARTIAL_SCORE_SCHEMA,
        _CHUNK_BYTES,
    )
    partial_df = docs_df.select("doc_id", score_udf("text").alias("parts")).select(
        "doc_id", "parts.*"
    )
    # Materialize the nondeterministic row IDs before using them as a join key.
    partial_df = staged(partial_df.withColumn("row", monotonically_increasing_id()))

    rare_df = join_many_to_one(
        partial_df.select("row", inline("rare")), model.counts, ["word"], "inner"
    )
    rare_totals_df = rare_df.groupBy("row").agg(
        F.sum("times").alias("rare_known"),
        F.sum(col("times") * log10(col("n") + SMOOTHING_COUNT)).alias("rare_logs"),
    )
    joined_df = (
        partial_df.drop("rare")
        .join(rare_totals_df, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
    )
    n_tokens = col("n_tokens")
    n_known = col("n_known") + col("rare_known")
    unknown_log_counts = (n_tokens - n_known) * log10(lit(SMOOTHING_COUNT))
    log_counts = col("log_counts") + col("rare_logs") + unknown_log_counts
    smoothed_total = lit(model.tokens + SMOOTHING_COUNT * (model.distinct + 1))
    return joined_df.select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - n_tokens * log10(smoothed_total)).alias("base_score"),
        (log_counts + col("log_classes")).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -col("score") / n_tokens))


def _tokenize(texts: pa.Array) -> pa.Array:
    """Lowercase and split on whitespace. A trailing space yields the empty-string end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    end_token, space = pa.array([END_TOKEN, " "], texts.type)
    terminated = pc.binary_join_element_wise(trimmed, end_token, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _encode_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the tokens, returning the vocabulary and each token's ID and text index.

    The last token is an end token, so rolling the sequence by one puts one before every text.
    """
    tokens = _tokenize(texts)
    encoded = tokens.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_parent_indices().to_numpy(),
    )


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from iter_chunks(batch["text"], _CHUNK_BYTES)


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_value_counts(
            _tokenize(chunk).flatten() for chunk in _iter_text_chunks(batches)
        )

    partial_counts_df = map_batches(texts_df, count_partition, "value string, n long")
    return partial_counts_df.groupBy(col("value").alias("word")).agg(
        F.sum("n").alias("n")
    )


def _count_bigrams(
    texts_df: DataFrame, units: ClusterUnits, num_tokens: int
) -> neighbours.BigramCounts:
    broadcast_units = texts_df.sparkSession.sparkContext.broadcast(units)

    def iter_unit_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in _iter_text_chunks(batches):
            vocab, token_ids, _ = _encode_tokens(chunk)
            yield broadcast_units.value.of(vocab)[token_ids]

    bigrams = neighbours.count(texts_df, iter_unit_sequences, len(units), num_tokens)
    broadcast_units.destroy()
    return bigrams


def _build_units(
    frequent_words: pa.Array, rare_df: DataFrame, vocab_size: int, min_count: int
) -> tuple[ClusterUnits, np.ndarray]:
    """Return the clustering units and the number of distinct words in each."""
    end_token = pa.array([END_TOKEN], frequent_words.type)
    words = pa.concat_arrays(
        [end_token, frequent_words.filter(pc.not_equal(frequent_words, END_TOKEN))]
    )
    suffixes = (
        rare_df.groupBy(right("word", lit(SUFFIX_LENGTH)).alias("ending"))
        .agg(F.sum("n").alias("n"), count("*").alias("words"))
        .filter(col("n") >= min_count)
        .toArrow()
        .sort_by([("n", "descending"), ("ending", "ascending")])
    )
    sizes = np.concatenate([np.ones(len(words)), suffixes["words"].to_numpy()])
    units = ClusterUnits(words, suffixes["ending"].combine_chunks())
    return units, np.append(sizes, max(vocab_size - sizes.sum(), 0))


def _compute_log_transitions(
    transitions: np.ndarray, class_sizes: np.ndarray, backoff: float
) -> np.ndarray:
    counts = transitions.sum(axis=1, keepdims=True)
    has_unknown = np.arange(len(counts)) > 0
    smoothed_counts = counts[:, 0] + SMOOTHING_COUNT * (class_sizes + has_unknown)
    unigram_probs = smoothed_counts / smoothed_counts.sum()
    bigram_probs = np.where(
        counts > 0, transitions / np.maximum(counts, 1), unigram_probs
    )
    return np.log10(
        ((1 - backoff) * bigram_probs + backoff * unigram_probs) / smoothed_counts
    )
