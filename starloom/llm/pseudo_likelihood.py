"""Score documents by masked pseudo-likelihood, predicting each word from its surrounding context.

Text is split on ASCII whitespace and lowercased. The vocabulary is built from all documents, and
the network is trained on every word using parameter averaging: in each step, every task trains a
replica on its partition, and the replicas are averaged, weighted by the number of words processed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    exp,
    lit,
    log,
    pmod,
    sha2,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
)

from starloom.llm.arrays import offsets_to_parent_indices
from starloom.llm.bounded import select_most_frequent
from starloom.llm.tasks import (
    Columns,
    map_partitions,
    map_chunks,
    broadcast_model,
    sanitized_text,
    with_computed_columns,
)
from starloom.llm.window_network import NetworkShape, Trainer, WindowNetwork
from starloom.llm.words import TokenizedTexts
from starloom.scratch import new_scratch_path, stage


@dataclass(frozen=True)
class Vocabulary:
    """Maps the most frequent words to dedicated tokens and hashes the rest into shared tokens.

    ``words`` lists word hashes in ascending order. For each listed word, ``tokens`` holds its token
    and ``shares`` its log-probability given that token. ``counts`` holds each token's frequency.
    Counts of words too rare to be listed are stored in the Parquet directory ``unlisted``. A word
    found in neither is assumed to occur once, so ``unlisted`` is None if all repeated words are
    listed.
    """

    words: np.ndarray
    tokens: np.ndarray
    shares: np.ndarray
    counts: np.ndarray
    shared_tokens: int
    unlisted: str | None

    @classmethod
    def of(cls, docs: DataFrame, size: int, listed_words: int) -> Vocabulary:
        def count_words(batch: pa.RecordBatch) -> Columns:
            words = TokenizedTexts.split(batch["text"])
            return words.caseless_hashes().view(np.int64), words.counts()

        partial_counts = map_chunks(
            docs.select(sanitized_text()), count_words, "word long, uses long"
        )
        word_counts = stage(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        frequent = select_most_frequent(word_counts, listed_words).toArrow()
        num_shared = size // 8
        # Select the top words separately so that token assignment does not depend on listed_words.
        top_rows = (
            word_counts.orderBy(desc("uses"), "word").limit(size - num_shared).collect()
        )
        top_words, top_counts = np.array(top_rows, np.int64).reshape(-1, 2).T
        words, first_indices = np.unique(
            np.append(top_words, frequent["word"].to_numpy()), return_index=True
        )
        listed_counts = np.append(top_counts, frequent["uses"].to_numpy())[
            first_indices
        ]
        tokens = words % num_shared
        tokens[np.searchsorted(words, top_words)] = num_shared + np.arange(
            len(top_words)
        )

        # Add-one smoothing on the shared tokens reserves probability mass for unseen words.
        token_counts = np.pad(
            np.append(np.ones(num_shared), top_counts),
            (0, size - num_shared - len(top_words)),
        )
        by_bucket = word_counts.groupBy(pmod("word", lit(num_shared)))
        totals = by_bucket.agg(F.sum("uses"), count_if(col("uses") > 1)).collect()
        bucket_ids, bucket_counts, num_repeated = (
            np.array(totals, np.int64).reshape(-1, 3).T
        )
        token_counts[bucket_ids] += bucket_counts
        np.subtract.at(token_counts, top_words % num_shared, top_counts)

        unlisted_path = None
        if num_repeated.sum() > np.count_nonzero(listed_counts > 1):
            unlisted_path = new_scratch_path(docs.sparkSession, lasting=True)
            min_listed_count = int(
                frequent["uses"].to_numpy().min(initial=np.iinfo(np.int64).max)
            )
            word_counts.where(
                col("uses").between(2, min_listed_count - 1)
            ).write.parquet(unlisted_path)
        return cls(
            words,
            tokens,
            np.log(listed_counts / token_counts[tokens]),
            token_counts,
            num_shared,
            unlisted_path,
        )

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are listed, and their positions in ``words``."""
        positions = np.searchsorted(self.words, hashes)
        matches = np.flatnonzero(positions < len(self.words))
        matches = matches[self.words[positions[matches]] == hashes[matches]]
        return matches, positions[matches]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened tokens, each word's log-probability given its token, and text offsets.

        Unlisted words are treated as occurring once; ``unlisted_shares`` computes the correction.
        """
        words = TokenizedTexts.split(texts)
        hashes = words.caseless_hashes().view(np.int64)
        (matches, positions), tokens = self._find(hashes), hashes % self.shared_tokens
        log_shares = -np.log(self.counts[: self.shared_tokens])[tokens]
        tokens[matches], log_shares[matches] = (
            self.tokens[positions],
            self.shares[positions],
        )
        return tokens[words.codes], log_shares[words.codes], words.offsets

    def unlisted_shares(self, docs: DataFrame) -> DataFrame:
        """Return the summed log counts of each text's unlisted words, keyed by text ``digest``."""
        vocabulary_bc = broadcast_model(docs.sparkSession, self)

        def count_unlisted_words(batch: pa.RecordBatch) -> Columns:
            words = TokenizedTexts.split(batch["text"])
            hashes = words.caseless_hashes().view(np.int64)
            is_unlisted = np.ones(len(hashes), bool)
            is_unlisted[vocabulary_bc.value._find(hashes)[0]] = False
            unlisted_indices = np.flatnonzero(is_unlisted[words.codes])
            unique_hashes, codes = np.unique(
                hashes[words.codes[unlisted_indices]], return_inverse=True
            )
            pairs = (
                offsets_to_parent_indices(words.offsets)[unlisted_indices] << 32 | codes
            )
            pairs, pair_counts = np.unique(pairs, return_counts=True)
            return (
                batch["digest"].take(pairs >> 32),
                unique_hashes[pairs & 0xFFFFFFFF],
                pair_counts,
            )

        texts = docs.select(_text_digest(), sanitized_text())
        unlisted_words = map_chunks(
            texts, count_unlisted_words, "digest binary, word long, times long"
        )
        word_counts = docs.sparkSession.read.schema("word long, uses long").parquet(
            self.unlisted
        )
        # Duplicate texts produce identical rows, which must be counted only once.
        by_digest = (
            unlisted_words.join(word_counts, "word").distinct().groupBy("digest")
        )
        # Stage the result so Spark can split join partitions skewed by a heavily duplicated text.
        return stage(by_digest.agg(F.sum(col("times") * log("uses")).alias("shares")))


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256)).alias("digest")


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network that predicts tokens, and a vocabulary that provides P(word | token)."""

    vocabulary: Vocabulary
    network: WindowNetwork

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        shape: NetworkShape = NetworkShape(),
        epochs: int = 1,
        steps_per_epoch: int = 3,
        learning_rate: float = 0.1,
        listed_words: int = 1 << 20,
    ) -> MaskedLanguageModel:
        """Train a model on ``docs``. Each step uses one bucket of documents, assigned by text hash.

        Workers hold the counts of the ``listed_words`` most frequent words in memory. Counts of
        rarer words are joined in at scoring time, with the same result.
        """
        vocabulary = Vocabulary.of(docs, shape.tokens, listed_words)
        model = cls(vocabulary, WindowNetwork.untrained(shape, vocabulary.counts))
        texts = docs.select(sanitized_text())
        bucket = pmod(xxhash64("text"), lit(steps_per_epoch))
        for step in range(epochs * steps_per_epoch):
            model = model._step(
                texts.where(bucket == step % steps_per_epoch), learning_rate
            )
        return model

    def _step(self, texts: DataFrame, learning_rate: float) -> MaskedLanguageModel:
        model_bc = broadcast_model(texts.sparkSession, self)

        def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            trainer = Trainer(model_bc.value.network, learning_rate)
            for batch in batches:
                tokens, _, offsets = model_bc.value.vocabulary.encode(batch["text"])
                trainer.learn(trainer.network.shape.contexts(tokens, offsets), tokens)
            if trainer.tokens_seen:
                weights = trainer.network.weights
                yield np.arange(len(weights)), weights, np.full(
                    len(weights), trainer.tokens_seen
                )

        replica_weights = map_partitions(
            texts, train_partition, "place int, weight double, seen long"
        )
        weighted_mean = (F.sum(col("weight") * col("seen")) / F.sum("seen")).alias(
            "weight"
        )
        averaged = replica_weights.groupBy("place").agg(weighted_mean).toArrow()
        weights = self.network.weights.copy()
        weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
        return replace(self, network=replace(self.network, weights=weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``log_likelihood`` (sum of word log-probabilities) and ``perplexity``.

        A null or empty text has a log-likelihood of 0 and a null perplexity. Rows are scored
        independently, so duplicate rows and null ids are preserved.
        """
        model_bc = broadcast_model(docs.sparkSession, self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            vocabulary = model_bc.value.vocabulary
            network = model_bc.value.network
            tokens, log_shares, offsets = vocabulary.encode(batch["text"])
            contexts = network.shape.contexts(tokens, offsets)
            log_probs = network.log_probabilities(contexts, tokens) + log_shares
            return np.diff(offsets), np.bincount(
                offsets_to_parent_indices(offsets), log_probs, len(batch)
            )

        scored = with_computed_columns(
            docs, [sanitized_text()], score_batch, "n_words long, log_likelihood double"
        )
        if self.vocabulary.unlisted:
            join_key = f"_{uuid.uuid4().hex}"
            correction_col = f"_{uuid.uuid4().hex}"
            corrections = self.vocabulary.unlisted_shares(docs).toDF(
                join_key, correction_col
            )
            joined = scored.withColumn(join_key, _text_digest()).join(
                corrections, join_key, "left"
            )
            log_likelihood = col("log_likelihood") + zeroifnull(correction_col)
            scored = joined.withColumn("log_likelihood", log_likelihood).drop(
                join_key, correction_col
            )
        return scored.withColumn(
            "perplexity", exp(-try_divide("log_likelihood", "n_words"))
        )
