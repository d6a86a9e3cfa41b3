"""Toxicity scoring for documents, applied to deobfuscated text.

The classifier is a sparse logistic regression on binary word-stem features. Weights are
non-negative, so padding abusive content with harmless text cannot lower its score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    log,
    struct,
    xxhash64,
    zeroifnull,
)

from starloom.llm.arrays import (
    from_list_array,
    offsets_to_parent_indices,
    sorted_distinct,
    to_list_array,
)
from starloom.llm.bounded import sample
from starloom.llm.deobfuscation import Deobfuscator
from starloom.llm.tasks import (
    Columns,
    map_chunks,
    broadcast_model,
    sanitized_text,
    with_computed_columns,
)
from starloom.llm.words import TokenizedTexts
from starloom.scratch import stage

# A stem is a prefix of a space-terminated word; the last length represents the whole word.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 64)

# Minimum log-likelihood ratio for a stem to be a candidate feature.
MIN_EVIDENCE = 4.0

# The penalty on each weight is L1_PENALTY * weight / evidence + L2_PENALTY * weight**2 / 2.
L1_PENALTY = 8.0
L2_PENALTY = 0.02
FITTING_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's log-odds are ``bias`` plus the ``weights`` of matching ``stems``."""

    restorer: Deobfuscator
    stems: pa.Array
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 40_000,
        max_stems: int = 2048,
    ) -> ToxicityModel:
        """Train the deobfuscator on all ``docs`` and the classifier on up to ``max_rows`` labels.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored. Examples are
        deduplicated by deobfuscated text and count as toxic if any duplicate is labelled toxic.
        Without toxic examples, every score is below 0.5.
        """
        deobfuscator = Deobfuscator.train(docs)
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
        matched_labels = stage(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = sample(matched_labels, xxhash64("doc_id", "toxic"), max_rows)
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        grouped_by_text = deobfuscator.transform(labelled_docs).groupBy("restored")
        examples = stage(grouped_by_text.agg(F.max("toxic").alias("toxic")))
        num_examples, num_toxic = examples.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        prior = (num_toxic + 0.1) / (num_examples + 1)
        stems, evidence = _select_predictive_stems(examples, prior, max_stems)

        def extract_features(batch: pa.RecordBatch) -> Columns:
            return batch["toxic"], to_list_array(
                *_find_stem_indices(TokenizedTexts.split(batch["restored"]), stems)
            )

        table = map_chunks(
            examples, extract_features, "toxic int, stems array<int>"
        ).toArrow()
        features = from_list_array(table["stems"].combine_chunks())
        weights, bias = _fit(
            *features, table["toxic"].to_numpy(), L1_PENALTY / evidence, prior
        )
        return cls(deobfuscator, stems.filter(weights > 0), weights[weights > 0], bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column from 0 to 1. Null or empty text scores the same as harmless text.

        The score depends only on the text, so duplicate rows and null ids are preserved.
        """
        model_broadcast = broadcast_model(
            docs.sparkSession, replace(self, restorer=replace(self.restorer))
        )

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return [model_broadcast.value._scores(batch["text"])]

        return with_computed_columns(
            docs, [sanitized_text()], score_batch, "score double"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns and text unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.where(col("score") < threshold).select("row.*")

    def _scores(self, texts: pa.Array) -> np.ndarray:
        stem_indices, offsets = _find_stem_indices(
            TokenizedTexts.split(self.restorer.restore(texts)), self.stems
        )
        return _sigmoid(
            self.bias
            + np.bincount(
                offsets_to_parent_indices(offsets),
                self.weights[stem_indices],
                len(texts),
            )
        )


def _extract_stems(words: TokenizedTexts) -> list[pa.Array]:
    terminated_words = pc.binary_join_element_wise(words.distinct, "", " ")
    return [
        pc.utf8_slice_codeunits(terminated_words, 0, length) for length in STEM_LENGTHS
    ]


def _find_stem_indices(
    words: TokenizedTexts, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct indices into ``stems``, as flattened values and offsets."""
    text_indices = offsets_to_parent_indices(words.offsets)
    matches = []
    for word_stems in _extract_stems(words):
        stem_indices = (
            pc.index_in(word_stems, value_set=stems)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        hits = np.flatnonzero(stem_indices >= 0)
        matches.append(text_indices[hits] << 32 | stem_indices[hits])
    pairs = sorted_distinct(np.concatenate(matches))
    return pairs & 0xFFFFFFFF, np.searchsorted(
        pairs >> 32, np.arange(len(words.offsets))
    )


def _select_predictive_stems(
    examples: DataFrame, prior: float, max_stems: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top stems with a toxic rate above ``prior``, and their log-likelihood ratios."""

    def count_stems(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.split(batch["restored"])
        stems = pa.chunked_array(_extract_stems(words)).unique()
        stem_indices, offsets = _find_stem_indices(words, stems)
        toxic_stem_indices = stem_indices[
            batch["toxic"].to_numpy()[offsets_to_parent_indices(offsets)] == 1
        ]
        return (
            stems,
            np.bincount(stem_indices),
            np.bincount(toxic_stem_indices, minlength=len(stems)),
        )

    partial_counts = map_chunks(
        examples, count_stems, "stem string, texts long, toxic long"
    )
    counts = partial_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic"))
    )
    toxic = col("toxic")
    clean = expr("texts - toxic")
    rate = expr("toxic / texts")
    evidence = toxic * log(rate / prior) + zeroifnull(
        clean * log((1 - rate) / (1 - prior))
    )
    top_stems = (
        counts.where((toxic > 1) & (rate > prior) & (evidence >= MIN_EVIDENCE))
        .select("stem", evidence.alias("evidence"))
        .orderBy(desc("evidence"), "stem")
        .limit(max_stems)
        .toArrow()
    )
    return (
        top_stems["stem"].combine_chunks().cast(pa.string()),
        top_stems["evidence"].to_numpy(),
    )


def _fit(
    stem_indices: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l1_penalties: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit by projected gradient descent with per-weight step sizes. The last parameter is the bias."""
    row_indices = offsets_to_parent_indices(offsets)
    params = np.append(np.zeros(len(l1_penalties)), math.log(prior / (1 - prior)))
    squared_grads = np.full(len(params), 1e-3)
    for _ in range(FITTING_STEPS):
        errors = (
            _sigmoid(
                params[-1] + np.bincount(row_indices, params[stem_indices], len(labels))
            )
            - labels
        )
        weight_grads = (
            np.bincount(stem_indices, errors[row_indices], len(l1_penalties))
            + l1_penalties
            + L2_PENALTY * params[:-1]
        )
        grads = np.append(weight_grads, errors.sum())
        squared_grads = 0.99 * squared_grads + grads**2
        params -= 0.5 * grads / np.sqrt(squared_grads)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
