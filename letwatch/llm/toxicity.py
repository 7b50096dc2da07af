"""k-nearest-neighbour toxicity classifier that returns the neighbours as evidence for each score.

A few words can make a long text toxic, so neighbours over the full vocabulary would only match on
topic. The vocabulary is therefore limited to the words and stems that a likelihood-ratio test
associates with the label. Texts are TF-IDF vectors, with document frequencies from the full corpus.

A block-max index finds each text's exact nearest neighbours by cosine similarity. Their
distance-weighted vote is converted to a probability with Platt scaling, which is fitted on the
leave-one-out votes of the training examples.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.attention import sigmoid
from letwatch.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    to_list_array,
    owners,
    lookup_indices,
    slice_text_batches,
    translate_bytes,
    flatten_list_array,
)
from letwatch.llm.block_max import BlockMaxIndex
from letwatch.llm.words import SPACE, TokenizedTexts
from letwatch.session import materialize
from letwatch.tasks import Batches

# Word prefixes also count as terms, so that unseen inflections match known ones.
_STEM_LENGTHS = range(3, 9)
# Terms are split on ASCII punctuation, then stripped of the characters in `_TRIM_CHARS`.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_TRIM_CHARS = " \xa0«»“”„‘’…¿¡–—"
# A term must be at least this many times as common in toxic texts as in non-toxic ones.
_MIN_LIFT = 3.0
# Weight of a non-toxic prior vote added to every text, so that distant neighbours cannot dominate.
_PRIOR_WEIGHT = 1.0

_EVIDENCE_SCHEMA = "evidence array<struct<doc_id: bigint, label: int, cosine: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        neighbours: int = 15,
        min_precision: float = 0.7,
        sample_documents: int = 100_000,
        sample_postings: int = 2_000_000,
    ) -> ToxicityModel:
        """Fit the model on the documents listed in `labels`, which has `doc_id` and `label`.

        At most `sample_documents` whole documents are sampled by a hash of their id. The index is
        sent to every executor and holds as many of them as fit in `sample_postings`. Null and
        conflicting labels are ignored. With no usable labels, every text scores 0.5.

        A term is only used if at least `min_precision` of the sampled texts containing it are toxic.
        """
        sample = corpus.sample_labelled_texts(docs, labels, sample_documents)
        vocabulary = _select_toxic_terms(sample, min_precision)
        idf = _compute_idf(corpus.select_texts(docs), vocabulary)
        term_counts = materialize(_compute_term_counts(sample, vocabulary), "examples")

        num_postings = F.size("terms")
        indexed = corpus.limit_to_budget(
            term_counts.filter(num_postings > 0), num_postings, sample_postings
        )
        examples = indexed.toArrow().sort_by("doc_id")
        index = BlockMaxIndex.of(*_build_tfidf_vectors(examples, idf), len(vocabulary))
        ids = examples["doc_id"].to_numpy()
        example_labels = examples["label"].to_numpy()
        model = cls(vocabulary, idf, index, ids, example_labels, neighbours)

        votes = term_counts.mapInArrow(
            model._votes_of_others, "label int, vote double"
        ).toArrow()
        calibration = _fit_platt_scaling(
            votes["vote"].to_numpy(), votes["label"].to_numpy()
        )
        return replace(model, calibration=calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score`, `predicted` and the neighbours (`evidence`) for each input row.

        The score is the probability of label 1 and depends only on the text. Scores of 0.5 or more
        predict 1. Ties between neighbours are broken by lowest id. A text that shares no term with
        any example, such as an empty one, has no evidence and is scored with a vote of zero.
        """
        scored = corpus.select_texts(docs).mapInArrow(
            self._score, f"doc_id bigint, score double, {_EVIDENCE_SCHEMA}"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _score(self, batches: Batches) -> Batches:
        slope, intercept = self.calibration
        for batch in _count_terms(batches, self.vocabulary):
            indices, cosines, offsets = self._nearest(batch, leave_out_self=False)
            evidence = pa.StructArray.from_arrays(
                [self.example_ids[indices], self.example_labels[indices], cosines],
                ["doc_id", "label", "cosine"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": sigmoid(
                        slope * self._votes(indices, cosines, offsets) + intercept
                    ),
                    "evidence": to_list_array(evidence, offsets),
                }
            )

    def _votes_of_others(self, batches: Batches) -> Batches:
        for batch in batches:
            votes = self._votes(*self._nearest(batch, leave_out_self=True))
            yield pa.record_batch({"label": batch["label"], "vote": votes})

    def _nearest(
        self, batch: pa.RecordBatch, leave_out_self: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the flattened neighbour indices, their cosine similarities, and the row offsets."""
        terms, weights, offsets = _build_tfidf_vectors(batch, self.idf)
        indices = [np.empty(0, np.int64)] * len(batch)
        cosines = [np.empty(0)] * len(batch)
        for row, (doc_id, (start, end)) in enumerate(
            zip(batch["doc_id"].to_numpy(), pairwise(offsets))
        ):
            if start < end:
                k = self.neighbours + leave_out_self
                candidates, similarities = self.index.nearest(
                    terms[start:end], weights[start:end], k
                )
                is_self = leave_out_self & (self.example_ids[candidates] == doc_id)
                selected = np.flatnonzero(~is_self)[: self.neighbours]
                indices[row], cosines[row] = (
                    candidates[selected],
                    similarities[selected],
                )
        return (
            np.concatenate(indices),
            np.concatenate(cosines),
            sizes_to_offsets(list(map(len, indices))),
        )

    def _votes(
        self, indices: np.ndarray, cosines: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each row's toxic vote share, weighting neighbours by squared cosine similarity."""
        rows, weights = owners(offsets), cosines**2
        toxic_weights = np.bincount(
            rows, weights * self.example_labels[indices], len(offsets) - 1
        )
        return toxic_weights / (
            np.bincount(rows, weights, len(offsets) - 1) + _PRIOR_WEIGHT
        )


def _select_toxic_terms(sample: DataFrame, min_precision: float) -> pa.Array:
    """Select the terms associated with label 1, by a G-test allowing about one false positive."""
    total, toxic_total = sample.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    doc_frequencies = (
        sample.mapInArrow(
            _count_document_frequencies, "term string, texts bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    candidates = materialize(doc_frequencies.filter(F.col("texts") > 1), "terms")
    critical_value = NormalDist().inv_cdf(1 / (candidates.count() + 2)) ** 2

    def log_likelihood(positives: Column, trials: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
            for n in (positives, trials - positives)
        )

    texts, toxic = F.col("texts"), F.col("toxic")
    statistic = 2 * (
        log_likelihood(toxic, texts)
        + log_likelihood(toxic_total - toxic, total - texts)
        - log_likelihood(F.lit(toxic_total), F.lit(total))
    )
    has_min_lift = (
        toxic * (total - toxic_total) >= _MIN_LIFT * (texts - toxic) * toxic_total
    )
    selected = candidates.filter(
        has_min_lift & (toxic >= min_precision * texts) & (statistic > critical_value)
    )
    return selected.toArrow()["term"].combine_chunks().sort()


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over `texts`."""
    sentinel_id = len(vocabulary)
    terms = _compute_term_counts(texts, vocabulary).select(
        F.explode(F.array_append("terms", sentinel_id)).alias("term")
    )
    doc_counts = terms.groupBy("term").count().toArrow()
    frequencies = np.ones(len(vocabulary) + 1)
    frequencies[doc_counts["term"].to_numpy()] += doc_counts["count"].to_numpy()
    return 1 + np.log(frequencies[sentinel_id] / frequencies[:sentinel_id])


def _compute_term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    task = partial(_count_terms, vocabulary=vocabulary)
    return texts.mapInArrow(
        task, f"{passthrough_schema}, terms array<int>, counts array<int>"
    )


def _build_tfidf_vectors(
    term_counts: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the terms, weights and row offsets of L2-normalised TF-IDF vectors with sublinear TF."""
    (terms, offsets), (counts, _) = flatten_list_array(
        term_counts["terms"]
    ), flatten_list_array(term_counts["counts"])
    weights = (1 + np.log(counts)) * idf[terms]
    rows = owners(offsets)
    return terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows], offsets


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of `labels` on `votes` and return its slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients += step / max(1, np.abs(step).max() / 4)
    return tuple(coefficients.round(6))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and dictionary code, and the terms for all codes.

    The terms are ordered with whole words first, then the stems of each length.
    """
    data, offsets = get_string_buffers(texts)
    words = TokenizedTexts.of(
        to_binary_array(translate_bytes(data, _TERM_BYTE_TABLE), offsets), lower=True
    )
    codes, dictionary = words.coded()
    whole_words = pc.utf8_trim(pc.utf8_lower(dictionary.cast(pa.string())), _TRIM_CHARS)
    stems = (
        pc.if_else(
            pc.greater_equal(pc.utf8_length(whole_words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(whole_words, 0, length), "*", ""
            ),
            None,
        )
        for length in _STEM_LENGTHS
    )
    return owners(words.bounds), codes, pa.concat_arrays([whole_words, *stems])


def _count_occurrences(
    rows: np.ndarray, codes: np.ndarray, term_ids: np.ndarray
) -> tuple:
    """Return the rows, term ids and counts of the distinct (row, term) pairs, skipping term id -1."""
    ids_by_word = term_ids.reshape(1 + len(_STEM_LENGTHS), -1)[:, codes]
    variants, words = np.nonzero(ids_by_word >= 0)
    pairs, counts = np.unique(
        rows[words] << 32 | ids_by_word[variants, words], return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        rows, codes, terms = _extract_terms(batch["text"])
        terms = terms.dictionary_encode()
        rows, term_ids, _ = _count_occurrences(
            rows, codes, terms.indices.fill_null(-1).to_numpy()
        )
        is_toxic = batch["label"].to_numpy()[rows] == 1
        num_terms = len(terms.dictionary)
        yield pa.record_batch(
            {
                "term": terms.dictionary,
                "texts": np.bincount(term_ids, minlength=num_terms),
                "toxic": np.bincount(term_ids[is_toxic], minlength=num_terms),
            }
        )


def _count_terms(batches: Batches, vocabulary: pa.Array) -> Batches:
    for batch in slice_text_batches(batches):
        rows, codes, terms = _extract_terms(batch["text"])
        rows, term_ids, counts = _count_occurrences(
            rows, codes, lookup_indices(terms, vocabulary)
        )
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
        yield (
            batch.drop_columns("text")
            .append_column("terms", to_list_array(term_ids, offsets))
            .append_column("counts", to_list_array(counts, offsets))
        )
