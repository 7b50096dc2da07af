"""Document quality classifier using attention-based multiple instance learning over passages.

Labels are only available per document, so each document is modelled as a bag of passages, and gated
attention learns how to weight them. A short low-quality passage can then determine the score of a
long document, whereas averaging features over the whole text would dilute it.

Features are extracted on the executors. The network is small and is trained in a single process on
a bounded sample. It then scores all documents in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.attention import GatedAttention
from letwatch.llm.batches import to_list_array, slice_text_batches, flatten_list_array
from letwatch.llm.passages import NUM_FEATURES, extract_passage_features
from letwatch.session import materialize
from letwatch.tasks import Batches


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        passage_words: int = 64,
        sample_documents: int = 12_000,
        sample_passages: int = 150_000,
    ) -> QualityModel:
        """Train on the documents listed in `labels`, which has `doc_id` and `label` columns.

        Documents are sampled by a hash of the id, up to `sample_documents` whole documents and
        `sample_passages` passages in total. Null and conflicting labels are ignored. If there are
        no labelled documents, the model scores every text 0.5.
        """
        extract_features = partial(_describe, passage_words=passage_words)
        bags = corpus.sample_labelled_texts(docs, labels, sample_documents).mapInArrow(
            extract_features,
            "doc_id bigint, label int, passages bigint, features array<float>",
        )
        bags = corpus.limit_to_budget(
            materialize(bags, "bags"), F.col("passages"), sample_passages
        )
        sample = bags.toArrow().sort_by(
            [("doc_id", "ascending"), ("passages", "ascending")]
        )
        features, offsets = flatten_list_array(sample["features"])
        network = GatedAttention.fit(
            features.reshape(-1, NUM_FEATURES),
            offsets // NUM_FEATURES,
            sample["label"].to_numpy(),
        )
        return cls(network, passage_words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score`, `predicted` and per-passage `attention` for each input row.

        The score is the probability of label 1 and depends only on the text. Scores of 0.5 or more
        predict 1. A text with no words is scored as a single empty passage.
        """
        scored = corpus.select_texts(docs).mapInArrow(
            self._score, "doc_id bigint, score double, attention array<float>"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Drop every `doc_id` that has a text with predicted label 0, preserving all columns."""
        return corpus.exclude_ids(
            docs, self.score(docs).filter(F.col("predicted") == 0)
        )

    def _score(self, batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            features, offsets = extract_passage_features(
                batch["text"], self.passage_words
            )
            scores, attention = self.network.predict(features, offsets)
            columns = [
                batch["doc_id"],
                scores,
                to_list_array(attention.astype(np.float32), offsets),
            ]
            yield pa.record_batch(columns, names=["doc_id", "score", "attention"])


def _describe(batches: Batches, passage_words: int) -> Batches:
    for batch in slice_text_batches(batches):
        features, offsets = extract_passage_features(batch["text"], passage_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "passages": np.diff(offsets),
                "features": to_list_array(features.ravel(), offsets * NUM_FEATURES),
            }
        )
