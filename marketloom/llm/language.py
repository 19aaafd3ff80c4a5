"""Language identification with a calibrated rejection threshold, trained on the corpus's own labels.

The model is fitted on a bounded sample whose subword features are extracted on the executors. It has a fixed size, is
broadcast, and scores each full text in a single pass without a shuffle. Predictions depend only on the text.

A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Rows with a null label or no
letters are excluded from training. If no training rows remain, every text is ``und`` and only those without letters are
rejected. Ties go to the language that sorts first, duplicate rows get the same prediction, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketloom.functions.expressions import literal, map_values, quoted
from marketloom.llm import subwords
from marketloom.llm.batches import WorkerSingleton, from_bytes, segmented_sum
from marketloom.llm.frames import unwrap_row, wrap_row
from marketloom.llm.words import WordCache
from marketloom.runtime import collect_at_most

UNDETERMINED = "und"

_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
_EXAMPLE_SCHEMA = (
    "lang string, draw bigint, part int, buckets array<int>, shares array<float>"
)
# Each document also yields excerpts of these lengths, so training and calibration cover short texts, which are harder.
_EXCERPT_WORD_COUNTS = (1, 3, 9)
_CALIBRATION_FOLDS = 5
_SAMPLE_HASH_RANGE = 1 << 62


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings and a softmax layer. A text is rejected if its top probability is below ``threshold``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float

    def identify(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability as ``score``, and ``rejected``, replacing columns of the same names."""
        return unwrap_row(self._answered(docs_df, text_col), *_PREDICTION_FIELDS)

    def keep(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out rejected documents, preserving the input schema."""
        return unwrap_row(self._answered(docs_df, text_col).filter("NOT rejected"))

    def _answered(self, docs_df: DataFrame, text_col: str) -> DataFrame:
        scorer = WorkerSingleton(
            docs_df.sparkSession,
            _LanguageScorer,
            self.languages,
            self.embeddings,
            self.output,
            self.threshold,
        )
        prediction = scorer.column(
            _LanguageScorer.identify,
            "text",
            ", ".join(map(" ".join, _PREDICTION_FIELDS.items())),
        )
        return (
            wrap_row(docs_df, text=quoted(text_col))
            .withColumn("answer", prediction)
            .select("_row", "answer.*")
        )


@dataclass(frozen=True)
class LanguageTrainer:
    """Trains on a language-balanced sample of about ``sample_rows`` labelled documents, capped at twice that number.

    A fifth of the sample is held out to calibrate the probabilities and choose a threshold that rejects at most a
    ``false_rejections`` fraction of correct predictions, short excerpts included. The threshold is capped at
    ``max_threshold``.
    """

    sample_rows: int = 2_000
    buckets: int = 1 << 18
    dimensions: int = 16
    epochs: int = 2
    false_rejections: float = 0.01
    max_threshold: float = 0.65
    seed: int = 42

    def fit(
        self,
        docs_df: DataFrame,
        label_col: str = "lang",
        text_col: str = "text",
        id_col: str = "doc_id",
    ) -> LanguageModel:
        """Train a model. Rows are sampled by a hash of id and text, so the result is independent of partitioning."""
        sample_hash_sql = f"pmod(xxhash64({quoted(id_col)}, {quoted(text_col)}, {self.seed}), {_SAMPLE_HASH_RANGE}) AS draw"
        labelled_df = docs_df.selectExpr(
            f"{quoted(label_col)} AS lang",
            f"{quoted(text_col)} AS text",
            sample_hash_sql,
        )
        labelled_df = labelled_df.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
        counts = dict(
            collect_at_most(
                labelled_df.groupBy("lang").count(), self.sample_rows, "languages"
            )
        )
        if not counts:
            return LanguageModel(
                (), np.zeros((2, 1), np.float32), np.zeros((1, 1)), 0.0
            )

        fractions = {
            lang: self.sample_rows / len(counts) / count
            for lang, count in counts.items()
        }
        sample_df = labelled_df.filter(
            f"draw <= {literal(float(_SAMPLE_HASH_RANGE))} * {map_values('lang', fractions)}"
        ).distinct()
        model = self._fitted(
            tuple(sorted(counts)),
            sample_df.mapInArrow(self._examples, _EXAMPLE_SCHEMA).toArrow(),
        )
        pa.default_memory_pool().release_unused()
        return model

    def _examples(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                doc | example
                for doc in batch.to_pylist()
                for example in self._parts(doc.pop("text"), doc["draw"])
            ]
            list_fields = {
                "buckets": pa.list_(pa.int32()),
                "shares": pa.list_(pa.float32()),
            }
            schema = pa.schema(
                {"lang": pa.string(), "draw": pa.int64(), "part": pa.int32()}
                | list_fields
            )
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _parts(self, text: str, sample_hash: int) -> Iterator[dict]:
        words = text.split()
        starts = np.random.default_rng(sample_hash).integers(
            len(words), size=len(_EXCERPT_WORD_COUNTS)
        )
        excerpts = (
            " ".join(words[start : start + size])
            for start, size in zip(starts, _EXCERPT_WORD_COUNTS)
        )
        for part, passage in enumerate([text, *excerpts]):
            bucket_ids = subwords.hash_subwords([passage], self.buckets)[0]
            buckets, counts = np.unique(bucket_ids[bucket_ids > 0], return_counts=True)
            if len(buckets):
                yield {
                    "part": part,
                    "buckets": buckets,
                    "shares": (counts / counts.sum()).astype(np.float32),
                }

    def _fitted(self, languages: tuple[str, ...], examples: pa.Table) -> LanguageModel:
        sorted_indices = pc.sort_indices(
            examples, [(name, "ascending") for name in ("draw", "lang", "part")]
        )
        # Hold out every fifth document per language, with its excerpts, so even the rarest language has training data.
        train_set = []
        holdout_set = []
        doc_counts = [0] * len(languages)
        for row_idx in sorted_indices.to_pylist()[
            : 2 * self.sample_rows * (1 + len(_EXCERPT_WORD_COUNTS))
        ]:
            label = languages.index(examples["lang"][row_idx].as_py())
            example = subwords.TrainingExample(
                *(
                    examples[name][row_idx].values.to_numpy()
                    for name in ("buckets", "shares")
                ),
                label,
            )
            doc_counts[label] += examples["part"][row_idx].as_py() == 0
            (
                train_set if doc_counts[label] % _CALIBRATION_FOLDS else holdout_set
            ).append(example)

        shape = len(languages), self.buckets, self.dimensions
        embeddings, output = subwords.train(train_set, *shape, self.epochs, self.seed)
        logits = np.array(
            [ex.shares @ embeddings[ex.buckets] @ output for ex in holdout_set],
            np.float64,
        )
        true_labels = np.array([ex.label for ex in holdout_set], np.int64)
        logit_scale, threshold = subwords.calibrate(
            logits.reshape(-1, len(languages)), true_labels, self.false_rejections
        )
        return LanguageModel(
            languages,
            embeddings,
            logit_scale * output.astype(float),
            min(threshold, self.max_threshold),
        )


class _LanguageScorer:
    """Scores batches of texts. Embedding sums are additive over words, so they are cached per distinct word."""

    def __init__(
        self,
        languages: tuple[str, ...],
        embeddings: np.ndarray,
        output: np.ndarray,
        threshold: float,
    ):
        self._names = pa.array([*languages, UNDETERMINED], pa.string())
        # Append an indicator column whose sum is the subword count.
        self._table = np.column_stack(
            [embeddings, np.arange(len(embeddings)) > 0]
        ).astype(np.float32)
        self._output, self._threshold = output, threshold
        self._cache = WordCache(self._sum_each)

    def _sum_each(self, words: pa.BinaryArray) -> pa.BinaryArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        bucket_ids, offsets = subwords.hash_subwords(texts, len(self._table))
        sums = segmented_sum(
            sum(self._table.take(row, axis=0) for row in bucket_ids), offsets
        )
        return from_bytes(sums, np.arange(len(sums) + 1) * self._table[0].nbytes)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = self._cache.apply(texts)
        word_sums = data.view(np.float32).reshape(-1, self._table.shape[1])
        sums = segmented_sum(word_sums, offsets // self._table[0].nbytes).astype(
            np.float64
        )
        means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        has_letter = sums[:, -1] > 0
        probabilities = subwords.softmax(np.einsum("ij,jk->ik", means, self._output))
        is_known = has_letter & (len(self._names) > 1)
        scores = probabilities.max(axis=1) * is_known
        predicted_langs = self._names.take(
            np.where(is_known, probabilities.argmax(axis=1), len(self._names) - 1)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, scores, ~has_letter | (scores < self._threshold)],
            list(_PREDICTION_FIELDS),
        )
