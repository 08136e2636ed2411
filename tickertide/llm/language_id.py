"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored on its affixes, character n-grams and lexicon membership. Learned transitions
penalise language switches, and the forward-backward algorithm computes each word's posterior over
languages. A document's language is the one with the largest expected fraction of its words.

Labels are only available per document, so the CRF is trained on synthetic code-switched sequences
spliced from fragments of a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickertide.llm import crf
from tickertide.llm.batches import slice_by_size, find_run_starts, broadcast_model
from tickertide.llm.documents import text_or_empty
from tickertide.llm.sampling import sample_bottom_k
from tickertide.llm.word_features import FEATURE_BITS, Lexicon, Words
from tickertide.operators.distribution import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 250
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start long, end long>>"
# Split long texts into chunks at word boundaries to bound memory usage.
_CHUNK_PATTERN = re.compile(r".{1,16384}\w{0,256}", re.DOTALL)
_BYTES_AT_ONCE, _SCORES_AT_ONCE = 1 << 22, 1 << 20
_MEAN_FRAGMENT_WORDS = 16
_FRAGMENTS_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 64


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Sampling limits and training hyperparameters.

    Up to ``sample_rows`` documents per language each contribute an excerpt of ``excerpt_chars``.
    """

    sample_rows: int = 500
    excerpt_chars: int = 1000
    lexicon_words: int = 500
    steps: int = 150
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with one row of feature weights per language and a matrix of transition scores."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Sum each word's feature weights into emission scores, with one column per language."""
        letter_scores = sum(
            self.weights.take(ids, axis=1) for ids in words.letter_features()
        )
        word_scores = sum(
            self.weights.take(ids, axis=1) for ids in words.word_features(self.lexicon)
        )
        word_offsets = words.lengths.cumsum() - words.lengths
        return (word_scores + np.add.reduceat(letter_scores, word_offsets, axis=1)).T

    def judge(self, texts: Sequence[str]) -> list[tuple[str, float, list[tuple]]]:
        """Predict each text's language, its fraction of the words, and the monolingual spans."""
        chunks = [
            (match[0], text_idx, match.start())
            for text_idx, text in enumerate(texts if self.languages else ())
            for match in _CHUNK_PATTERN.finditer(text)
            if any(map(str.isalpha, match[0]))
        ]
        # Batch chunks of similar length, since a batch takes as many steps as its longest chunk.
        chunks.sort(key=lambda chunk: len(chunk[0]))
        sizes = np.array([len(chunk[0]) for chunk in chunks], int)
        expected_counts = np.zeros((len(texts), len(self.languages)))
        runs = [[] for _ in texts]
        for batch_slice in slice_by_size(
            sizes, _SCORES_AT_ONCE // max(len(self.languages), 4)
        ):
            chunk_texts, text_indices, offsets = zip(*chunks[batch_slice])
            chunk_counts, chunk_runs = self._label(chunk_texts)
            np.add.at(expected_counts, list(text_indices), chunk_counts)
            for chunk_idx, start, end, label in chunk_runs:
                runs[text_indices[chunk_idx]].append(
                    (offsets[chunk_idx] + start, offsets[chunk_idx] + end, label)
                )
        return list(map(self._verdict, expected_counts, runs))

    def _label(self, texts: Sequence[str]) -> tuple[np.ndarray, list[list[int]]]:
        """Return expected word counts by text and language, and (text index, start, end, label) runs."""
        words = Words(texts)
        posterior = crf.label_probabilities(
            self.scores(words), words.per_text, self.transitions
        )
        text_offsets = words.per_text.cumsum() - words.per_text
        labels = posterior.argmax(axis=1)
        run_starts = np.union1d(find_run_starts(labels), text_offsets)
        ends = words.ends[np.append(run_starts[1:], len(labels)) - 1]
        runs = (
            text_offsets.searchsorted(run_starts, "right") - 1,
            words.starts[run_starts],
            ends,
            labels[run_starts],
        )
        return (
            np.add.reduceat(posterior, text_offsets, dtype=float),
            np.transpose(runs).tolist(),
        )

    def _verdict(
        self, expected_counts: np.ndarray, runs: list[tuple]
    ) -> tuple[str, float, list[tuple]]:
        if not runs:
            return UNDETERMINED, 0.0, []
        grouped_runs = (
            (label, list(group))
            for label, group in groupby(sorted(runs), itemgetter(2))
        )
        spans = [
            (self.languages[label], group[0][0], group[-1][1])
            for label, group in grouped_runs
        ]
        score = round(float(expected_counts.max() / expected_counts.sum()), 5)
        return self.languages[expected_counts.argmax()], score, spans


def train_language_model(
    labelled: DataFrame, settings: LanguageTrainingSettings = LanguageTrainingSettings()
) -> LanguageModel:
    """Fit the CRF to a sample of ``text`` and ``lang`` that does not depend on partitioning.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no
    languages. Input with more than ``MAX_LANGUAGES`` languages is rejected.
    """
    sample = _sample_excerpts(labelled, settings)
    n_languages = len(sample)
    lexicon = Lexicon.of_frequent(
        [Words(texts).hashes() for texts in sample.values()], settings.lexicon_words
    )
    weights = np.zeros((n_languages, 1 << FEATURE_BITS), np.float32)
    transitions = np.zeros((n_languages, n_languages))
    model = LanguageModel(list(sample), lexicon, weights, transitions)
    if n_languages > 1:
        _fit(model, list(sample.values()), settings)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for each row, based only on its full text.

    ``score`` is the expected fraction of words in ``lang_pred``. ``spans`` lists the monolingual
    segments as ``lang, start, end`` with character offsets. Null text and text without letters get
    ``und`` with score 0, as does all text if the model has no languages. Ties are broken
    alphabetically. Null and duplicate ids pass through, other columns are ignored, and empty input
    produces an empty result.
    """
    predictions = repartition_if_small(docs).select(
        "doc_id", _predict_language(docs, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    languages = list(model.languages if languages is None else languages)
    prediction = _predict_language(docs, model)
    is_accepted = prediction["lang_pred"].isin(languages) & (
        prediction["score"] >= min_score
    )
    return repartition_if_small(docs).filter(is_accepted)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    fetch_model = broadcast_model(docs.sparkSession, model)
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)

    def predict_batch(texts: pa.Array) -> pa.Array:
        task_model, predictions = fetch_model(), []
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_AT_ONCE
        ):
            predictions += task_model.judge(texts[batch_slice].to_pylist())
        return pa.array(predictions, to_arrow_type(schema))

    return arrow_udf(predict_batch, schema)(text_or_empty())


def _sample_excerpts(
    labelled: DataFrame, settings: LanguageTrainingSettings
) -> dict[str, list[str]]:
    """Return excerpts by language, taken at random offsets in the documents with the lowest hashes."""
    text_hash = xxhash64("text", lit(settings.seed))
    n_offsets = greatest(F.length("text") - settings.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", (pmod(text_hash, n_offsets) + 1).cast("int"), settings.excerpt_chars
    )
    rows = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    rows = rows.select(
        col("lang").cast("string"), excerpt.alias("text"), text_hash.alias("draw")
    )
    sample: dict[str, list[str]] = {}
    for row in sample_bottom_k(rows, "lang", settings.sample_rows, MAX_LANGUAGES):
        sample.setdefault(row.lang, []).append(row.text)
    return sample


def _fit(
    model: LanguageModel, sample: list[list[str]], settings: LanguageTrainingSettings
) -> None:
    """Maximise the likelihood of spliced sequences with Adagrad, updating the model in place."""
    parameters = model.weights, model.transitions
    # The few transition weights are shared by all words, so they need larger updates than features.
    learning_rates = settings.learning_rate, 5 * settings.learning_rate
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for fragments, languages in _generate_spliced_sequences(sample, settings):
        words = Words(fragments)
        lengths = words.per_text.reshape(-1, _FRAGMENTS_PER_SEQUENCE).sum(axis=1)
        labels = np.repeat(languages, words.per_text)
        score_grad, transition_grad = crf.compute_loss_gradients(
            model.scores(words), lengths, model.transitions, labels
        )
        letter_features = [*words.letter_features()]
        word_features = [*words.word_features(model.lexicon)]
        word_idx, feature_ids = np.arange(len(labels)), np.concatenate(
            letter_features + word_features
        )
        feature_to_word = [np.repeat(word_idx, words.lengths)] * len(
            letter_features
        ) + [word_idx] * len(word_features)
        feature_grads = score_grad[np.concatenate(feature_to_word)].T
        weight_grad = np.array(
            [np.bincount(feature_ids, row, 1 << FEATURE_BITS) for row in feature_grads],
            "f4",
        )
        grads = weight_grad, transition_grad
        for param, learning_rate, squared_grad_sum, grad in zip(
            parameters, learning_rates, squared_grad_sums, grads
        ):
            squared_grad_sum += grad * grad
            param -= learning_rate * grad / np.sqrt(squared_grad_sum)


def _generate_spliced_sequences(
    sample: list[list[str]], settings: LanguageTrainingSettings
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield fragments of random length and language, with their labels, for each training step."""
    rng = np.random.default_rng(settings.seed)
    n_fragments = _FRAGMENTS_PER_SEQUENCE * _SEQUENCES_PER_STEP

    def sample_fragment(
        language: int, length: int, excerpt_draw: float, offset_draw: float
    ) -> str:
        words = sample[language][int(excerpt_draw * len(sample[language]))].split()
        start = int(offset_draw * max(len(words) - length + 1, 1))
        return " ".join(words[start : start + length])

    for _ in range(settings.steps):
        languages = rng.integers(len(sample), size=n_fragments)
        lengths = rng.geometric(1 / _MEAN_FRAGMENT_WORDS, n_fragments)
        yield list(
            map(sample_fragment, languages, lengths, *rng.random((2, n_fragments)))
        ), languages
