"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored on its affixes, character n-grams and lexicon entry. Learned transition weights
favour the same label for adjacent words, so context resolves ambiguous words while real code
switches are still detected. A text's language is the one with the highest expected letter count.

The model is trained on a bounded sample of passages from labelled documents, spliced into
synthetic code-switched sequences. Model size is bounded by the number of hashed features and the
sample size. Inference is a projection and needs no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from dishlake.llm.arrays import concat_ranges, rolling_hashes, scramble
from dishlake.llm.chain_crf import forward_backward
from dishlake.llm.text import byte_slices, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_PASSAGE_PATTERN = r"(?s).{1,100}\S{0,40}"
_SLICE_BYTES = 4 << 20
_WORD_BATCH_SIZE = 8192
_REGULARIZATION_STRENGTH = 1.0


@dataclass(frozen=True)
class LabelledWords:
    """Word-level predictions for a batch of texts.

    ``words`` is flattened across texts and ``counts`` holds the number of words per text. Each word
    has per-language ``probabilities``, a letter count (``letters``) and a count of the letters not
    seen in training (``unseen``).
    """

    words: pa.Array
    counts: np.ndarray
    probabilities: np.ndarray
    letters: np.ndarray
    unseen: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum word-level values for each text."""
        num_texts = len(self.counts)
        return np.bincount(
            np.repeat(np.arange(num_texts), self.counts), values, num_texts
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF for language identification.

    ``entries`` encodes each ``lexicon`` word's most frequent language and that language's share of
    its occurrences. ``alphabet`` contains every letter seen in training, lowercased.
    """

    languages: tuple[str, ...]
    alphabet: str
    lexicon: pa.Array
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> LabelledWords:
        words, counts = split_words(texts)
        forms, form_ids = _distinct_word_forms(words)
        scores = np.empty((len(forms), len(self.weights)), np.float32)
        for start in range(0, len(forms), _WORD_BATCH_SIZE):
            batch = forms[start : start + _WORD_BATCH_SIZE]
            scores[start : start + len(batch)] = self.scores(
                *self.features(batch), len(batch)
            )
        probabilities, _ = forward_backward(scores[form_ids], counts, self.transitions)
        letter_counts = pc.utf8_length(forms).to_numpy()
        unseen_counts = pc.count_substring_regex(
            forms, f"[^ {self.alphabet}]"
        ).to_numpy()
        return LabelledWords(
            words,
            counts,
            probabilities,
            letter_counts[form_ids],
            unseen_counts[form_ids],
        )

    def features(self, forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed features and the index of the word form each one belongs to."""
        lengths = pc.utf8_length(forms).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        all_ids = np.arange(len(forms))
        code_points = np.frombuffer(
            "".join(forms.to_numpy(False)).encode("utf-32-le"), "<u4"
        )
        ngrams = {
            n: rolling_hashes(code_points, n)
            for n in {*_NGRAM_LENGTHS, *_AFFIX_LENGTHS}
        }
        feature_groups = []
        for n in _NGRAM_LENGTHS:
            counts = np.maximum(lengths - n + 1, 0)
            feature_groups.append(
                (
                    ngrams[n][concat_ranges(ends - lengths, counts)],
                    np.repeat(all_ids, counts),
                )
            )
        for n in _AFFIX_LENGTHS:
            eligible_ids = all_ids[lengths >= n]
            feature_groups += [
                (ngrams[n][(ends - lengths)[eligible_ids]], eligible_ids),
                (ngrams[n][ends[eligible_ids] - n], eligible_ids),
            ]
        lexicon_indices = pc.index_in(forms, self.lexicon).fill_null(-1).to_numpy()
        known_ids = all_ids[lexicon_indices >= 0]
        feature_groups.append((scramble(lexicon_indices[known_ids]), known_ids))
        feature_groups.append(
            (scramble(self.entries[lexicon_indices[known_ids]]), known_ids)
        )
        salts = scramble(np.arange(1, len(feature_groups) + 1))
        hashes = np.concatenate(
            [values ^ salt for (values, _), salt in zip(feature_groups, salts)]
        )
        feature_form_ids = np.concatenate([ids for _, ids in feature_groups])
        return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(
            np.int64
        ), feature_form_ids

    def scores(
        self, features: np.ndarray, feature_form_ids: np.ndarray, num_forms: int
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(feature_form_ids, lang_weights[features], num_forms)
                for lang_weights in self.weights
            ],
            axis=1,
        )


def fit_language_model(
    docs: DataFrame, passages_per_language: int = 1000, iterations: int = 40
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    Samples at most ``passages_per_language`` distinct passages of up to 140 characters, selected by
    content hash from anywhere in the texts. With no training data, the model has no languages and
    labels every text as undetermined.
    """
    labelled_df = docs.select("lang", "text").filter(col("lang").isNotNull())
    lang_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rate_entries = [
        lit(value)
        for lang, n in lang_counts
        for value in (lang, passages_per_language / n)
    ]
    hash_fraction = pmod(xxhash64("text"), lit(1 << 50)) / (1 << 50)
    rate = create_map(*rate_entries)[col("lang")] if lang_counts else lit(0)
    sample = _sample_passages(
        labelled_df.filter(hash_fraction < rate), passages_per_language
    )
    # Hash sampling can miss a language entirely if its rows are duplicates of a few texts.
    if missing_langs := {lang for lang, _ in lang_counts} - {
        lang for lang, _ in sample
    }:
        sample += _sample_passages(
            labelled_df.filter(col("lang").isin(*missing_langs)), passages_per_language
        )
    return _fit(sorted(sample), iterations)


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """Return each text's ``lang`` and ``score``, the expected fraction of letters in that language.

    Text that is null, empty or has no letters gets ``und`` with score 0. Ties go to the language
    that sorts first. Each row is scored independently on its full text, so extra columns, null IDs,
    duplicate rows and empty DataFrames need no special handling.
    """
    lang_codes = np.array([*model.languages, UNDETERMINED], object)

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        votes = np.zeros((len(texts), len(model.weights)))
        for row_slice, predictions in _label_in_slices(texts, model):
            for lang_index, lang_probs in enumerate(predictions.probabilities.T):
                votes[row_slice, lang_index] = predictions.per_text(
                    lang_probs * predictions.letters
                )
        totals = votes.sum(axis=1) * bool(model.languages)
        scores = np.divide(
            votes.max(axis=1), totals, out=np.zeros(len(texts)), where=totals > 0
        )
        languages = pa.array(
            lang_codes[np.where(totals > 0, votes.argmax(axis=1), -1)], pa.string()
        )
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])

    return predict_language(text)


def detect_word_languages(text: Column | str, model: LanguageModel) -> Column:
    """Return each ``word`` in the text with its most likely ``lang`` and its ``probability``."""
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf("array<struct<word string, lang string, probability float>>")
    def label_words(texts: pa.Array) -> pa.Array:
        chunks = []
        for _, predictions in _label_in_slices(texts, model):
            top_langs = lang_codes.take(predictions.probabilities.argmax(axis=1))
            fields = [
                predictions.words,
                top_langs,
                predictions.probabilities.max(axis=1).clip(0, 1),
            ]
            word_structs = pa.StructArray.from_arrays(
                fields, ["word", "lang", "probability"]
            )
            chunks.append(
                pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(predictions.counts)), word_structs
                )
            )
        return pa.concat_arrays(chunks)

    return label_words(text)


def language_score(
    text: Column | str, model: LanguageModel, languages: Sequence[str] | None = None
) -> Column:
    """Return the fraction of each text's letters identified as one of ``languages``.

    Each word is weighted by its highest probability among those languages, so code-switching
    between them is not penalised. Letters not seen in training contribute zero, regardless of the
    predicted label. Text that is null or has no letters scores 0. ``languages`` defaults to all of
    the model's languages.
    """
    lang_indices = [
        i
        for i, lang in enumerate(model.languages)
        if languages is None or lang in languages
    ]

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice, predictions in _label_in_slices(texts, model):
            confidence = (
                predictions.probabilities[:, lang_indices]
                .max(axis=1, initial=0)
                .clip(0, 1)
            )
            identified_letters = predictions.per_text(
                confidence * (predictions.letters - predictions.unseen)
            )
            scores[row_slice] = identified_letters / np.maximum(
                predictions.per_text(predictions.letters), 1
            )
        return pa.array(scores)

    return score_texts(text)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows whose text has a ``language_score`` of at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(language_score("text", model, languages) >= min_score)


def _label_in_slices(texts: pa.Array, model: LanguageModel) -> Iterator[tuple]:
    """Label texts in slices sized to bound memory use, which scales with words times languages."""
    for row_slice in byte_slices(
        texts, _SLICE_BYTES // max(len(model.weights) // 4, 1)
    ):
        yield row_slice, model.label(texts[row_slice])


def _distinct_word_forms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words, normalised to lowercase letters and marks, and each word's index."""
    encoded = words.cast(pa.string()).dictionary_encode()
    forms = pc.utf8_lower(encoded.dictionary)
    needs_cleaning = pc.invert(pc.utf8_is_alpha(forms))
    cleaned = pc.replace_substring_regex(
        forms.filter(needs_cleaning), r"^\PL+|[^\pL\pM]+", ""
    )
    return (
        pc.replace_with_mask(forms, needs_cleaning, cleaned),
        encoded.indices.to_numpy(),
    )


def _sample_passages(
    labelled_df: DataFrame, passages_per_language: int
) -> list[tuple[str, str]]:
    passage = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("passage"))
    )
    passages_df = (
        labelled_df.select("lang", passage)
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    sampled_df = passages_df.withColumn("place", row_number).filter(
        col("place") <= passages_per_language
    )
    return [(row.lang, row.passage) for row in sampled_df.collect()]


def _fit(sample: Sequence[tuple[str, str]], iterations: int) -> LanguageModel:
    """Fit the CRF with Adam, maximising L2-regularised log-likelihood on code-switched sequences."""
    languages = tuple(sorted({lang for lang, _ in sample}))
    num_labels = max(len(languages), 1)
    words, labels, lengths = _make_code_switched_sequences(sample, languages)
    forms, form_ids = _distinct_word_forms(words)
    weights = np.zeros((num_labels, 1 << _FEATURE_BITS), np.float32)
    transitions = np.zeros((num_labels, num_labels))
    lexicon = _build_lexicon(forms.take(form_ids), labels, num_labels)
    alphabet = "".join(sorted(set("".join(forms.to_pylist()))))
    model = LanguageModel(languages, alphabet, *lexicon, weights, transitions)
    features, feature_form_ids = model.features(forms)
    non_start_indices = np.flatnonzero(concat_ranges(0, lengths))
    observed_transitions = np.zeros((num_labels, num_labels))
    np.add.at(
        observed_transitions,
        (labels[non_start_indices - 1], labels[non_start_indices]),
        1,
    )

    moments = [
        np.zeros((2, *params.shape), np.float32) for params in (weights, transitions)
    ]
    for step in range(1, iterations + 1 if num_labels > 1 else 0):
        scores = model.scores(features, feature_form_ids, len(forms))[form_ids]
        residuals, expected_transitions = forward_backward(scores, lengths, transitions)
        residuals[np.arange(len(labels)), labels] -= 1
        form_grads = [
            np.bincount(form_ids, lang_residuals, len(forms))
            for lang_residuals in residuals.T
        ]
        feature_grads = [
            np.bincount(features, grad[feature_form_ids], weights.shape[1])
            for grad in form_grads
        ]
        _adam_step(weights, np.stack(feature_grads), moments[0], step, rate=0.03)
        _adam_step(
            transitions,
            expected_transitions - observed_transitions,
            moments[1],
            step,
            rate=0.2,
        )
    return model


def _adam_step(
    params: np.ndarray, grad: np.ndarray, moments: np.ndarray, step: int, rate: float
):
    grad = grad + _REGULARIZATION_STRENGTH * params
    moments[0] += 0.2 * (grad - moments[0])
    moments[1] += 0.1 * (grad**2 - moments[1])
    params -= (
        rate
        * moments[0]
        / (1 - 0.8**step)
        / (np.sqrt(moments[1] / (1 - 0.9**step)) + 1e-6)
    )


def _make_code_switched_sequences(
    sample: Sequence[tuple[str, str]], languages: Sequence[str]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Randomly split and recombine passages, returning words, labels and sequence lengths."""
    rng, segments = random.Random(0), []
    for lang, passage in sample:
        words = [(word, languages.index(lang)) for word in passage.split()]
        split_index = rng.randrange(2 * len(words))
        segments += filter(None, (words[:split_index], words[split_index:]))
    rng.shuffle(segments)
    sequences = [
        sum(segments[start : start + 2], []) for start in range(0, len(segments), 2)
    ]
    words = pa.array(
        [word for sequence in sequences for word, _ in sequence], pa.string()
    )
    labels = np.array(
        [label for sequence in sequences for _, label in sequence], np.int64
    )
    return words, labels, np.array([len(sequence) for sequence in sequences], np.int64)


def _build_lexicon(
    forms: pa.Array, labels: np.ndarray, num_labels: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty forms seen more than once and their lexicon entries.

    An entry encodes the form's most frequent language and its share, rounded down to quarters.
    """
    encoded = forms.dictionary_encode()
    counts = np.zeros((len(encoded.dictionary), num_labels), np.int64)
    np.add.at(counts, (encoded.indices.to_numpy(), labels), 1)
    in_lexicon = (counts.sum(axis=1) > 1) & (
        pc.binary_length(encoded.dictionary).to_numpy() > 0
    )
    counts = counts[in_lexicon]
    entries = 5 * counts.argmax(axis=1) + 4 * counts.max(axis=1) // counts.sum(axis=1)
    return encoded.dictionary.filter(in_lexicon), entries
