"""Linear-chain conditional random field (CRF) for word-level language identification.

A word's score for a language is the sum of the weights of its hashed features: prefixes, suffixes,
byte n-grams, and its language in the lexicon. Learned transition weights model how likely a text
is to switch from one language to another.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_strings,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
    build_string_array,
)
from ordertide.llm.chain import ChainPosterior
from ordertide.llm.words import Words, is_word_byte

AFFIX_BYTES = (2, 3, 4, 6)
GRAM_BYTES = (2, 4)
MAX_LEXICON_WORDS = 20_000

_SLOT_BITS = 17
_TRAINING_STEPS = 48
_SPANS_PER_STEP = 256
_SPANS_PER_SEQUENCE = 4
_FEATURE_RATE, _TRANSITION_RATE = 0.1, 0.6


class LetterWords:
    """Words that contain at least one letter, dictionary-encoded as indices into ``spellings``."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        word_bytes = words.data[is_word_byte(words.data)]
        encoded = build_string_array(
            word_bytes, lengths_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
            False
        )
        word_indices = np.flatnonzero(has_letter[encoded.indices.to_numpy()])
        self.spellings = pc.utf8_lower(encoded.dictionary)
        self.spelling_of = encoded.indices.to_numpy()[word_indices]
        self.offsets = np.searchsorted(word_indices, words.offsets)
        self.text_of = segment_ids(self.offsets)
        # Byte offsets relative to the start of the text containing the word.
        self.starts = words.starts[word_indices] - words.byte_offsets[self.text_of]
        self.ends = words.ends[word_indices] - words.byte_offsets[self.text_of]


class LanguageCrf:
    """CRF model with a fixed lexicon. Feature and transition weights are initialised to zero."""

    def __init__(self, languages: Sequence[str], lexicon: dict[str, int]):
        self.languages = list(languages)
        self.weights = np.zeros((len(languages), 1 << _SLOT_BITS), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)
        self._listed_words = pa.array(list(lexicon), pa.large_string())
        self._listed_labels = pa.array(list(lexicon.values()), pa.uint64())

    def marginals(self, words: LetterWords) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its full text."""
        return self.posterior(
            words, self.features(words.spellings), words.text_of
        ).marginals()

    def posterior(
        self, words: LetterWords, features: list[tuple], sequence_ids: np.ndarray
    ) -> ChainPosterior:
        """Return the posterior over label sequences, grouping words by ``sequence_ids``."""
        scores = np.zeros((len(self.languages), len(words.spellings)), np.float32)
        for slots, offsets in features:
            scores += [
                reduce_segments(weights.take(slots), offsets)
                for weights in self.weights
            ]
        is_first = np.diff(sequence_ids, prepend=-1) != 0
        return ChainPosterior(
            scores.take(words.spelling_of, axis=1), self.transitions, is_first
        )

    def features(self, vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the hashed weight indices and per-word offsets for each feature group."""
        data, offsets = flatten_strings(vocabulary)
        windows = sliding_uint64(data)
        lengths = np.diff(offsets)
        lexicon_labels = self._listed_labels.take(
            pc.index_in(vocabulary, self._listed_words)
        )
        word_features = [lexicon_labels.fill_null(len(self.languages)).to_numpy()]
        for width in AFFIX_BYTES:
            size = np.minimum(lengths, width)
            word_features += [
                _prefix_bytes(windows[offsets[:-1]], size),
                _prefix_bytes(windows[offsets[1:] - size], size),
            ]
        remaining = np.repeat(offsets[1:], lengths) - np.arange(len(data))
        ngrams = [
            _prefix_bytes(windows[:-1], np.minimum(remaining, width))
            for width in GRAM_BYTES
        ]
        slots = [
            _feature_slots(values, kind)
            for kind, values in enumerate(ngrams + word_features)
        ]
        per_word = np.column_stack(slots[len(ngrams) :]).ravel()
        per_byte = [(ngram_slots, offsets) for ngram_slots in slots[: len(ngrams)]]
        return [*per_byte, (per_word, np.arange(len(offsets)) * len(word_features))]


def fit_crf(spans: Sequence[str], span_languages: Sequence[str]) -> LanguageCrf:
    """Fit a CRF on code-switched sequences, maximising conditional likelihood with AdaGrad.

    Sequences are built by concatenating the monolingual ``spans``, which must already be shuffled.
    The lexicon uses only every other span so that training also sees out-of-vocabulary words.
    """
    languages, labels = np.unique(np.array(span_languages, object), return_inverse=True)
    model = LanguageCrf(languages, _build_lexicon(spans[::2], labels[::2]))
    batches = [
        _TrainingBatch(
            model, spans[i : i + _SPANS_PER_STEP], labels[i : i + _SPANS_PER_STEP]
        )
        for i in range(0, len(spans), _SPANS_PER_STEP)
    ]
    parameters = [(model.weights, _FEATURE_RATE), (model.transitions, _TRANSITION_RATE)]
    accumulators = [np.ones_like(values) for values, _ in parameters]
    for batch in islice(cycle(batches), max(_TRAINING_STEPS, len(batches))):
        for (values, rate), acc, gradient in zip(
            parameters, accumulators, batch.gradients()
        ):
            acc += gradient**2
            values += rate * gradient / np.sqrt(acc)
    return model


class _TrainingBatch:
    """Mini-batch of labelled sequences for one training step."""

    def __init__(self, model: LanguageCrf, spans: Sequence[str], labels: np.ndarray):
        self._model = model
        self._words = words = LetterWords(pa.array(spans, pa.string()))
        self._features = model.features(words.spellings)
        self._sequence_of = words.text_of // _SPANS_PER_SEQUENCE
        word_labels = labels[words.text_of]
        self._is_true = word_labels == np.arange(len(model.languages))[:, None]
        pair_starts = np.flatnonzero(np.diff(self._sequence_of) == 0)
        self._transitions = np.zeros_like(model.transitions)
        np.add.at(
            self._transitions,
            (word_labels[pair_starts], word_labels[pair_starts + 1]),
            1,
        )

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients (observed minus expected counts)."""
        words = self._words
        posterior = self._model.posterior(words, self._features, self._sequence_of)
        weight_grads = np.zeros_like(self._model.weights)
        for label, residuals in enumerate(self._is_true - posterior.marginals()):
            vocab_residuals = np.bincount(
                words.spelling_of, residuals, len(words.spellings)
            )
            for slots, offsets in self._features:
                increments = np.repeat(
                    vocab_residuals.astype(np.float32), np.diff(offsets)
                )
                np.add.at(weight_grads[label], slots, increments)
        return weight_grads, self._transitions - posterior.expected_transitions()


def _build_lexicon(spans: Sequence[str], labels: np.ndarray) -> dict[str, int]:
    """Map the most frequent repeated words to the language with at least 90% of their uses."""
    words = LetterWords(pa.array(spans, pa.string()))
    tokens = words.spellings.to_numpy(False)[words.spelling_of].tolist()
    label_counts = defaultdict(Counter)
    for (word, label), count in Counter(
        zip(tokens, labels[words.text_of].tolist())
    ).items():
        if count > 1:
            label_counts[word][label] = count
    return {
        word: label
        for word, total in Counter(tokens).most_common(MAX_LEXICON_WORDS)
        for label, count in label_counts[word].items()
        if count >= 0.9 * total
    }


def _prefix_bytes(windows: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Mask each little-endian uint64 to its first ``byte_counts`` bytes (at most seven)."""
    return windows & ((1 << 8 * byte_counts) - 1).view(np.uint64)


def _feature_slots(values: np.ndarray, kind: int) -> np.ndarray:
    return ((values << 8 | kind) * GOLDEN_RATIO_64 >> 64 - _SLOT_BITS).view(np.int64)
