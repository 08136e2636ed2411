"""Training and sliding-window inference for the character-level BiLSTM-CRF span tagger."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickertide.llm import crf
from tickertide.llm.batches import to_code_points, concat_ranges
from tickertide.llm.bilstm import Network
from tickertide.llm.pii_patterns import PII_KINDS, Span

# A text and its labelled spans.
Example = tuple[str, Sequence[Span]]

CORE_CHARS, MARGIN_CHARS = 448, 32
_WINDOWS_PER_BATCH = 512
_WINDOWS_PER_DECODING = 2560
_TRAINING_CHARS, _TRAINING_WINDOWS = 64, 48
_OTHER_SCRIPT = 128
_ADAM_DECAYS = 0.9, 0.99

# Augmentation templates for alternative PII formats and non-PII numbers; # is any digit.
_PII_FORMATS = {
    "card": ("#### #### #### ####", "####-####-####-####", "#### ###### #####"),
    "phone": ("(###) ###-####", "###-###-####", "+## ### #######", "+# ### ### ####"),
}
_NON_PII_NUMBER_FORMATS = (
    "# ## ### #### ##### ###### #.# ##.## #.##.# ##% $#,###.## #,###,### (####) ##:## ##:##:## "
    "####-##-## ##/##/#### ##.##.#### ####-#### ###-###"
).split()


@dataclass(frozen=True)
class TaggerTrainingSettings:
    """Training sample limits, network dimensions and optimizer hyperparameters.

    The sample holds up to ``sample_rows`` texts with spans and as many without, each limited to
    ``excerpt_chars`` characters.
    """

    sample_rows: int = 1000
    excerpt_chars: int = 2000
    embedding_width: int = 8
    units: int = 12
    steps: int = 700
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class SpanTagger:
    """A sequence tagger where label 0 is untagged text and the other labels map to ``kinds``."""

    kinds: list[str]
    network: Network

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch.

        Windows overlap by two margins and are decoded separately. Each character takes its label
        from the window whose core contains it. Adjacent labelled characters are merged across
        windows into one span, which gets the majority kind and is expanded to word boundaries.
        A span may have any length, but must cover at least two thirds of its expanded range.
        """
        spans: list[list[Span]] = [[] for _ in texts]
        if not self.kinds:
            return spans
        text_lengths = np.array([len(text) for text in texts])
        # Pad each text with at least one space so that spans cannot merge across texts.
        n_windows = text_lengths // CORE_CHARS + 1
        margin = " " * MARGIN_CHARS
        padded = (
            text.ljust(count * CORE_CHARS) for text, count in zip(texts, n_windows)
        )
        char_ids = _encode_characters(margin.join(["", *padded, ""]))
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        window_starts = np.arange(len(text_ids)) * CORE_CHARS + text_ids * MARGIN_CHARS
        labels = self._core_labels(char_ids, window_starts)
        remaining_chars = text_lengths[text_ids] - concat_ranges(n_windows) * CORE_CHARS
        labels = (labels * (np.arange(CORE_CHARS) < remaining_chars[:, None])).ravel()

        text_offsets = (n_windows.cumsum() - n_windows) * CORE_CHARS
        for start, end in np.flatnonzero(np.diff(labels != 0, prepend=False)).reshape(
            -1, 2
        ):
            text_id = text_ids[start // CORE_CHARS]
            kind = self.kinds[np.bincount(labels[start:end]).argmax() - 1]
            spans[text_id].append(
                (
                    kind,
                    int(start - text_offsets[text_id]),
                    int(end - text_offsets[text_id]),
                )
            )
        return [
            list(_align_to_word_boundaries(text, text_spans))
            for text, text_spans in zip(texts, spans)
        ]

    def _core_labels(
        self, char_ids: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Label each window's core, skipping Viterbi when the scores prove that all labels are 0."""
        windows = np.lib.stride_tricks.sliding_window_view(
            char_ids, CORE_CHARS + 2 * MARGIN_CHARS
        )
        labels = np.zeros((len(window_starts), CORE_CHARS), np.int8)
        transitions = self.network.transitions
        for decode_group in _split_evenly(
            np.arange(len(window_starts)), _WINDOWS_PER_DECODING
        ):
            candidate_indices, candidate_scores = [], []
            for batch in _split_evenly(decode_group, _WINDOWS_PER_BATCH):
                scores = self.network.scores(windows[window_starts[batch]].T)
                needs_decoding = crf.may_have_nonzero_labels(scores, transitions)
                candidate_indices.append(batch[needs_decoding])
                candidate_scores.append(scores[:, :, needs_decoding])
            paths = crf.viterbi(np.concatenate(candidate_scores, axis=2), transitions)
            labels[np.concatenate(candidate_indices)] = paths[
                MARGIN_CHARS:-MARGIN_CHARS
            ].T
        return labels


def fit_tagger(
    examples: Sequence[Example], settings: TaggerTrainingSettings
) -> SpanTagger:
    """Fit a tagger on sampled windows by maximum likelihood, using Adam with learning rate decay."""
    kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
    shape = _OTHER_SCRIPT + 1, settings.embedding_width, settings.units, len(kinds) + 1
    network = Network.untrained(*shape, np.random.default_rng(settings.seed))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in _ADAM_DECAYS
    )
    beta1, beta2 = _ADAM_DECAYS

    batches = (
        _generate_training_batches(examples, kinds, random.Random(settings.seed))
        if kinds
        else ()
    )
    for step, batch in zip(range(1, settings.steps + 1), batches):
        grads = network.gradients(*batch)
        grad_scale = max(
            np.sqrt(sum(np.square(grad).sum() for grad in grads)), _TRAINING_WINDOWS
        )
        step_size = settings.learning_rate * min(1, 2 - 2 * (step - 1) / settings.steps)
        step_size *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        for param, first_moment, second_moment, grad in zip(
            network, first_moments, second_moments, grads
        ):
            first_moment += (1 - beta1) * (grad / grad_scale - first_moment)
            second_moment += (1 - beta2) * (
                np.square(grad / grad_scale) - second_moment
            )
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return SpanTagger(kinds, network)


def _align_to_word_boundaries(text: str, spans: list[Span]) -> Iterator[Span]:
    """Expand spans to word boundaries so that no number is left partially exposed.

    Spans that cover less than two thirds of their expanded range are dropped.
    """
    prev_end = 0
    for kind, start, end in spans:
        word_start, word_end = start, end
        while word_start > prev_end and text[word_start - 1 : word_start + 1].isalnum():
            word_start -= 1
        while (
            prev_end < word_end < len(text)
            and text[word_end - 1 : word_end + 1].isalnum()
        ):
            word_end += 1
        if word_start >= prev_end and 3 * (end - start) >= 2 * (word_end - word_start):
            yield kind, word_start, word_end
        prev_end = max(prev_end, word_end)


def _generate_training_batches(
    examples: Sequence[Example], kinds: list[str], rng: random.Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of windows around labelled spans, some reformatted, and hard negatives.

    About half of the pattern-based PII spans are moved to a random context. With few examples, the
    network would otherwise overfit to the surrounding words.
    """
    labelled_texts = [
        (text, _label_characters(text, spans, kinds)) for text, spans in examples
    ]
    positives = [
        (*labelled_texts[i], *span)
        for i, (_, spans) in enumerate(examples)
        for span in spans
    ]
    positives_by_kind = [
        [positive for positive in positives if positive[2] == kind] for kind in kinds
    ]
    padding = " " * _TRAINING_CHARS

    def sample_word_start() -> tuple[str, bytes, int]:
        text, labels = rng.choice(labelled_texts)
        return text, labels, text.find(" ", rng.randrange(len(text) + 1)) + 1

    def sample_window() -> tuple[str, bytes]:
        if rng.random() < 0.55:
            text, labels, kind, start, end = rng.choice(rng.choice(positives_by_kind))
            snippet = _augment_format(text[start:end], kind, rng)
            snippet_labels = bytes([labels[start]]) * len(snippet)
            if kind in PII_KINDS and rng.random() < 0.5:
                context, context_labels, offset = sample_word_start()
                if not any(context_labels[offset : offset + 1]):
                    text = context
                    labels = context_labels
                    start = offset
                    end = offset
                    snippet = snippet + " "
                    snippet_labels = snippet_labels + bytes(1)
        else:
            text, labels, start = sample_word_start()
            end = start
            snippet = (
                "" if any(labels[start : start + 1]) else _generate_hard_negative(rng)
            )
            snippet_labels = bytes(len(snippet))
        text = padding + text[:start] + snippet + text[end:] + padding
        labels = (
            bytes(len(padding))
            + labels[:start]
            + snippet_labels
            + labels[end:]
            + bytes(len(padding))
        )
        window_start = (
            len(padding) + start - rng.randint(0, max(len(padding) - len(snippet), 0))
        )
        return (
            text[window_start : window_start + len(padding)],
            labels[window_start : window_start + len(padding)],
        )

    while True:
        texts, labels = zip(*(sample_window() for _ in range(_TRAINING_WINDOWS)))
        batch = _encode_characters("".join(texts)), np.frombuffer(
            b"".join(labels), np.uint8
        ).astype(int)
        yield tuple(array.reshape(_TRAINING_WINDOWS, -1).T for array in batch)


def _label_characters(text: str, spans: Sequence[Span], kinds: list[str]) -> bytes:
    """Return one label per character. Where spans overlap, the longest takes precedence."""
    labels = bytearray(len(text))
    for kind, start, end in sorted(spans, key=lambda span: span[2] - span[1]):
        labels[start:end] = bytes([kinds.index(kind) + 1]) * (end - start)
    return bytes(labels)


def _augment_format(value: str, kind: str, rng: random.Random) -> str:
    if rng.random() < 0.5:
        return value
    if kind in _PII_FORMATS:
        return rng.choice(_PII_FORMATS[kind]).replace("#", "0")
    if kind == "ip":
        return ".".join("0" * rng.choice((1, 2, 2, 3, 3)) for _ in range(4))
    if kind == "email":
        local_part = _generate_word(rng) + rng.choice(
            ("", "00", ".00", f".{_generate_word(rng)}")
        )
        return (
            local_part
            + rng.choice(("@", "@", "[at]", "(at)"))
            + _generate_hostname(rng)
        )
    return value


def _generate_hard_negative(rng: random.Random) -> str:
    """Generate non-PII symbols, hashes, hostnames or numbers, which a corpus may underrepresent."""
    draw = rng.random()
    if draw < 0.2:
        alphabet = (
            string.punctuation.replace("@", "") + string.ascii_lowercase + "é" * 8
        )
        return _generate_word(rng, alphabet) * rng.randint(1, 4) + " "
    if draw < 0.3:
        return "".join(rng.choices("00000abcdef", k=rng.randint(16, 40))) + " "
    if draw < 0.4:
        return (
            rng.choice(("", "www.", "https://"))
            + _generate_hostname(rng)
            + rng.choice(" /")
        )
    number_formats = rng.choices(_NON_PII_NUMBER_FORMATS, k=rng.choice((1, 1, 2, 3)))
    return ", ".join(number_formats).replace("#", "0") + rng.choice(
        (" ", " ", ". ", ", ")
    )


def _generate_word(rng: random.Random, alphabet: str = string.ascii_lowercase) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(2, 8)))


def _generate_hostname(rng: random.Random) -> str:
    return f"{_generate_word(rng)}.{rng.choice(('com', 'org', 'net'))}"


def _encode_characters(text: str) -> np.ndarray:
    """Encode text as character ids, normalizing case, digits and whitespace."""
    normalization = str.maketrans(string.digits + string.whitespace, "0" * 10 + " " * 6)
    table = "".join(map(chr, range(_OTHER_SCRIPT + 1))).lower().translate(normalization)
    return (
        to_code_points(table).astype(np.uint8).take(to_code_points(text), mode="clip")
    )


def _split_evenly(items: np.ndarray, max_size: int) -> list[np.ndarray]:
    return np.array_split(items, -(-len(items) // max_size))
