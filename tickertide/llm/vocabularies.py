"""Load public tokenizer files as encoders that map text to token character spans."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# Maps text to each token's start (inclusive) and end (exclusive) character offsets.
Encoder = Callable[[str], tuple[np.ndarray, np.ndarray]]

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on runs of a million characters.
_SAFE_CHARS = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.tiktoken``, ``.json`` or ``.model`` tokenizer file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str = "") -> Vocabulary:
        """Read a local tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        if file.suffix not in _ENCODER_LOADERS:
            raise ValueError(f"{file} must end in one of {', '.join(_ENCODER_LOADERS)}")
        return cls(file.suffix, file.read_bytes())

    def encoder(self) -> Encoder:
        """Build an encoder that adds no special tokens and treats any in the input as plain text."""
        return _ENCODER_LOADERS[self.suffix](self.content)


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    import regex
    import tiktoken

    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    byte_lengths_by_rank = np.zeros(max(ranks.values()) + 1, np.int64)
    byte_lengths_by_rank[list(ranks.values())] = list(map(len, ranks))

    def build_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    encoding = build_encoding(SPLIT_PATTERN)

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        if len(text) <= _SAFE_CHARS:
            tokens = encoding.encode_to_numpy(text, disallowed_special=())
        else:
            encode_piece = build_encoding("(?s).+").encode_ordinary
            tokens = [
                token
                for match in regex.finditer(SPLIT_PATTERN, text)
                for token in encode_piece(match[0])
            ]
        byte_lengths = byte_lengths_by_rank[tokens]
        byte_ends = byte_lengths.cumsum()
        # A token containing part of a multi-byte character spans the whole character.
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    return encode


def _load_huggingface_encoder(content: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: _offsets_to_spans(
        tokenizer.encode(text, add_special_tokens=False).offsets, text
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: _offsets_to_spans(
        processor.encode_as_offset_mapping(text)["offsets"], text
    )


def _offsets_to_spans(
    offsets: list[tuple[int, int]], text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert offset pairs to start and end arrays.

    A zero-width token, such as a standalone word boundary marker, maps to the nearest character.
    """
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(starts, len(text) - 1)
    return starts, np.maximum(ends, starts + 1)


_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}
