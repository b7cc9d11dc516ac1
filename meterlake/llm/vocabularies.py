"""Adapters for public tokenizer formats that count tokens and find safe split points.

A split between two characters is safe if no token can span it and neither side changes how the
other is tokenized. Each library is imported lazily, only when its file format is used.
"""

import base64
import itertools
import os
from collections.abc import Sequence
from pathlib import Path
from typing import Protocol

# Pre-tokenization pattern for byte-level BPE rank files: splits text into words before merging.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SENTENCEPIECE_SPACE = "▁"


class Vocabulary(Protocol):
    def __init__(self, content: bytes): ...

    def lengths(self, texts: Sequence[str]) -> list[int]:
        """Return each text's token count, without added special tokens, truncation or padding."""

    def can_cut(self, before: str, after: str) -> bool:
        """Return whether it is safe to split between these two characters."""


class SentencePieceModel:
    """Adapter for `.model` files. Splits between characters that are not adjacent in any token."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._joined: set[tuple[str, str]] | None = None

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(list(texts), num_threads=1)]

    def can_cut(self, before: str, after: str) -> bool:
        pair = (before + after).replace(" ", _SENTENCEPIECE_SPACE)
        return (
            tuple(pair) not in self._joined_characters()
            and not before.isspace()
            and self._model.normalize(f"{before}{after}.").endswith(f"{pair}.")
            and self._model.unk_id() not in self._model.encode(before + after)
        )

    def _joined_characters(self) -> set[tuple[str, str]]:
        if self._joined is None:
            pieces = self._model.id_to_piece(list(range(len(self._model))))
            self._joined = {
                pair for piece in pieces for pair in itertools.pairwise(piece)
            }
        return self._joined


class TokenizersJson:
    """Adapter for Hugging Face `.json` files.

    Splits before a space or newline that ends a word, provided the pre-tokenizer splits words.
    """

    def __init__(self, content: bytes):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        self._splits_words = (
            splitter is not None and len(splitter.pre_tokenize_str("a b")) > 1
        )

    def lengths(self, texts: Sequence[str]) -> list[int]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [len(encoding) for encoding in encodings]

    def can_cut(self, before: str, after: str) -> bool:
        return self._splits_words and before.isalnum() and after in " \n"


class TiktokenRanks:
    """Adapter for `.tiktoken` files of byte-level BPE ranks.

    Splits before a space or newline that ends a word.
    """

    def __init__(self, content: bytes):
        import tiktoken

        entries = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return [
            len(self._encoding.encode_to_numpy(text, disallowed_special=()))
            for text in texts
        ]

    def can_cut(self, before: str, after: str) -> bool:
        return before.isalnum() and after in " \n"


_VOCABULARY_TYPES_BY_SUFFIX = {
    ".model": SentencePieceModel,
    ".json": TokenizersJson,
    ".tiktoken": TiktokenRanks,
}


def read_vocabulary(path: str) -> tuple[type[Vocabulary], bytes]:
    """Return the adapter class and raw bytes of a tokenizer file.

    Relative paths are resolved against `$TOKENIZER_DIR`, if set.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.suffix not in _VOCABULARY_TYPES_BY_SUFFIX:
        raise ValueError(
            f"{path} is none of the known tokenizer files: {', '.join(_VOCABULARY_TYPES_BY_SUFFIX)}"
        )
    return _VOCABULARY_TYPES_BY_SUFFIX[file.suffix], file.read_bytes()
