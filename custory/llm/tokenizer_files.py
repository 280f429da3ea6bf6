"""Locate and load public tokenizer vocabularies."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenization pattern used by byte-level BPE tokenizers.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_CHARS}}}")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode text as token ids using a ``tokenizers`` JSON file, without adding special tokens.

    Plain byte-level BPE runs on tiktoken, which gives the same ids about five times faster. The instance stores the
    file's contents, so executors do not need a copy of the file.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, text: str) -> np.ndarray:
        if self._ranked is None or (
            len(text) >= _LONG_WHITESPACE_CHARS
            and _LONG_WHITESPACE_PATTERN.search(text)
        ):
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._ranked.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding | None:
        definition = json.loads(self._definition)
        if not _is_plain_byte_level(definition):
            return None
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        alphabet = _byte_level_alphabet()
        ranks = {
            token.translate(alphabet).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in special_tokens
        }
        return tiktoken.Encoding(
            "byte_level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from 256 upward to the unprintable bytes they represent in byte-level vocabularies."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + position: byte for position, byte in enumerate(unprintable)}


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits text with only the standard pattern and its ids follow merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in definition["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
