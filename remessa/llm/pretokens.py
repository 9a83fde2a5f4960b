"""Pre-tokens of byte-level BPE tokenizers: the pieces of a text that are encoded on their own."""

from __future__ import annotations

import json
from functools import lru_cache

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The split that byte-level tokenizers apply: contractions, then letters, digits or
# other marks with one leading space, then white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class has long been the same in every Unicode version. Texts with
# others are split by the tokenizers library itself, whose tables may be older.
UNSETTLED = regex.compile("[^\x00-\x1b\x20-՗ऀ-౛ഀ-₎₠-ꟍ가-힣]")


def read_definition(spark: SparkSession, path: str) -> str:
    """The JSON text of a tokenizer file, read where the job starts; tasks get it as a broadcast."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Splitter:
    """Splits texts into pre-tokens and special tokens exactly as the tokenizer does."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level tokenizers without prefix space and normalizer are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in the text beside them are not supported")
        longest_first = sorted(self.special, key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens in order; a special token found in the text is a piece of its own."""
        if self._cut and self._cut.search(text):
            return [piece for part in self._cut.split(text) if part
                    for piece in ([part] if part in self.special else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for _, (start, end) in spans]
        return PIECE.findall(text)


@lru_cache(maxsize=4)
def splitter(definition: str) -> Splitter:
    """One splitter per definition and worker process."""
    return Splitter(definition)
