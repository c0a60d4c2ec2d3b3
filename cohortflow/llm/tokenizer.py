"""Encode texts with a public tokenizer definition, by the fastest way that gives its ids.

Definitions are JSON files of the tokenizers library. Two common kinds of
byte-pair encoding are handed to tiktoken, which merges several times faster;
texts that it would treat differently, and all other kinds, go to the library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from unicodedata import category

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The split patterns of the two kinds, as published with the vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

WORD_END = "</w>"
# Stands behind a word in the place of ``WORD_END``.
_END = "\0"


def _latin(kind: str) -> str:
    return "".join(re.escape(chr(i)) for i in range(0x250) if category(chr(i))[0] == kind)


_LETTERS, _NUMBERS = rf"{_latin('L')}\u4e00-\u9fff", _latin("N")
_WORDS = re.compile(rf"[{_LETTERS}]+|[{_NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^\s{_LETTERS}{_NUMBERS}]+")
# Characters whose lower case and normal form don't depend on their neighbours or the library's version.
_PLAIN = re.compile(r"[\t-\r\x20-\u024f\u2010-\u2027\u2030-\u205e\u4e00-\u9fff]*").fullmatch


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary: printable ones for themselves, then from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with one definition, without adding special tokens."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.added = [token["content"] for token in parts["added_tokens"]]
        self.has_word_ends = parts["model"].get("end_of_word_suffix") == WORD_END
        self.merges = self._merges(parts)

    def _merges(self, parts: dict) -> tiktoken.Encoding | None:
        """The definition for tiktoken, if it is of a kind that merges in the order of its ids."""
        model, before = parts["model"], parts["pre_tokenizer"] or {}
        if self.has_word_ends:
            known = [step.get("pattern", {}).get("Regex") for step in before.get("pretokenizers", [])] == [WORD_PATTERN, None]
        else:
            known = parts["normalizer"] is None and before == {**before, "type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        if not known or model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("dropout"):
            return None
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        order = [model["vocab"]["".join(pair)] for pair in pairs]
        if order != sorted(order):
            return None
        code = _byte_characters()
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in self.added:
                end = self.has_word_ends and token.endswith(WORD_END)
                ranks[bytes(code[c] for c in (token[:-len(WORD_END)] if end else token)) + _END.encode() * end] = i
        return tiktoken.Encoding("definition", pat_str=rf"[^{_END}]+{_END}" if self.has_word_ends else BYTE_LEVEL_PATTERN,
                                 mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
        for text in texts:
            if self.merges is None or any(token in text for token in self.added) or (self.has_word_ends and not _PLAIN(text)):
                yield np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                ready = _END.join([*_WORDS.findall(text.lower()), ""]) if self.has_word_ends else text
                yield self.merges.encode_to_numpy(ready, disallowed_special=())


def shared_definition(definition: str) -> Broadcast[dict]:
    """Send a tokenizer to the executors: plain text, from which each worker process makes its encoder once."""
    return SparkSession.active().sparkContext.broadcast({"definition": definition})


def worker_encoder(shared: Broadcast[dict]) -> TextEncoder:
    """This worker process's encoder, kept for its later tasks."""
    known = shared.value
    if "encoder" not in known:
        known["encoder"] = TextEncoder(known["definition"])
    return known["encoder"]
