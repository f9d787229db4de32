"""Byte-pair encoding and decoding, with encodings of shared word prefixes computed once.

The encoding of a text's prefix is fixed by its last token: take that token off, and what is left is
the encoding of a shorter prefix.  So the words of a batch are put into a trie, and a depth-first walk
gives each node the last token of its prefix from the nodes above it.  Words that start alike share
that work, and every encoding is read off by stepping back from a word's last node.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from candlewick.llm.texts import SHORT_CHUNK, ChunkCache, id_lists, tokenizer_path


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter to byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the code
    points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encoder for the byte-level BPE vocabulary in a tokenizers JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self._rank = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self._halves = {a + b: (a, b) for a, b in reversed(pairs)}
        #: Every beginning of a token, with length and id of the tokens that it ends with, longest first.
        self._heads: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
        for head in sorted({token[:i] for token in self._ids for i in range(1, len(token) + 1)}, key=len):
            shorter = next(found for i in range(1, len(head) + 1) if (found := self._heads.get(head[i:])) is not None)
            self._heads[head] = ((len(head), self._ids[head]), *shorter) if head in self._ids else shorter
        self._token = {i: token for token, i in self._ids.items()}
        self._length = {i: len(token) for i, token in self._token.items()}
        self._apart: dict[tuple[int, int], bool] = {}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special_ids = {token: struct.pack("<I", i) for token, i in self.special.items()}
        self._special_pattern = "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        self._known = dict(self._special_ids)
        self._cut = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._letters = {byte: letter for letter, byte in byte_letters().items()}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces at one end of a token while it is built, each with the rank that uses it up."""
        pieces, used_up = [], float("inf")
        while True:
            pieces.append((token, used_up))
            if token not in self._halves:
                return pieces
            used_up = self._rank[self._halves[token]]
            token = self._halves[token][side]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens side by side stay as they are.

        They don't if, while both are being built, a merge across the boundary comes before the
        merges that use up the pieces there.  Of equal merges the one further left comes first.
        """
        left, right = self._edge(self._token[pair[0]], 1), self._edge(self._token[pair[1]], 0)
        merges = ((self._rank.get((a, b)), a_used, b_used) for a, a_used in left for b, b_used in right)
        if len(self._apart) > 500_000:
            self._apart.clear()
        self._apart[pair] = apart = not any(r is not None and r < a_used and r <= b_used for r, a_used, b_used in merges)
        return apart

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word, given in byte letters, as little-endian 32-bit integers.

        Sorted words are the trie in depth-first order: ``last`` holds the last token for each node
        from the root to the current one, and ``begins`` where the longest beginning of a
        token starts that reaches it.  The next word keeps the part it shares.
        """
        found: dict[str, bytes] = {}
        heads, apart = self._heads, self._apart
        last, begins, before = [-1], [0], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :]
            start = begins[shared]
            for end in range(shared + 1, len(word) + 1):
                while (candidates := heads.get(word[start:end])) is None:
                    start += 1
                begins.append(start)
                for length, token in candidates:
                    pair = (last[end - length], token)
                    if pair[0] < 0 or (apart[pair] if pair in apart else self._stay_apart(pair)):
                        last.append(token)
                        break
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= self._length[last[end]]
            found[word] = struct.pack(f"<{len(tokens)}I", *reversed(tokens))
            before = word
        return found

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        cut = [self._words(chunk) for chunk in chunks]
        if len(self._known) > 100_000:
            self._known = dict(self._special_ids)
        found = self.encode_words({word for words in cut for word in words if word not in self._known})
        found |= {word: self._known[word] for words in cut for word in words if word in self._known}
        self._known |= {word: ids for word, ids in found.items() if len(word) <= SHORT_CHUNK}
        return [b"".join(map(found.__getitem__, words)) for words in cut]

    def _words(self, text: str) -> list[str]:
        """The tokenizer's words in byte letters; a special token in the text is a word of its own."""
        if text.removeprefix(" ").isalpha() and max(text) < "\u0250":  # a space and Latin letters are one word
            return [text.encode().decode("latin-1").translate(self._letters)]
        words: list[str] = []
        for part in self._special_parts(text):
            words += [part] if part in self._special_ids else [word for word, _ in self._cut.pre_tokenize_str(part)]
        return words

    def _special_parts(self, text: str) -> list[str]:
        return re.split(self._special_pattern, text) if self._special_ids else [text]


def encoder(path: str) -> ChunkCache:
    """An encoder for the vocabulary in ``path``.  It takes some hundred megabytes, so tasks don't leave it behind."""
    model = TrieEncoder(path)
    return ChunkCache(lambda chunks: id_lists(model.encode_chunks(chunks.to_pylist())), list(model.special))


@cache
def token_bytes(path: str) -> pa.BinaryArray:
    """The bytes that each token id stands for."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    found = {i: bytes(map(letters.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
    found |= {token["id"]: token["content"].encode() for token in spec.get("added_tokens", [])}
    return pa.array(map(found.get, range(max(found) + 1)), pa.binary())


def texts_of(ids: pa.ListArray, table: pa.BinaryArray) -> pa.Array:
    """The text of each list of ids; bytes that aren't UTF-8 become replacement characters."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(ids.flatten())), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())


def encode(text: str | Column, tokenizer_file: str | None = None) -> Column:
    """The token ids of a text column, as ``array<int>``.  Null and empty texts have no ids.

    ``tokenizer_file`` is a tokenizers JSON file with a byte-level BPE model that every executor can
    open; the default is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names there.
    """

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = encoder(tokenizer_path(tokenizer_file))
        for texts in batches:
            yield bpe.encode(texts)

    return token_ids(text)


def decode(ids: str | Column, tokenizer_file: str | None = None) -> Column:
    """The text of a column of token ids.  Special tokens stay; null gives the empty text."""

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(tokenizer_path(tokenizer_file))
        for lists in batches:
            yield texts_of(lists, table)

    return decoded(ids)
