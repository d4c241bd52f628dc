"""Byte-level BPE encoding and decoding over a trie of words.

The encoding of a word's prefix ends in exactly one token, and that token
together with the encoding of what lies before it is the whole encoding. So a
walk down a trie of distinct words, depth first, needs to find one last token
per node, and what words share at their beginning is encoded once. A token fits
behind another if no merge would have crossed the border between them.

Words are cut from the text by the split rule of byte-level vocabularies, and
special tokens are taken out first, wherever their text occurs. NULL and empty
texts have no tokens. Decoding any encoded text gives the text back exactly.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.text_batches import text_slices

#: The split rule of byte-level BPE vocabularies, for settled characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
#: Common characters that every table of letters, digits and spaces treats alike: alphabets, punctuation, kana, Han, Hangul.
SETTLED = "\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0557\u2010-\u2064\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
#: Encoded words that a task remembers at most; beyond it, it starts afresh.
REMEMBERED_WORDS = 350_000
_NEVER = 1 << 60


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shown_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary of a tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        self.definition = definition
        parsed = json.loads(definition)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or parsed["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies can be used")
        shown = _shown_bytes()
        self.ids = {bytes(shown[c] for c in token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        # By the last three bytes of a prefix, how long a token that ends it can be, longest first.
        endings: dict[bytes, set[int]] = {}
        for token in self.ids:
            if len(token) > 2:
                endings.setdefault(token[-3:], {1, 2}).add(len(token))
        self.endings = {end: tuple(sorted(sizes, reverse=True)) for end, sizes in endings.items()}
        self.lengths = {i: len(token) for token, i in self.ids.items()}
        # Per merge its place in the order of merges; per token how it came about.
        self.merges: dict[tuple[int, int], int] = {}
        self.made = {i: (-1, i, i) for i in self.ids.values()}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(shown[c] for c in part) for part in (pair if isinstance(pair, list) else pair.split(" ")))
            a, b = self.ids[left], self.ids[right]
            self.merges[a, b] = rank
            if self.made[self.ids[left + right]][0] < 0:
                self.made[self.ids[left + right]] = (rank, a, b)
        if any(self.made[i][0] < 0 and len(token) > 1 for token, i in self.ids.items()):
            raise ValueError("every token has to come about by a merge")
        self.fits: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.cut_special = re.compile(f"({'|'.join(names)})") if names else None
        self.split = re.compile(SPLIT).findall
        self.unsettled = re.compile(f"[^{SETTLED}]").search
        self.library_split = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str

    def __reduce__(self):
        return BytePairCodec, (self.definition,)

    def _border_holds(self, left: int, right: int) -> bool:
        """Undo the merges of two neighbours, latest first, looking for one that would have joined them before."""
        left_used = right_used = _NEVER
        while True:
            joined = self.merges.get((left, right))
            if joined is not None and joined < left_used and joined <= right_used:
                return False
            left_made, right_made = self.made[left], self.made[right]
            if left_made[0] < 0 and right_made[0] < 0:
                return True
            if left_made[0] > right_made[0]:
                left_used, left = left_made[0], left_made[2]
            else:
                right_used, right = right_made[0], right_made[1]

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words by one walk over their trie, depth first.

        A node is a dictionary by next byte, or a whole word where only one
        goes on. A dictionary holds a word that ends in it under -1 and any
        word that passes through it under -2. ``lasts[k]`` is the last token of
        the first k bytes on the way to the current node, so a word's tokens
        are read off backwards.
        """
        trie: dict = {}
        for word in map(str.encode, words):
            node = trie
            for k, byte in enumerate(word):
                child = node.get(byte)
                if child is None:
                    node[byte] = word
                    break
                if type(child) is bytes:
                    node[byte] = {child[k + 1] if len(child) > k + 1 else -1: child, -2: child}
                    child = node[byte]
                node = child
            else:
                node[-1] = word
        find, fits, endings, lengths = self.ids.get, self.fits, self.endings.get, self.lengths
        lasts = [0]
        waiting = [(child, 1) for child in trie.values()]
        while waiting:
            node, size = waiting.pop()
            del lasts[size:]
            way, end = (node, len(node)) if type(node) is bytes else (node.pop(-2), size)
            for size in range(size, end + 1):
                for length in endings(way[max(size - 3, 0) : size], (2, 1)):
                    start = size - length
                    if start < 0:
                        continue
                    token = find(way[start:size])
                    if token is not None:
                        if not start:
                            break
                        pair = lasts[start] << 32 | token
                        fit = fits.get(pair)
                        if fit is None:
                            fit = fits[pair] = self._border_holds(lasts[start], token)
                        if fit:
                            break
                lasts.append(token)
            if type(node) is dict:
                word = node.pop(-1, None)
                waiting.extend((child, size + 1) for child in node.values())
            else:
                word = node
            if word is not None:
                found, at = [], size
                while at:
                    found.append(lasts[at])
                    at -= lengths[lasts[at]]
                found.reverse()
                self.words[word.decode()] = tuple(found)

    def _cut(self, text: str) -> list[str]:
        """The words of a text; one with other than settled characters is cut by the tokenizer library's own tables."""
        if self.unsettled(text):
            return [text[a:b] for _, (a, b) in self.library_split(text)]
        return self.split(text)

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """The token ids of each text."""
        pieces = []
        for text in texts:
            parts = self.cut_special.split(text) if self.cut_special else [text]
            pieces.append([self._cut(part) if k % 2 == 0 else part for k, part in enumerate(parts)])
        new = set(chain.from_iterable(p for parts in pieces for p in parts[::2])) - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            self.fits.clear()
            new = set(chain.from_iterable(p for parts in pieces for p in parts[::2]))
        self.learn(new)
        known = self.words.__getitem__
        for parts in pieces:
            ids: list[int] = []
            for k, part in enumerate(parts):
                if k % 2:
                    ids.append(self.special[part])
                else:
                    ids.extend(chain.from_iterable(map(known, part)))
            yield ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def load_codec(vocabulary: str | None = None) -> BytePairCodec:
    """The codec of a vocabulary file, read on the driver; tasks get its text (1.5 MB for 50,000 tokens)."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        return BytePairCodec(file.read())


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    for part in text_slices(texts):
        yield part.first_row, [
            t or "" for t in texts.slice(part.first_row, part.rows).to_pylist()
        ]


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Per document its id and ``token_ids``."""

    def encode(batches):
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                ids = pa.array(list(codec.encode_batch(texts)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), ids], ["doc_id", "token_ids"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id bigint, token_ids array<int>")


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Per document its id and the text of its ``token_ids``; NULL ids give an empty text."""

    def decode(batches):
        for batch in batches:
            texts = [codec.decode(ids or ()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("bigint"), "token_ids").mapInArrow(decode, "doc_id bigint, text string")


def round_trip_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the text decoded from them."""

    def digest(batches):
        names = {i: str(i) for i in codec.tokens}.__getitem__
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                sizes, ids_hashes, text_hashes = [], [], []
                for ids in codec.encode_batch(texts):
                    sizes.append(len(ids))
                    ids_hashes.append(hashlib.sha256(",".join(map(names, ids)).encode()).hexdigest())
                    text_hashes.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(sizes, pa.int64()), pa.array(ids_hashes), pa.array(text_hashes)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
