"""Token ids of whole text batches by a byte-level BPE tokenizer file.

Byte-level BPE never merges across pre-tokens, and natural text repeats them, so each
distinct pre-token is encoded once and the ids of a text are gathered from these parts.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from sparkrec.llm.textarrays import SMALL_CHUNK_BYTES, prefix_hashes, substring_hashes, text_chunks

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                0x202F, 0x205F, 0x3000]
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write a byte as itself where it prints, else as the next of U+0100 on.
_BYTE_OF = {chr(b): b for b in _PRINTED} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
CACHED_PARTS = 400_000


@lru_cache(1)
def _kinds() -> np.ndarray:
    major = {"L": _LETTER, "N": _NUMBER}
    kinds = np.fromiter((major.get(unicodedata.category(chr(c))[0], _OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def pre_token_starts(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of byte-level BPE start, in code points of texts laid end to end.

    A pre-token is a contraction ('s 't 're 've 'm 'll 'd), or a run of letters, of
    numbers or of other characters with one space before it, or white space.
    """
    n = len(chars)
    kind = _kinds()[np.minimum(chars, sys.maxunicode)]
    edge = np.zeros(n + 4, bool)
    edge[offsets] = True
    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero(start[1:n] & ~edge[1:n] & (kind[:-1] == _SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[chars[after_space - 1] == 32]] = False
    quotes = np.flatnonzero(start[:n] & (chars == ord("'")))
    if len(quotes):
        padded = np.concatenate((chars, np.zeros(3, chars.dtype)))
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = quotes[np.isin(one, [ord(c) for c in "stmd"]) & ~edge[quotes + 1]]
        pairs = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            pairs |= (one == ord(a)) & (two == ord(b))
        long = quotes[pairs & ~edge[quotes + 1] & ~edge[quotes + 2]]
        start[short + 1], start[short + 2] = False, True
        start[long + 1], start[long + 3] = False, True
    return np.flatnonzero(start[:n])


class TextEncoder:
    """Encodes text columns with the tokenizer that ``definition`` (its JSON text) describes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_parts = (not parts.get("normalizer") and split.get("type") == "ByteLevel"
                         and not split.get("add_prefix_space") and split.get("use_regex", True))
        self.part_ids = self._merging_encoder(parts["model"]) if self.by_parts else None
        self.parts: dict[int, bytes] = {}

    def _merging_encoder(self, model: dict) -> Callable[[str], list[int]]:
        """Ids of one pre-token. A vocabulary numbered in merge order needs no merge list."""
        ids = model["vocab"]
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        letters = {c for c in ids if len(c) == 1}
        if merged != sorted(merged) or len(letters & _BYTE_OF.keys()) < 256 or (
                merged and max(ids[c] for c in _BYTE_OF) > merged[0]):
            return lambda part: self.tokenizer.encode(part, add_special_tokens=False).ids
        special = {x["content"] for x in json.loads(self.tokenizer.to_str())["added_tokens"]}
        ranks = {bytes(_BYTE_OF[c] for c in token): i for token, i in ids.items() if token not in special}
        return tiktoken.Encoding("parts", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty, broken UTF-8 is replaced."""
        for _, _, data, offsets in text_chunks(column, SMALL_CHUNK_BYTES):
            raw = data.tobytes()
            try:
                text, lead = raw.decode(), np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)))
                offsets = lead[offsets]
            except UnicodeDecodeError:
                texts = [raw[a:b].decode(errors="replace")
                         for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                text, offsets = "".join(texts), np.cumsum([0, *map(len, texts)])
            if self.by_parts:
                yield from self._gathered(text, offsets)
            else:
                yield from self.encode_whole([text[a:b] for a, b in
                                              zip(offsets[:-1], offsets[1:], strict=True)])

    def _gathered(self, text: str, offsets: np.ndarray) -> Iterator[np.ndarray]:
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        start = pre_token_starts(chars, offsets)
        end = np.append(start[1:], len(chars))
        prefix = prefix_hashes((chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407))
        keys, first, which = np.unique(substring_hashes(prefix, start, end), return_index=True,
                                       return_inverse=True)
        keys = keys.tolist()
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        missing = [i for i, k in enumerate(keys) if k not in self.parts]
        spans = zip(start[first[missing]].tolist(), end[first[missing]].tolist(), strict=True)
        for i, (a, b) in zip(missing, spans, strict=True):
            self.parts[keys[i]] = array("I", self.part_ids(text[a:b])).tobytes()
        found = [self.parts[k] for k in keys]
        flat = np.frombuffer(b"".join(found), np.uint32)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = np.cumsum(size) - size
        lengths = size[which]
        until = np.cumsum(lengths)
        ids = flat[np.arange(until[-1] if len(until) else 0)
                   + np.repeat(at[which] - (until - lengths), lengths)]
        cuts = np.concatenate(([0], until))[np.searchsorted(start, offsets)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield ids[a:b]


