"""Token ids of whole texts from a tokenizer file, with each distinct part of a word
encoded once and put in place for many texts at once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers, pre_tokenizers

_MARK = "\x01"            # stands between words that are encoded together
_TOGETHER = 100
_KEPT_PARTS = 400_000     # encoded parts remembered per task
# The steps before the model that are done here for plain words: lower case, and cuts between
# letters, digits and signs.  Many words then share their parts.
_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}

# Kinds of bytes.  A word with any other byte is not plain: the apostrophe cuts in ways of its own.
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[ord("'")] = _OTHER
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[0x30:0x3A] = _DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[[0xC3, *range(0x80, 0xC0)]] = _LETTER      # U+00C0 to U+00FF; all but two are letters
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space.

    Ids equal those of the tokenizer over the whole text without added special
    tokens, as little-endian integers of ``dtype``: 16 bits where the vocabulary allows.
    Words holding a special token's text, or the mark, go through the tokenizer one by one.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._mark = self._ids(_MARK)[0]
        steps = {name: step and json.loads(step.__getstate__())
                 for name in _STEPS if (step := getattr(self._tokenizer, name)) or True}
        self._model = None      # the tokenizer without the steps that are done here
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if steps == _STEPS and suffix:
            # Tokens that end a part.
            self._last = np.zeros(self._tokenizer.get_vocab_size(), bool)
            self._last[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
            self._model = Tokenizer(self._tokenizer.model)
            self._model.normalizer = normalizers.Sequence([])
            self._model.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(False, use_regex=False)])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def _learn_words(self, words: list[str]) -> None:
        odd = {w for w in words if _MARK in w or any(s in w for s in self._specials)}
        for word in odd:
            self._known[word] = self._ids(word).tobytes()
        words = [w for w in words if w not in odd]
        groups = [words[i:i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        encoded = self._tokenizer.encode_batch_fast([f" {_MARK} ".join(g) for g in groups],
                                                    add_special_tokens=False)
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, self.dtype)
            marks = np.flatnonzero(ids == self._mark)
            self._keep(group, ids, [0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)])

    def _learn_parts(self, parts: list[str]) -> None:
        groups = [parts[i:i + _TOGETHER] for i in range(0, len(parts), _TOGETHER)]
        encoded = self._model.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, self.dtype)
            ends = (np.flatnonzero(self._last[ids]) + 1).tolist()
            self._keep(group, ids, [0, *ends[:-1]], ends)

    def _keep(self, group: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        data, width = ids.tobytes(), self.dtype.itemsize
        for part, start, end in zip(group, starts, ends, strict=True):
            self._known[part] = data[start * width:end * width]

    def _cut(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes with plain words in lower case, where parts begin, and which of those are
        whole words that are not plain.  The last byte is a space."""
        kind = _KIND[data]
        space = kind == _SPACE
        begins = ~space
        begins[1:] &= space[:-1]
        words = np.flatnonzero(begins)
        other = kind == _OTHER
        second = np.flatnonzero(data[:-1] == 0xC3) + 1
        other[second] |= (data[second] == 0x97) | (data[second] == 0xB7)
        text = data.tobytes()
        for special in self._specials:
            for match in re.finditer(re.escape(special.encode()), text):
                other[match.start()] = True
        if not self._model:
            other = ~space
        other = np.logical_or.reduceat(other, words) if len(words) else other[:0]
        plain = np.repeat(~other, np.diff(words, append=len(data)))
        first = words[0] if len(words) else len(data)
        low = _LOWER[data]
        low[second] += np.where(data[second] < 0x9F, 0x20, 0).astype(np.uint8)
        low[first:] = np.where(plain, low[first:], data[first:])
        cuts = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        begins[first + 1:] |= cuts[first:] & plain[1:] & ~space[first + 1:]
        parts = np.flatnonzero(begins)
        return low[~space], parts, np.repeat(other, np.diff(np.searchsorted(parts, words), append=len(parts)))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        texts = [(t or "").encode() for t in texts]
        data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
        joined, begins, other = self._cut(data)
        filled = np.cumsum(_KIND[data] != _SPACE, dtype=np.int32)
        offsets = np.append(filled[begins] - 1, np.int32(len(joined)))
        parts = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(joined)) \
            .dictionary_encode()
        order, distinct = parts.indices.to_numpy(), parts.dictionary.to_pylist()
        whole = np.zeros(len(distinct), bool)
        whole[order] = other

        if len(self._known) > _KEPT_PARTS:
            self._known = {}
        found = list(map(self._known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn_words([distinct[i] for i in new if whole[i]])
        self._learn_parts([distinct[i] for i in new if not whole[i]])
        for i in new:
            found[i] = self._known[distinct[i]]
        ids = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        starts = np.cumsum(sizes) - sizes

        sizes = sizes[order]
        ends = np.cumsum(sizes)
        ids = ids[np.arange(sizes.sum()) + np.repeat(starts[order] - ends + sizes, sizes)]
        at = np.searchsorted(begins, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        at = np.append(0, ends)[at].tolist()
        return [ids[a:b].tobytes() for a, b in zip(at, at[1:])]
