"""Token ids of long texts from a tokenizer file, word by word.

The tokenizers this serves drop white space and never join characters across it, nor letters
with the punctuation after them, so words can be tokenized apart. Most words of a corpus repeat,
and a repeated word costs a dictionary lookup instead of a run of the tokenizer.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Words and stems remembered per worker process; a memory is emptied when full.
MAX_WORDS = 700_000
MAX_STEMS = 1_500_000
# Characters of text whose words are held apart at a time.
CHUNK_CHARS = 1 << 20
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


class WordTokens:
    """``ids(texts)`` gives what the tokenizer at ``path`` gives for each whole text, without
    special tokens added, as little-endian 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        # Words of lower-case letters alone pass the tokenizer's first steps unchanged.
        self.letters = Tokenizer.from_file(path)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.normalizer = None
        self.words: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    @classmethod
    def load(cls, path: str) -> WordTokens:
        """The one of this process for ``path``, with the words it remembers."""
        return _loaded(path)

    def _parts(self, word: str) -> tuple[str, ...]:
        """``word`` split from its closing punctuation, where the tokenizer splits it too."""
        if word.isascii():
            if word.isalpha():
                return (word.lower(),)
            if any(s in word for s in self.special):
                return (word,)
            word = word.lower()
        stem = word.rstrip(MARKS)
        # Lower-cased, a letter can end in an accent of its own, which the tokenizer leaves with the marks.
        if stem and len(stem) < len(word) and stem[-1].lower()[-1].isalnum() and not any(s in word for s in self.special):
            return stem, word[len(stem):]
        return (word,)

    def _learn(self, words: set[str]) -> None:
        parts = {word: self._parts(word) for word in words}
        if len(self.stems) >= MAX_STEMS:
            self.stems.clear()
        new = list({p for split in parts.values() for p in split if p not in self.stems})
        plain = [p for p in new if p.isalpha() and p.islower() and unicodedata.is_normalized("NFC", p)]
        rest = list(set(new).difference(plain))
        for tokenizer, batch in ((self.letters, plain), (self.tokenizer, rest)):
            for part, got in zip(batch, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                self.stems[part] = np.array(got.ids, dtype="<u4").tobytes()
        for word, split in parts.items():
            self.words[word] = b"".join([self.stems[p] for p in split])

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        low = 0
        while low < len(texts):
            high, chars = low, 0
            while high < len(texts) and (high == low or chars + len(texts[high]) <= CHUNK_CHARS):
                chars += len(texts[high])
                high += 1
            split = [text.replace("\n", " ").split(" ") for text in texts[low:high]]
            found = set().union(*split)
            if len(self.words) >= MAX_WORDS:
                self.words = {"": b""}
            self._learn(found.difference(self.words))
            for words in split:
                yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4")
            low = high


@lru_cache(maxsize=2)
def _loaded(path: str) -> WordTokens:
    return WordTokens(path)
