"""Token ids of whole texts, with the ids of words kept between documents."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

PIECE_BYTES = 1 << 20
MARKS = string.punctuation.encode()


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers; a word not seen before is encoded when asked for."""

    def __init__(self, path: str, most_words: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.most_words = most_words

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # small ASCII letters need neither normalising nor splitting
            found = [t.id for t in self.tokenize(word.decode())]
        else:
            stem = word.rstrip(MARKS)
            if stem != word and stem[-1:].isalnum():  # marks after a letter or digit stand apart from it
                return self[stem] + self[word[len(stem) :]]
            found = self.tokenizer.encode_batch_fast([word.decode()], add_special_tokens=False)[0].ids
        if len(self) >= self.most_words:
            self.clear()
        ids = self[word] = array("I", found).tobytes()
        return ids


class WordTokenizer:
    """Encode texts with a tokenizer that treats blank-separated words independently.

    For vocabularies that split at white space and drop it, the ids of a text are those of
    its words in order.  Ids of words seen before are looked up instead of computed; the
    store is emptied when it holds `most_words` words, so memory stays bounded.  ASCII
    letters are taken as small ones, as such vocabularies do.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        self.known = WordIds(path, most_words)

    def encode(self, text: bytes) -> Iterator[bytes]:
        """Ids as little-endian 32-bit numbers, in parts."""
        for part in pieces(text):
            yield b"".join(map(self.known.__getitem__, part.lower().split()))


def pieces(text: bytes) -> Iterator[bytes]:
    """A long text cut at spaces, about every megabyte."""
    start = 0
    while len(text) - start > PIECE_BYTES:
        cut = text.find(b" ", start + PIECE_BYTES)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept from task to task."""
    return WordTokenizer(path)
