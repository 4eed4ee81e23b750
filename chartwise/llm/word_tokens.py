"""Encode texts with word-level BPE tokenizers of the ``tokenizers`` library.

These tokenizers drop white space, lower-case and split words from
punctuation, so a text's tokens are those of its pieces in a row. Distinct
pieces are encoded once per worker; texts that hold one of the tokenizer's
special strings are handed to the library whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartwise.llm import pieces as P


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR.

    The driver reads it and sends the text to the tasks, so executors need no
    copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load(tokenizer_json: str):
    """The library's tokenizer without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut_words(text: pa.StringArray) -> P.Pieces:
    """Lower-cased words and punctuation runs, white space before them as one blank.

    Cuts lie only between ASCII characters where the tokenizer always splits:
    before white space, and between a letter and punctuation other than an
    apostrophe.
    """
    data, offsets = P.raw_bytes(text)
    kind = P.BYTE_CLASS[data]
    last = P.before(kind)
    begins = (kind == P.SPACE) & (last != P.SPACE)
    begins |= (kind == P.LETTER) & (last == P.PUNCT) | (kind == P.PUNCT) & (last == P.LETTER)
    data = np.where(kind == P.SPACE, np.uint8(32), data)
    data[(data >= 65) & (data <= 90)] += 32
    return P.cut(data, offsets, begins)


class WordEncoder:
    """Token ids of whole texts, as the library's encode gives them."""

    def __init__(self, tokenizer_json: str, **cache):
        self.tokenizer = load(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = P.PieceCache(self.encode_pieces, **cache)

    def encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Plain ASCII words go straight to the merge model, the rest through all steps."""
        out: list[list[int] | None] = [None] * len(words)
        rest = []
        model = self.tokenizer.model
        for i, word in enumerate(words):
            bare = word.strip(" ")
            if bare.isalpha() and bare.isascii():
                out[i] = [t.id for t in model.tokenize(bare)]
            else:
                rest.append(i)
        for i, found in zip(rest, self.whole([words[i] for i in rest])):
            out[i] = found
        lengths = np.fromiter(map(len, out), np.int32, len(out))
        return np.fromiter((t for ids in out for t in ids), np.uint32, int(lengths.sum())), lengths

    def whole(self, texts: list[str]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [one.ids for one in found]

    def has_special(self, text: pa.StringArray) -> np.ndarray:
        """Positions of texts that hold a special string."""
        held = np.zeros(len(text), bool)
        for string in self.special:
            held |= pc.match_substring(text, string).to_numpy(zero_copy_only=False)
        return np.flatnonzero(held)

    def encode(self, text: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset at which each text begins."""
        ids, first = self.cache.ids_of(cut_words(text))
        special = self.has_special(text)
        if not len(special):
            return ids, first
        parts = np.split(ids, first[1:-1])
        for i, found in zip(special, self.whole(text.take(pa.array(special)).to_pylist())):
            parts[i] = np.array(found, np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


_workers: dict[int, WordEncoder] = {}


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """This Python worker's encoder; its cache lives on from task to task."""
    key = hash(tokenizer_json)
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordEncoder(tokenizer_json)
    return _workers[key]
