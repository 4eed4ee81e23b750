"""Byte-level BPE by speculation: guess tokens, verify the joins, merge the rest.

Greedy longest matches propose the tokens of a word. A token sequence is what
BPE would produce exactly when no two neighbours would have merged across
their border, so one vectorised test of the distinct neighbour pairs accepts
most words at once. Only words that fail it are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import pieces as P
from chartwise.llm.word_tokens import load, read_tokenizer

NEVER = np.int64(1) << 40  # later than every merge


def cut_spaced_words(text: pa.StringArray) -> P.Pieces:
    """Words with the blank before them, punctuation, numbers and white space.

    Cuts lie only where the byte-level split pattern always ends a match:
    between ASCII characters of different classes, before white space that
    follows a visible character, and before a blank that starts a word.
    """
    data, offsets = P.raw_bytes(text)
    kind = P.BYTE_CLASS[data]
    last = P.before(kind)
    visible = (kind > P.SPACE) | (data >= 0xC3) & ~np.isin(data, (0xE1, 0xE2, 0xE3))
    follows = np.append(visible[1:], False)
    ends = offsets[1:][offsets[1:] > 0] - 1
    follows[ends] = False  # the next text is not what follows
    begins = (kind == P.SPACE) & ((last > P.SPACE) | (data == 32) & follows)
    begins |= (kind > P.SPACE) & (last > P.SPACE) & (kind != last) & (last != P.APOSTROPHE) & (
        (kind != P.APOSTROPHE) | (last != P.PUNCT))
    begins |= visible & (last == P.SPACE) & (P.before(last) > P.SPACE) & (np.append(np.uint8(32), data[:-1]) != 32)
    return P.cut(data, offsets, begins)


class ByteBpe:
    """Encoder and decoder for one byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str, **cache):
        spec = json.loads(tokenizer_json)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pre_tokenizer = load(tokenizer_json).pre_tokenizer
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([self.vocab[a] for a, _ in merges], np.int64)
        right = np.array([self.vocab[b] for _, b in merges], np.int64)
        made = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        self.size = 1 + max(*self.vocab.values(), *self.special.values())
        # Per token: the merge that makes it (-1 for single bytes) and its two halves.
        self.rank, self.left, self.right = np.full(self.size, -1), np.zeros(self.size, int), np.zeros(self.size, int)
        self.rank[made[::-1]] = np.arange(len(merges))[::-1]
        self.left[made[::-1]], self.right[made[::-1]] = left[::-1], right[::-1]
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merge_of = {(int(a), int(b)): (i, int(m)) for i, (a, b, m) in enumerate(zip(left, right, made))}
        # Words may start from tokens that merging really reaches.
        whole = self.compatible(left, right, parts_only=True)
        reached = {int(m) for m, ok in zip(made, whole) if ok}
        self.proposals = {t: i for t, i in self.vocab.items() if len(t) == 1 or i in reached}
        self.longest = max(map(len, self.proposals))
        to_byte = {chr(c): b for b, c in enumerate(_byte_characters())}
        self.token_bytes = [b""] * self.size
        for token, i in {**self.vocab, **self.special}.items():
            self.token_bytes[i] = (bytes(to_byte[c] for c in token) if all(c in to_byte for c in token)
                                   else token.encode())
        self.cache = P.PieceCache(self.encode_pieces, **cache)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, NEVER where there is none."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, parts_only: bool = False) -> np.ndarray:
        """Whether tokens ``a[i], b[i]`` stay apart when their bytes are merged together.

        Merging is played backwards: the half formed last is taken apart, and
        at each step the pieces on both sides of the border must not have had
        an earlier merge with each other. Of equal merges the left one comes
        first, hence the odd and even times.
        """
        fine = np.ones(len(a), bool)
        live, until = np.arange(len(a)), np.full(len(a), 2 * NEVER)
        a, b = a.copy(), b.copy()
        while len(live):
            crossed = 2 * self.ranks(a, b) < until
            if parts_only:
                crossed[:], parts_only = False, False
            fine[live[crossed]] = False
            of_a, of_b = self.rank[a], self.rank[b]
            go = ~crossed & (np.maximum(of_a, of_b) >= 0)
            live, a, b, of_a, of_b = live[go], a[go], b[go], of_a[go], of_b[go]
            first = of_a > of_b
            until = np.where(first, 2 * of_a, 2 * of_b + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return fine

    def propose(self, word: str) -> list[int]:
        """Tokens by greedy longest match."""
        out, start, size = [], 0, len(word)
        while start < size:
            for stop in range(min(size, start + self.longest), start, -1):
                token = self.proposals.get(word[start:stop])
                if token is not None:
                    out.append(token)
                    start = stop
                    break
        return out

    def merge(self, word: str) -> list[int]:
        """Tokens by exact merging: always the earliest merge, leftmost first."""
        ids = [self.vocab[c] for c in word]
        after = list(range(1, len(ids) + 1))
        prior = list(range(-1, len(ids) - 1))
        queue = [(*self.merge_of[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merge_of]
        queue = [(rank, i, made, pair) for rank, made, i, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue  # one of the two has merged with another meanwhile
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                prior[after[i]] = i
            for k in (prior[i], i):
                if k >= 0 and after[k] < len(ids):
                    found = self.merge_of.get(pair := (ids[k], ids[after[k]]))
                    if found:
                        heapq.heappush(queue, (found[0], k, found[1], pair))
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, owner = [], []
        for i, piece in enumerate(pieces):
            bare = piece[1:] if piece[0] == " " else piece
            if bare.isascii() and bare.isalpha():
                words.append("Ġ" + bare if piece[0] == " " else piece)
                owner.append(i)
            else:
                split = [word for word, _ in self.pre_tokenizer.pre_tokenize_str(piece)]
                words += split
                owner += [i] * len(split)
        tokens = [self.propose(word) for word in words]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((t for ids in tokens for t in ids), np.int64, int(lengths.sum()))
        word_of = np.repeat(np.arange(len(words)), lengths)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, which = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        fails = ~self.compatible(pairs // self.size, pairs % self.size)[which]
        for i in np.unique(word_of[inner[fails]]):
            tokens[i] = self.merge(words[i])
            lengths[i] = len(tokens[i])
        ids = np.fromiter((t for found in tokens for t in found), np.uint32, int(lengths.sum()))
        return ids, np.bincount(np.array(owner, np.int64), lengths, len(pieces)).astype(np.int32)

    def encode(self, text: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset at which each text begins.

        A special string inside a text becomes its own token, as it does in
        the ``tokenizers`` library; what stands around it is encoded apart.
        """
        ids, first = self.cache.ids_of(cut_spaced_words(text))
        held = np.flatnonzero(np.any([pc.match_substring(text, s).to_numpy(zero_copy_only=False)
                                      for s in self.special], axis=0)) if self.special else []
        if not len(held):
            return ids, first
        parts = np.split(ids, first[1:-1])
        for i in held:
            parts[i] = self._around_special(text[i].as_py())
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def _around_special(self, text: str) -> np.ndarray:
        out = []
        while found := min(((at, -len(s), s) for s in self.special if (at := text.find(s)) >= 0), default=None):
            out += [self._plain(text[:found[0]]), [self.special[found[2]]]]
            text = text[found[0] + len(found[2]):]
        return np.concatenate([*out, self._plain(text)]).astype(np.uint32)

    def _plain(self, text: str) -> np.ndarray:
        return self.cache.ids_of(cut_spaced_words(pa.array([text], pa.string())))[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _byte_characters() -> list[int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [b if b in shown else next(hidden) for b in range(256)]


_workers: dict[int, ByteBpe] = {}


def worker_bpe(tokenizer_json: str) -> ByteBpe:
    """This Python worker's encoder; its cache lives on from task to task."""
    key = hash(tokenizer_json)
    if key not in _workers:
        _workers.clear()
        _workers[key] = ByteBpe(tokenizer_json)
    return _workers[key]


def encode_and_decode(docs: DataFrame, tokenizer_json: str,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each text and the text that they decode to.

    Returns one row per input row, repeated ones too: ``doc_id, ids
    array<int>, decoded string``. A NULL text counts as empty and has no ids.
    Other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers live on between stages: give back what earlier ones used.
        pa.default_memory_pool().release_unused()
        bpe = worker_bpe(tokenizer_json)
        for batch, texts in P.text_slices(batches, max_bytes=2 << 20):
            ids, first = bpe.encode(texts)
            decoded = [bpe.decode(ids[a:b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.view(np.int32))),
                 pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of ids and decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and the decoded text of all documents, byte-level 50k vocabulary."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_digests(encode_and_decode(docs, read_tokenizer("byte_bpe_50k.json")))
