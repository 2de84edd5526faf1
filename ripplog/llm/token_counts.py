"""Token counts of byte-level byte-pair encoders, without producing the tokens.

A word starts as one symbol per byte. The adjacent pair of lowest rank is merged again
and again; a heap finds it and a linked list keeps the neighbours. The number of tokens
is the number of bytes minus the number of merges. Equal words are merged once.

Null texts count as empty and have zero tokens.
"""

from __future__ import annotations

import heapq
import json
import re

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: The split pattern of byte-level encoders, as their public definition states it.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A blank after other white space joins that white space, so such texts are split as a whole.
INNER_SPACE = re.compile(r"\s ")
MAX_REMEMBERED = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in an encoder's merge list."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary it remembers the counts of words after a blank."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        split = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level pair encoders without normalizer or prefix blank are supported")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.pieces: dict[str, int] = {}

    def merged(self, piece: str) -> int:
        """Tokens of one piece of the split pattern: its bytes minus the merges made."""
        symbols = [self.symbols[b] for b in piece.encode()]
        n = count = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two symbols has been merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := (symbols[i], symbols[k])) in ranks:
                    heapq.heappush(heap, (ranks[pair], i))
            if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                heapq.heappush(heap, (ranks[pair], h))
        return count

    def pieces_of(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        total = 0
        for piece in WORDS.findall(text):
            if (n := self.pieces.get(piece)) is None:
                if len(self.pieces) >= MAX_REMEMBERED:
                    self.pieces.clear()
                n = self.pieces[piece] = self.merged(piece)
            total += n
        return total

    def __missing__(self, word: str) -> int:
        self[word] = n = self.pieces_of(" " + word)
        return n

    def plain(self, text: str) -> int:
        """No piece reaches over a single blank, so that words are counted one by one."""
        if INNER_SPACE.search(text) or text.endswith(" "):
            return self.pieces_of(text)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        first, *rest = text.split(" ")
        return self.pieces_of(first) + sum(map(self.__getitem__, rest))

    def count(self, text: str | None) -> int:
        """Tokens of a text. A special token's own string in the text is one token."""
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        return len(self.special.findall(text)) + sum(map(self.plain, self.special.split(text)))


def token_counter(spark: SparkSession, path: str):
    """A column function that counts tokens by the encoder in ``path`` (a tokenizer's JSON file).

    The file is read once and broadcast; its size is that of a vocabulary, whatever the corpus.
    """
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"definition": file.read()})

    @F.arrow_udf(LongType())
    def n_tokens(texts: pa.Array) -> pa.Array:
        kept = shared.value  # the same object for all tasks of a worker, which so share what the counter remembers
        if "counter" not in kept:
            kept["counter"] = TokenCounter(kept["definition"])
        counter = kept["counter"]
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    def counted(text: Column | str) -> Column:
        return n_tokens(text)

    return counted
