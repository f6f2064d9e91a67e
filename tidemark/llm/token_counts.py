"""Token counts by greedy longest match, in time linear in the text and without building tokens.

A word, with a leading space, is cut from left to right into the longest pieces
that the vocabulary holds. An automaton finds how many there are in one pass: it
walks a trie of the vocabulary, and where no branch continues, a failure link
leads to the state that the same bytes reach after cutting off their longest
pieces. Each link knows how many pieces that cuts off, so they are only counted.

Words are runs of anything but white space. NULL texts have no words. The
vocabulary must hold every single byte, as byte-level ones do, so that every word
can be cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.packing import byte_bpe

#: Words whose counts a process remembers; then it starts anew.
REMEMBERED = 1 << 19


class PieceCounter(dict):
    """Number of pieces of each word, worked out when it is first asked for."""

    def __init__(self, pieces: Iterable[bytes]):
        # States are numbers, 0 the root; a branch is found under state * 256 + byte.
        self.branch: dict[int, int] = {}
        paths, known = [b""], set()
        for piece in pieces:
            at = 0
            for end, byte in enumerate(piece, 1):
                key = at << 8 | byte
                if key not in self.branch:
                    self.branch[key] = len(paths)
                    paths.append(piece[:end])
                at = self.branch[key]
            known.add(at)
        self.link, self.cut = [0] * len(paths), [0] * len(paths)
        parent = {child: key >> 8 for key, child in self.branch.items()}
        for state in sorted(range(1, len(paths)), key=lambda s: len(paths[s])):
            if state in known:
                self.cut[state] = 1
            else:
                above = parent[state]
                self.link[state], cut = self._follow(self.link[above], paths[state][-1])
                self.cut[state] = self.cut[above] + cut

    def _follow(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte``, and the pieces cut off on the way there."""
        cut = 0
        while (ahead := self.branch.get(state << 8 | byte)) is None:
            if not state:
                raise ValueError(f"the vocabulary has no piece for byte {byte}")
            cut += self.cut[state]
            state = self.link[state]
        return ahead, cut

    def count(self, word: bytes) -> int:
        state = total = 0
        for byte in word:
            state, cut = self._follow(state, byte)
            total += cut
        while state:
            total += self.cut[state]
            state = self.link[state]
        return total

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.count(b" " + word)
        return found


@cache
def piece_counter(path: str) -> PieceCounter:
    """The counter for the vocabulary of a byte-level ``tokenizer.json`` file."""
    return PieceCounter(byte_bpe(path).token_byte_values())


def token_count(text: Column, tokenizer: str) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = piece_counter(tokenizer)
        for texts in batches:
            yield pd.Series(np.fromiter((sum(map(pieces.__getitem__, (t or "").encode().split())) for t in texts), np.int64, len(texts)))

    return of(text)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The number of tokens of every document. ``tokenizers`` is a folder, by default that in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_corpus(spark, root, "documents")
    return docs.select("doc_id", token_count(F.col("text"), f"{folder}/byte_bpe_50k.json").alias("tokens"))
