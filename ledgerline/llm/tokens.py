"""Token counts of whole texts by byte-pair merging.

Only the number of tokens is needed, so no identifiers are made: a word starts
as a linked list of single characters, and the adjacent pair that forms the
best-ranked piece is merged until no pair forms a piece. The count is the
number of initial symbols less the number of merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.tables import load

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # how the vocabulary writes a space


def read_piece_ranks(model_file: str) -> dict[str, float]:
    """Merge rank of every piece in a SentencePiece BPE model, lowest first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    if not any(model.is_byte(i) for i in ids):
        raise ValueError(f"{model_file} has no byte pieces for characters outside its vocabulary")
    return {model.id_to_piece(i): -model.get_score(i) for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}


class TokenCounter(dict):
    """Token count per word, worked out on first use and kept for the next.

    It holds at most ``max_words`` words of ordinary length, so its memory does
    not grow with the corpus.
    """

    def __init__(self, ranks: dict[str, float], max_words: int = 500_000):
        super().__init__()
        self.ranks, self.max_words = ranks, max_words
        inside = {c for piece in ranks for c in piece[1:]}
        # Pieces hold spaces only at their start and no line break, so no merge crosses these cuts.
        if any(SPACE in piece.lstrip(SPACE) for piece in ranks) or "\n" in inside | set(ranks):
            raise ValueError("the vocabulary has pieces that reach over word limits")
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def __missing__(self, word: str) -> int:
        count = sum(1 if c in self.ranks else len(c.encode()) for c in word) - self.merges(word)
        if len(word) <= 40:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = count
        return count

    def merges(self, word: str) -> int:
        """Merges until no adjacent pair forms a piece, best rank first and leftmost among equals.

        The linked list is kept by position: ``ends[i]`` is where the symbol that
        starts at ``i`` ends (0: merged away), ``starts[i]`` where the one that
        ends at ``i`` starts.
        """
        rank, size = self.ranks.get, len(word)
        ends, starts = list(range(1, size + 1)), list(range(-1, size))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(word[i:i + 2])) is not None]
        heapify(heap)
        done = 0
        while heap:
            _, left, end = heappop(heap)
            middle = ends[left]
            if not 0 < middle < size or ends[middle] != end:
                continue  # one of the two has been merged since
            ends[left], ends[middle], starts[end] = end, 0, left
            done += 1
            if end < size and (r := rank(word[left:ends[end]])) is not None:
                heappush(heap, (r, left, ends[end]))
            if left and (r := rank(word[starts[left]:end])) is not None:
                heappush(heap, (r, starts[left], end))
        return done

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))


def with_token_count(texts: DataFrame, model_file: str, text: str = "text",
                     output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    The count equals that of the SentencePiece library without begin or end
    tokens, for BPE models with byte pieces that leave the text as it is.
    Null and empty texts have 0 tokens. A column named ``output`` is replaced.
    """
    ranks = read_piece_ranks(model_file)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(ranks)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return texts.withColumn(output, counted(F.col(f"`{text}`")))


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None,
                    limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The model file defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    import os

    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = load(spark, root, "documents").select("doc_id", "text")
    counted = with_token_count(documents, model_file)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
