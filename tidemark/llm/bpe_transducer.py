"""Byte-level BPE by a lazily determinised transducer.

A sequence of tokens is the BPE encoding of its bytes exactly if every token encodes to itself
and no merge crosses the border of two neighbours. So the merges compile into a machine that
reads bytes and guesses token borders: a guess dies when its border does not hold or its open
bytes begin no token. One state of the determinised machine is the set of live guesses, built
when first reached until its table is full; beyond it the guesses are followed one by one.
Tokens on which all guesses agree are emitted at once, after a lookahead of no more than the
longest token, so a run of any length without white space takes linear time.

Decoding is streaming: ids come in chunks and an incremental UTF-8 decoder carries an
unfinished character from one chunk to the next.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Entries that a worker keeps of what it has worked out; results are the same without.
CACHED_PIECES = 250_000
CACHED_STEPS = 50_000
DECODED_AT_ONCE = 65_536
#: Rows encoded before their results leave the worker.
ROWS_AT_ONCE = 256

# A guess: the tokens not yet emitted, after the last one that was (-1 at the start), and the
# node of the token tree that its open bytes lead to (0: none are open).
Guess = tuple[tuple[int, ...], int]
State = tuple[Guess, ...]
START: State = (((-1,), 0),)


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Transducer:
    """Encodes pieces of text by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The tokens as a tree: node * 256 + byte -> child; per node its token, and whether longer ones follow.
        self.children: dict[int, int] = {}
        self.token_at, self.inner = [-1], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner[node] = True
                child = self.children.setdefault(node * 256 + byte, len(self.inner))
                if child == len(self.inner):
                    self.token_at.append(-1)
                    self.inner.append(False)
                node = child
            self.token_at[node] = rank
        self.states: list[State] = [START]
        self.numbers: dict[State, int] = {START: 0}
        #: State * 256 + byte -> next state and the tokens that are then certain.
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.halves = lru_cache(None)(self._halves)
        self.holds = lru_cache(CACHED_PIECES)(self._holds)

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge made ``token``; a single byte is its own halves."""
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(parts[i] + parts[i + 1], token), i) for i in range(len(parts) - 1))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[-1]]

    def _holds(self, left: int, right: int) -> bool:
        """Whether the border between two tokens survives all merges.

        The merges of both are undone, latest first. The border falls if the two parts facing
        each other merge earlier than the merge undone last; of equal ranks the left goes first.
        """
        undone = len(self.ranks) + 1
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], undone) < undone:
                return False
            if len(self.tokens[left]) == len(self.tokens[right]) == 1:
                return True
            if left > right:
                undone, left = left, self.halves(left)[1]
            else:
                undone, right = right + 1, self.halves(right)[0]

    def _step(self, key: int) -> tuple[int, tuple[int, ...]]:
        """Work out the step from state ``key // 256`` on byte ``key % 256``, and keep it."""
        guesses: list[Guess] = []
        for waiting, node in self.states[key // 256]:
            node = self.children.get(node * 256 + key % 256)
            if node is None:
                continue
            if self.inner[node]:
                guesses.append((waiting, node))
            token = self.token_at[node]
            if token >= 0 and (waiting[-1] < 0 or self.holds(waiting[-1], token)):
                guesses.append(((*waiting, token), 0))
        first, agreed = guesses[0][0], 0
        while all(waiting[agreed + 1 : agreed + 2] == first[agreed + 1 : agreed + 2] != () for waiting, _ in guesses):
            agreed += 1
        state = tuple((waiting[agreed:], node) for waiting, node in guesses)
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.steps[key] = found = number, first[1 : agreed + 1]
        return found

    def _finish(self, state: State, rest: bytes) -> list[int]:
        """Follow the guesses themselves through bytes whose steps are not kept."""
        # Waiting tokens as links to the one before, which guesses share.
        guesses = [(reduce(lambda before, token: (before, token), waiting, None), node) for waiting, node in state]
        children, inner, token_at = self.children, self.inner, self.token_at
        for byte in rest:
            live, whole = [], None
            for chain, node in guesses:
                node = children.get(node * 256 + byte)
                if node is None:
                    continue
                if inner[node]:
                    live.append((chain, node))
                # One guess alone is whole after any byte.
                if whole is None and (token := token_at[node]) >= 0 and (chain[1] < 0 or self.holds(chain[1], token)):
                    whole = (chain, token)
            live.append((whole, 0))
            guesses = live
        chain, out = next(chain for chain, node in guesses if not node), []
        while chain[0] is not None:
            out.append(chain[1])
            chain = chain[0]
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece. A piece that is a token by itself is always that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        out: list[int] = []
        state = 0
        for i, byte in enumerate(piece):
            known = self.steps.get(state * 256 + byte)
            if known is None:
                if len(self.steps) >= CACHED_STEPS:
                    return out + self._finish(self.states[state], piece[i:])
                known = self._step(state * 256 + byte)
            state, certain = known
            if certain:
                out += certain
        return out + self._finish(self.states[state], b"")


class Pieces(dict):
    """Piece of text -> its ids as packed little-endian 32-bit integers, encoded when first met."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self.transducer.encode(piece.encode())).tobytes()
        if len(self) < CACHED_PIECES and len(piece) <= 64:
            self[piece] = packed
        return packed

    def pack(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, SPLIT.findall(text or "")))


def decode_stream(tokens: dict[int, bytes], chunks: Iterable[Iterable[int]]) -> Iterator[str]:
    """Text of ids that arrive in chunks; an unfinished character waits for the next chunk."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield utf8.decode(b"".join(map(tokens.__getitem__, ids)))
    yield utf8.decode(b"", final=True)


def unpack(tokens: dict[int, bytes], packed: bytes | None) -> str:
    """Text of packed ids, decoded a bounded number at a time."""
    size = 4 * DECODED_AT_ONCE
    chunks = (array("I", packed[i : i + size]) for i in range(0, len(packed or b""), size))
    return "".join(decode_stream(tokens, chunks))


@lru_cache(1)
def _pieces(vocabulary: Broadcast) -> Pieces:
    """The encoder of a vocabulary. A worker keeps the last one for its next task."""
    return Pieces(Transducer(parse_ranks(vocabulary.value)))


def vocabulary(spark: SparkSession, folder: str | None = None, file: str = RANKS_FILE) -> Broadcast:
    """The rank file (under 1 MB, whatever the data) for the executors; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def encoder(ranks: Broadcast) -> Callable[..., Column]:
    """Column function from text to ids, packed as little-endian 32-bit integers as training
    loaders map them. NULL and empty texts have no ids; special tokens are ordinary text."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pack = _pieces(ranks).pack
        for texts in batches:
            yield pd.Series([pack(t) for t in texts], dtype=object)

    return encode


def decoder(ranks: Broadcast) -> Callable[..., Column]:
    """Column function from packed ids back to text. NULL gives an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _pieces(ranks).transducer.tokens
        for packed in batches:
            yield pd.Series([unpack(tokens, p) for p in packed], dtype=object)

    return decode


def encode_and_decode(docs: DataFrame, ranks: Broadcast, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``decoded``, the text read back from them.

    Both come from one pass, so no text is encoded twice. Rows keep their order and number;
    columns named like the new ones are replaced.
    """

    @F.pandas_udf("token_ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(ranks)
        for texts in batches:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                packed = [pieces.pack(t) for t in texts.iloc[start : start + ROWS_AT_ONCE]]
                yield pd.DataFrame({"token_ids": packed, "decoded": [unpack(pieces.transducer.tokens, p) for p in packed]}, dtype=object)

    made = docs.select(*[c for c in docs.columns if c not in ("token_ids", "decoded")], both(F.col(text_col)).alias("__made"))
    return made.select("*", "__made.*").drop("__made")


def digests(rows: DataFrame) -> DataFrame:
    """Per document of :func:`encode_and_decode`, its token count and digests of ids and decoded bytes."""
    return rows.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return digests(encode_and_decode(docs, vocabulary(spark)))
