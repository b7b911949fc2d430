"""Packing tokenised documents into sequences of one length, in order.

The documents of a partition form one stream of tokens. Dynamic programming
chooses where to cut it: each window holds at most ``length`` tokens, cuts at
the end of a document are free, cuts at the end of a sentence and elsewhere
cost something, and so does padding. As a window's cost is a difference of
positions, the best start of each window is the least value in a sliding range,
which a monotone queue keeps at constant cost for each cut.
"""

from __future__ import annotations

import functools
import os
import string
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm.common import LOWER, read, record_batch, schema_of

END_OF_DOCUMENT = 1
# Marks that may follow a word; an apostrophe can begin a token with letters.
CLOSING = "".join(c for c in string.punctuation if c != "'")
PIECES = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "ids": "binary",
}


def only_letters(text: str) -> bool:
    """Whether a text is letters alone, and stays so when a tokenizer normalises it.

    Some letters, such as the capital dotted I, then become a letter and a mark.
    """
    return text.isalpha() and (text.isascii() or unicodedata.normalize("NFC", text).lower().isalpha())


class WordTokens:
    """Token ids by way of a table of words already seen.

    For tokenizers that drop white space and lower-case text, a text's ids are
    those of its words. Words repeat, so most are looked up; the table starts
    anew when it has ``limit`` words.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.limit = limit
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        size = max(vocabulary.values()) + 1
        self.ends_word, self.ends_sentence = np.zeros(size, bool), np.zeros(size, bool)
        for token, number in vocabulary.items():
            self.ends_word[number] = token.endswith("</w>")
            self.ends_sentence[number] = token.endswith((".</w>", "!</w>", "?</w>"))

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        letters, closed = set(), []
        for word in words:
            text = word.decode()
            stem = text.rstrip(CLOSING)
            if not only_letters(stem):
                self.known[word] = self._encoded(text).tobytes()
            else:
                if len(stem) < len(text):  # the tokenizer parts marks from letters
                    closed.append((word, stem.encode(), text[len(stem) :].encode()))
                if len(stem) == len(text) or closed[-1][1] not in self.known:
                    letters.add(stem)
        for text in filter(str.isascii, letters):
            self.known[text.encode()] = np.array([token.id for token in self.tokenizer.model.tokenize(text)], "<u4").tobytes()
        plain = sorted(text for text in letters if not text.isascii())
        if plain:  # a word of letters alone has one token that ends a word, its last
            ids = self._encoded(" ".join(plain))
            raw = ids.tobytes()
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(plain):
                parts = [raw[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            else:  # the tokenizer splits some of them
                parts = [self._encoded(text).tobytes() for text in plain]
                self.known.update((word, self._encoded(word.decode()).tobytes()) for word, _, _ in closed)
                closed = []
            self.known.update(zip(map(str.encode, plain), parts, strict=True))
        for word, stem, marks in closed:
            if marks not in self.known:
                self.known[marks] = self._encoded(marks.decode()).tobytes()
            self.known[word] = self.known[stem] + self.known[marks]

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known.get
        split, found, new = [], [], set()
        for text in texts:
            raw = (text or "").encode()
            # "<|" may begin the name of a special token, which lower-casing could make up
            words = [] if b"<|" in raw else raw.translate(LOWER).split()
            ids = list(map(known, words))
            if None in ids:
                new.update(word for word, i in zip(words, ids, strict=True) if i is None)
            split.append(words)
            found.append(ids)
        self._learn(new)
        out = []
        for text, words, ids in zip(texts, split, found, strict=True):
            if None in ids:
                ids = map(known, words)
            out.append(np.frombuffer(b"".join(ids), "<u4") if words or not text or "<|" not in text else self._encoded(text))
        return out


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def best_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """The cheapest cuts among ``places``, from 0 to the last place.

    A window from one cut to the next costs its padding to ``length`` and the
    cost of the cut that ends it. Neighbouring places are at most ``length``
    apart.
    """
    at, total, back = [0], [0], [0]  # total: cost of the best cuts so far plus the place itself
    queue = deque([0])
    for place, cost in zip(places, costs, strict=True):
        while at[queue[0]] < place - length:
            queue.popleft()
        best = queue[0]
        value = total[best] + length + cost
        while queue and total[queue[-1]] >= value:
            queue.pop()
        queue.append(len(at))
        at.append(place)
        total.append(value)
        back.append(best)
    cuts, k = [], len(at) - 1
    while k:
        cuts.append(at[k])
        k = back[k]
    return [0, *reversed(cuts)]


def cut_places(
    ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, length: int, sentence_cost: int, token_cost: int
) -> tuple[list[int], list[int]]:
    """Where a stream of tokens may be cut, and at what cost; ``ends`` are the documents' ends."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    places = np.concatenate([ends, sentences])
    costs = np.repeat([0, sentence_cost], [len(ends), len(sentences)])
    step = length // 8
    bounds = np.sort(places)
    wide = np.flatnonzero(np.diff(bounds, prepend=0) > step)
    more = [np.arange((bounds[k - 1] if k else 0) + step, bounds[k], step) for k in wide]
    places = np.concatenate([places, *more])
    costs = np.append(costs, np.full(len(places) - len(costs), token_cost))
    order = np.lexsort([costs, places])
    places, costs = places[order], costs[order]
    first = np.diff(places, prepend=0) > 0  # of equal places, the cheapest
    return places[first].tolist(), costs[first].tolist()


def pieces(doc_ids: list, streams: list[np.ndarray], tokens: WordTokens, first_sequence: int, length: int, costs: tuple) -> pa.RecordBatch:
    """Rows of PIECES for the documents with these token streams, packed as one."""
    ids = np.concatenate(streams)
    sizes = np.array([len(s) for s in streams])
    doc_ends = np.cumsum(sizes)
    doc_starts = doc_ends - sizes
    cuts = np.array(best_cuts(*cut_places(ids, doc_ends, tokens.ends_sentence, length, *costs), length))
    starts = np.union1d(doc_starts, cuts[:-1])
    ends = np.append(starts[1:], len(ids))
    doc = np.searchsorted(doc_starts, starts, side="right") - 1
    window = np.searchsorted(cuts, starts, side="right") - 1
    raw = ids.tobytes()
    rows = (
        [doc_ids[d] for d in doc],
        starts - doc_starts[doc],
        ends - starts,
        sizes[doc],
        first_sequence + window,
        starts - cuts[window],
        [raw[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)],
    )
    return record_batch(rows, PIECES)


def packed(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    sentence_cost: int = 8,
    token_cost: int = 128,
    stream_tokens: int = 2_000_000,
) -> DataFrame:
    """Every document's tokens, each in one piece of one sequence.

    A document's tokens are its text's and an end mark; null and empty texts
    have the mark alone. Documents keep the order in which their partition
    holds them. A piece has its place in the document (start, length,
    doc_tokens), its place in the sequence (sequence_id, offset) and its ids as
    little-endian 32-bit integers. Only a partition's last sequence and one in
    every ``stream_tokens`` tokens can be much shorter than ``length``. Repeated
    rows are packed like others.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    mark = np.array([END_OF_DOCUMENT], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition.value)
        sequence = TaskContext.get().partitionId() << 32
        doc_ids: list = []
        streams: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                some = batch.slice(at, 64)
                doc_ids += some.column(0).to_pylist()
                for ids in tokens.ids(some.column(1).to_pylist()):
                    streams.append(np.concatenate([ids, mark]))
                    size += len(ids) + 1
                if size >= stream_tokens:
                    made = pieces(doc_ids, streams, tokens, sequence, length, (sentence_cost, token_cost))
                    yield made
                    sequence = made.column(4)[-1].as_py() + 1
                    doc_ids, streams, size = [], [], 0
        if streams:
            yield pieces(doc_ids, streams, tokens, sequence, length, (sentence_cost, token_cost))

    return docs.select("doc_id", "text").mapInArrow(run, schema_of(PIECES))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of them."""
    made = packed(read(spark, root, "documents"), default_tokenizer())
    return made.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
