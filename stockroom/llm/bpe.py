"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a word there is exactly one token that can end its
encoding. The encoder finds it without replaying merges: an automaton lists
the vocabulary entries that are suffixes of the prefix, longest first, and the
entry is taken whose neighbour, the stored last token of the shorter prefix,
can stand next to it. Two tokens can stand side by side if no merge would
have joined their touching parts first. Following the stored tokens backwards
from the whole word gives the ids. Time is linear in the word's length times
the matches per position, so a text without spaces is no special case.

Text is prepared as the tokenizer file asks: NFC, lower case, split at white
space and into words, digits and runs of symbols, each piece as bytes with a
mark at its end. Tokens that the file adds by name (``<|endoftext|>``) are
recognised in the text as it was written.

Defined cases: a null text counts as empty and gives no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.workers import keep_in_worker, prepare_workers


#: Stands for the end-of-word mark inside the automaton; no mapped byte uses it.
WORD_END = "\n"
#: White space of the tokenizer's patterns; str.split() also splits at the four separators below.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters, spare = {b: chr(b) for b in printable}, 256
    for byte in range(256):
        if byte not in letters:
            letters[byte] = chr(spare)
            spare += 1
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Encodes texts with a word-level BPE tokenizer file (its JSON content).

    Encodings of recent chunks of text are remembered, at most
    ``remembered`` of them.
    """

    def __init__(self, content: bytes, remembered: int = 250_000):
        data = json.loads(content)
        model = data["model"]
        self.mark = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in self.ids.items()}
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens.update({i: t for t, i in self.added.items()})
        names = "|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True))
        self.by_name = re.compile(f"({names})") if names else None
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = dict(enumerate(byte_letters()))
        self.codes = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (self.ids[left], self.ids[right])
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.right_edges: dict[int, list[tuple[int, int]]] = {}
        self.left_edges: dict[int, list[tuple[int, int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.widths: dict[int, int] = {}
        self.suffixes = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if self._reachable(i):
                word = token.removesuffix(self.mark) + WORD_END if token.endswith(self.mark) else token
                self.suffixes.add_word(word, (len(word), i))
                self.widths[i] = len(word)
        self.suffixes.make_automaton()
        self.remembered = remembered
        self.chunks = _Chunks(self)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts a token has had at one end while it was built, with the rank of the merge that ended each."""
        known = self.left_edges if side == 0 else self.right_edges
        if token not in known:
            edge, part = [(token, NEVER)], token
            while part in self.parts:
                rank = self.parts[part][2]
                part = self.parts[part][side]
                edge.append((part, rank))
            known[token] = edge
        return known[token]

    def _joined_before(self, left: int, right: int, limit: int) -> bool:
        """Whether a merge of rank below ``limit`` joins parts of two neighbours across their border."""
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                rank = self.rank.get((a, b))
                # Of equal merges the leftmost goes first, hence < on the left and <= on the right.
                if rank is not None and rank < limit and rank < a_ends and rank <= b_ends:
                    return True
        return False

    def _reachable(self, token: int) -> bool:
        """Whether merging the token's own characters gives the token."""
        if token not in self.parts:
            return True
        left, right, rank = self.parts[token]
        return self._reachable(left) and self._reachable(right) and not self._joined_before(left, right, rank)

    def _fit(self, left: int, right: int) -> bool:
        pair = (left, right)
        fit = self.fits.get(pair)
        if fit is None:
            if len(self.fits) > self.remembered:
                self.fits.clear()
            fit = self.fits[pair] = not self._joined_before(left, right, NEVER)
        return fit

    def encode_word(self, word: str) -> bytes:
        """Ids of one piece of text without white space, as little-endian unsigned 32-bit integers."""
        if not (word.isascii() and word.isalnum()):
            word = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        word += WORD_END
        # The last token of each prefix, by the position where it ends; None: no prefix ends there.
        last: list[int | None] = [None] * len(word)
        fits, done = self.fits, -1
        for end, (length, token) in self.suffixes.iter(word):
            # Matches come by end, and of those with one end the longest first.
            if end == done:
                continue
            if end >= length:
                left = last[end - length]
                if left is None:
                    continue
                fit = fits.get((left, token))
                if not (self._fit(left, token) if fit is None else fit):
                    continue
            last[end], done = token, end
        found, end = [], len(word) - 1
        while end >= 0:
            found.append(self.codes[last[end]])
            end -= self.widths[last[end]]
        found.reverse()
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.by_name is None or "<" not in text:
            return self._encode_plain(text)
        return b"".join(
            self.codes[self.added[part]] if part in self.added else self._encode_plain(part)
            for part in self.by_name.split(text)
        )

    def _encode_plain(self, text: str) -> bytes:
        # Letter by letter a capital sigma always becomes the same small one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        parts = filter(None, SPACE.split(text)) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, parts))

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids as the file defines it: the tokens with one space between them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


class _Chunks(dict):
    """Encodings of text between white space, made when first asked for.

    When half of the room is used, the entries become the older half and the
    half before them is forgotten; frequent words move on to the new one.
    """

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        encoded = self.older.get(chunk)
        if encoded is None:
            pieces = [chunk] if chunk.isalpha() else self.encoder.pieces(chunk)
            encoded = self.encoder.encode_word(chunk) if pieces == [chunk] else b"".join([self[p] for p in pieces])
        if len(chunk) <= 64:
            if 2 * len(self) >= self.encoder.remembered:
                self.older = dict(self)
                self.clear()
            self[chunk] = encoded
        return encoded


def worker_encoder(content: bytes) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return keep_in_worker(("prefixes", hashlib.sha256(content).digest()), lambda: WordEncoder(content))


def shared_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's content as a broadcast variable; such files are a few megabytes."""
    prepare_workers(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def roundtrip_digests(documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; returns the number of ids and digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    shared = shared_tokenizer(documents.sparkSession, tokenizer_path)
    source = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for value in batch.column("text"):
                ids = encoder.encode(value.as_py())
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                decoded = encoder.decode(np.frombuffer(ids, "<u4"))
                of_text.append(hashlib.sha256(decoded.encode("utf-8")).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return source.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the tokenizer in ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    return roundtrip_digests(documents, default_tokenizer())
