"""BPE encoding and decoding with a lexicon of frequent words.

The words that make up most of a corpus are counted, encoded once and
compiled into a minimal acyclic transducer: words with equal endings share
states, and the numbers along a word's path add up to its place in a table of
token ids. Workers map that file into memory and look up all words of a batch
at once. Only the words it lacks go through the merges of the tokenizer.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import tempfile
import uuid
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.texts import by_bytes, whole_text

#: A word is frequent if it is at least one in so many. There can be no more frequent words than this.
ONE_IN = 250_000
#: Merged words that a worker remembers; the memory is bounded, the ids do not depend on it.
MAX_KNOWN = 600_000

#: The tokenizer's own rule for words, which the direct way below follows.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Western European text. Its lower case is its normal form, and these are its words under SPLIT.
PLAIN = re.compile("[\t\n\r\x20-\x7e\xa1-\xff‘’“”–—…]*")
_LETTER, _NUMBER = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
#: Text whose only words besides letters are single commas and full stops, if none of ``RUNS`` is in it.
PROSE = re.compile(f"[{_LETTER}\\s,.]*")
RUNS = ("..", ",,", ".,", ",.")
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\\s{_LETTER}{_NUMBER}]+")


def frequent_words(docs: DataFrame, text: str = "text", one_in: int = ONE_IN) -> list[str]:
    """The strings between spaces that make up at least one in ``one_in`` of the corpus."""
    words = docs.select(F.explode(F.split(whole_text(text), " ")).alias("word"))
    counts = words.groupBy("word").count()
    total = docs.agg(F.sum(F.regexp_count(whole_text(text), F.lit(" ")) + 1)).first()[0] or 0
    return sorted(r.word for r in counts.where((F.col("count") > max(1, total // one_in)) & (F.col("word") != "")).select("word").collect())


def compile_lexicon(words: Iterable[str], ids: Iterable[list[int]]) -> np.ndarray:
    """The transducer of ``words`` and their token ids, as one array of 64-bit numbers.

    It holds four sizes, then the arcs sorted by state and byte (key, next
    state, words passed over), where each word's ids start, and the ids.
    """
    entries = sorted((w.encode(), i) for w, i in zip(words, ids))
    states: dict[tuple, int] = {}
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        """Fixes the states below ``depth``; equal ones become one."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], states.setdefault((final, tuple(arcs)), len(states))))

    for word, _ in entries:
        close(len(os.path.commonprefix([last, word])))
        path += [[False, []] for _ in word[len(path) - 1 :]]
        path[-1][0] = True
        last = word
    close(0)
    root = states.setdefault((path[0][0], tuple(path[0][1])), len(states))

    below: list[int] = []  # how many words can be completed from each state
    arcs = []
    for state, (final, out) in enumerate(states):
        passed = int(final)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, passed))
            passed += below[target]
        below.append(passed)
    final = [state for state, (is_final, _) in enumerate(states) if is_final]
    starts = np.cumsum([0, *(len(i) for _, i in entries)])
    flat = [t for _, i in entries for t in i]
    table = np.array(arcs, dtype=np.int64).reshape(-1, 3).T
    return np.concatenate([[len(arcs), len(final), len(entries), root], *table, final, starts, flat]).astype(np.int64)


class Lexicon:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, data: np.ndarray) -> None:
        n_arcs, n_final, n_words, self.root = map(int, data[:4])
        cuts = np.cumsum([4, n_arcs, n_arcs, n_arcs, n_final, n_words + 1])
        self.keys, self.targets, self.passed, self.final, self.starts = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = data[cuts[-1] :]

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        at = np.cumsum(lengths) - lengths
        state = np.full(len(words), self.root)
        place = np.zeros(len(words), np.int64)
        alive = np.arange(len(words)) if len(self.keys) else np.arange(0)
        missing = np.full(len(words), not len(self.keys))
        depth = 0
        while len(alive := alive[lengths[alive] > depth]):
            key = state[alive] << 8 | text[at[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            missing[alive[~known]] = True
            alive, arc = alive[known], arc[known]
            state[alive] = self.targets[arc]
            place[alive] += self.passed[arc]
            depth += 1
        return np.where(missing | ~np.isin(state, self.final), -1, place)

    def tokens(self, place: int) -> bytes:
        """The token ids of the word at ``place``, as little-endian unsigned 32-bit numbers."""
        return self.ids[self.starts[place] : self.starts[place + 1]].astype("<u4").tobytes()


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it is visible, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def plain_words(text: str) -> list[str]:
    """The words that ``WORD`` finds in lower-case text, without its help where spaces and single marks part them."""
    if PROSE.fullmatch(text) and not any(run in text for run in RUNS):
        return text.replace(",", " , ").replace(".", " . ").split()
    return WORD.findall(text)


class Encoder:
    """Encodes whole texts exactly as the tokenizers library does, but each word only once."""

    def __init__(self, tokenizer_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.direct = json.dumps(SPLIT) in self.tokenizer.to_str()
        self.letters = byte_letters()
        self.lexicon_name: str | None = None
        self.lexicon: Lexicon | None = None
        self.merged: dict[str, bytes] = {}

    def use(self, lexicon: str | None) -> None:
        """Looks words up in the published file ``lexicon`` from now on. The ids do not depend on it."""
        if lexicon != self.lexicon_name:
            self.lexicon = Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")) if lexicon else None
            self.lexicon_name = lexicon

    def is_plain(self, text: str) -> bool:
        """Whether ``WORD`` finds the tokenizer's words in the text's lower case."""
        return self.direct and "<|" not in text and PLAIN.fullmatch(text) is not None

    def merge(self, words: Iterable[str], plain: set[str]) -> None:
        """Puts new words through the merges alone if they are ``plain``, else through the whole tokenizer."""
        other = []
        for word in words:
            if word in plain:
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                self.merged[word] = _packed([t.id for t in self.tokenizer.model.tokenize(letters)])
            else:
                other.append(word)
        for word, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.merged[word] = _packed(encoded.ids)

    def look_up(self, words: set[str], plain: set[str]) -> Mapping[str, bytes]:
        """The token ids of each word, as little-endian unsigned 32-bit numbers."""
        if len(self.merged) > MAX_KNOWN:
            self.merged.clear()
        new = words.difference(self.merged)
        if not self.lexicon:
            self.merge(new, plain)
            return self.merged
        listed = list(new)
        places = self.lexicon.find([w.encode() for w in listed])
        found = {w: self.lexicon.tokens(p) for w, p in zip(listed, places.tolist()) if p >= 0}
        self.merge(new.difference(found), plain)
        return ChainMap(found, self.merged)


    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The token ids of each text; a group of texts shares one look at its different words.

        Plain text is cut into the tokenizer's words, other text at its
        spaces, which no token contains.
        """
        for group in by_bytes(texts):
            plain = [self.is_plain(text) for text in group]
            split = [plain_words(text.lower()) if direct else text.split(" ") for text, direct in zip(group, plain)]
            direct_words = set().union(*(words for words, direct in zip(split, plain) if direct))
            known = self.look_up(direct_words.union(*(words for words, direct in zip(split, plain) if not direct)), direct_words)
            for words in split:
                yield b"".join(map(known.__getitem__, words))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def _shared_encoder(tokenizer_path: str) -> Encoder:
    return Encoder(tokenizer_path)


def encoder(tokenizer_path: str, lexicon: str | None = None) -> Encoder:
    """The worker process's one encoder for a tokenizer, which turns to ``lexicon``.

    Spark reuses workers, so an encoder for each lexicon would pile up.
    """
    shared = _shared_encoder(tokenizer_path)
    shared.use(lexicon)
    return shared


def publish_lexicon(spark: SparkSession, docs: DataFrame, tokenizer_path: str, text: str = "text") -> str:
    """Compiles the frequent words of ``docs``; gives the name under which every worker finds the file."""
    plain = Encoder(tokenizer_path)
    frequent = frequent_words(docs, text)
    words = sorted(set().union(*(WORD.findall(w.lower()) if plain.is_plain(w) else [w] for w in frequent)))
    ids = [np.frombuffer(i, "<u4").tolist() for i in plain.encode(words)]
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, compile_lexicon(words, ids))
    spark.sparkContext.addFile(path)  # Spark hands the file to every executor, later ones too
    return name


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the binary column ``ids``: token ids as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizers library without added special tokens,
    truncation or padding; special strings inside a text become their ids.
    A null text is empty and has no ids. Every row is kept; a column that is
    already called ids is replaced. Workers must be able to read the tokenizer.
    """
    lexicon = publish_lexicon(docs.sparkSession, docs, tokenizer_path, text)

    def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = encoder(tokenizer_path, lexicon)
        for batch in batches:
            yield pd.Series(list(words.encode(batch)), dtype=object)

    encoded = docs.withColumn("ids", F.pandas_udf(encode_batches, "binary")(whole_text(text)))
    return encoded.drop(text) if text != "ids" else encoded


@functools.cache
def token_strings(tokenizer_path: str) -> list[str]:
    """The text of every token id, special ones included."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)]


def _text_of(ids: bytes | None, strings: list[str]) -> str:
    return " ".join(map(strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: what the tokenizer makes of the ids, special tokens included.

    For tokenizer files without a decoder, whose tokens are joined by spaces.
    Null ids give the empty text.
    """

    def decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        strings = token_strings(tokenizer_path)
        for batch in batches:
            yield pd.Series([_text_of(i, strings) for i in batch], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decode_batches, "string")(F.col(ids)))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """The columns of ``docs`` without the text, and what :func:`encode` and :func:`decode` add: ids and decoded.

    One Python worker per task does both, and passes its results on in small
    groups, so that memory holds neither a second tokenizer nor a whole batch.
    """
    lexicon = publish_lexicon(docs.sparkSession, docs, tokenizer_path, text)

    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, strings = encoder(tokenizer_path, lexicon), token_strings(tokenizer_path)
        for batch in batches:
            for group in by_bytes(batch):
                ids = list(words.encode(group))
                yield pd.DataFrame({"ids": ids, "decoded": [_text_of(i, strings) for i in ids]}, dtype=object)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "ids", "decoded")]
    rows = docs.select(F.struct(F.lit(0), *kept).alias("row"), F.pandas_udf(both, "ids binary, decoded string")(whole_text(text)).alias("made"))
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in (text, "ids", "decoded")], "made.ids", "made.decoded")
