"""Token counts: how many tokens a sentencepiece model makes of each whole text.

Only counts leave the Python workers. Texts are cut where no piece of the
vocabulary can reach across, so a long text needs no more memory than a
short one and repeated words are encoded once per batch. The rest goes to
the model in batches of about equal bytes.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import by_bytes, whole_text

#: Known words kept per worker; the memory is bounded, the counts do not depend on it.
MAX_KNOWN = 400_000

#: A space after a character that is none. The model writes spaces as U+2581.
BOUNDARY = re.compile("(?<=[^ ▁]) ")


class TokenCounter:
    """Counts the tokens of whole texts with one loaded model."""

    def __init__(self, model_path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        # The space removed at a boundary comes back as the prefix that the model adds to every text.
        self.separable = not any(BOUNDARY.search(p.replace("▁", " ")) for p in pieces) and self.model.encode("a", out_type=str)[0].startswith("▁")
        self.known: dict[str, int] = {}
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def parts(self, text: str) -> list[str]:
        """The text cut at safe boundaries; its token count is the sum of theirs."""
        if not text:
            return []
        if not self.separable:
            return [text]
        if text[0] == " " or "  " in text or "▁" in text:
            return BOUNDARY.split(text)
        return text.split(" ")  # the same parts, faster

    def learn(self, parts: Iterable[str]) -> None:
        """Counts the parts that are new."""
        for batch in by_bytes(p for p in parts if p not in self.known):
            self.known.update(zip(batch, map(len, self.model.encode(batch, num_threads=1))))

    def count(self, texts: Iterable[str]) -> Iterator[int]:
        """The token count of each text; a few megabytes of texts share one look at their new parts."""
        for group in by_bytes(texts):
            if len(self.known) > MAX_KNOWN:
                self.known.clear()
            self.known[""] = self.last_space  # an empty part is a text's last space
            parts = [self.parts(text) for text in group]
            self.learn(set().union(*parts))
            for each in parts:
                yield sum(map(self.known.__getitem__, each))


@functools.cache
def counter(model_path: str) -> TokenCounter:
    """One counter per worker process and model."""
    return TokenCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` without the text, with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    A null text is empty and has no tokens. Every row is kept; columns with
    one of the three names are replaced. ``model_path`` must be readable on
    every worker.
    """

    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(model_path)
        for batch in batches:
            yield pd.Series(list(tokens.count(batch)), dtype="int64")

    whole = whole_text(text)
    counted = docs.withColumn("n_tokens", F.pandas_udf(lengths, "long")(whole)).withColumn("n_bytes", F.octet_length(whole).cast("long"))
    names = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit")]
    return counted.select(*[F.col(f"`{c}`") for c in names], "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
