"""Ticket text fields used as model features, and their tokenization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pigeonhole.functions.arrays import repeat_each
from pigeonhole.functions.caching import built_once
from pigeonhole.functions.records import DEFAULTS
from pigeonhole.functions.stemming import stem_words
from pigeonhole.functions.text import ngrams, stack_frames, words

# Indicator token for text that contains a stack trace, and the weight of it and each frame token.
TRACE_FLAG = "internal.has.stack.trace"
FRAME_WEIGHT = 5


@dataclass(frozen=True)
class TextField:
    """A text field and its tokenization settings.

    Attributes:
        source: Column name or SQL expression that provides the text.
        weight: Number of times each word is repeated consecutively before building n-grams.
        stem: Whether to stem words.
        longest: Maximum n-gram length, in words.
        is_list: Whether ``source`` is an array of texts. N-grams never span two texts.
    """

    source: str
    weight: int = 1
    stem: bool = True
    longest: int = 2
    is_list: bool = False

    def __post_init__(self) -> None:
        if self.weight < 1 or self.longest < 1:
            raise ValueError(f"weight and longest must be at least 1: {self}")

    def texts(self) -> Column:
        """Return the field's texts as an array."""
        return F.expr(self.source if self.is_list else f"array({self.source})")

    @built_once
    def word_lists(self) -> Column:
        """Tokenize each text into an array of words, stemming them if enabled."""
        tokenized = F.transform(F.coalesce(self.texts(), F.array()), words)
        return stem_words(tokenized, depth=2) if self.stem else tokenized

    def sequences(self, word_lists: Column, min_n: int = 1) -> Column:
        """Return the weighted n-grams of all texts, for n from ``min_n`` to ``longest``."""

        def build_ngrams(tokens: Column) -> Column:
            return F.concat(
                *[ngrams(tokens, n) for n in range(min_n, self.longest + 1)]
            )

        weighted = F.transform(
            word_lists, lambda tokens: repeat_each(tokens, self.weight)
        )
        return F.flatten(F.transform(weighted, build_ngrams))

    @built_once
    def frame_tokens(self) -> Column:
        """Return weighted stack frame tokens, plus ``TRACE_FLAG`` for each text that has any."""
        frames_per_text = F.transform(F.coalesce(self.texts(), F.array()), stack_frames)
        traces = F.filter(frames_per_text, lambda frames: F.size(frames) > 0)
        flagged = F.transform(traces, lambda frames: F.array_append(frames, TRACE_FLAG))
        return repeat_each(F.flatten(flagged), FRAME_WEIGHT)

    @built_once
    def tokens(self) -> Column:
        """Return all of the field's tokens, repeated according to their weights."""
        return F.concat(self.sequences(self.word_lists()), self.frame_tokens())

    def token_count(self) -> Column:
        """Compute the size of :meth:`tokens` without stemming or building n-grams."""

        def add_ngram_count(acc: Column, size: Column) -> Column:
            return sum(
                (F.greatest(size - n, F.lit(0)) for n in range(self.longest)), acc
            )

        texts = F.coalesce(self.texts(), F.array())
        sizes = F.transform(
            texts, lambda text: F.size(words(text)).cast("bigint") * self.weight
        )
        return F.aggregate(
            sizes, F.size(self.frame_tokens()).cast("bigint"), add_ngram_count
        )


DESCRIPTION = TextField("description")
SUMMARY = TextField("summary", weight=2)
# Replace spaces with underscores so a login such as "crash robot" stays a single token.
REPORTER = TextField(
    f"replace(coalesce(reporter.short_name, '{DEFAULTS['reporter.short_name']}'), ' ', '_')",
    weight=5,
    stem=False,
    longest=1,
)
COMMENTS = TextField("filter(comments, c -> c.deleted IS NOT TRUE).text", is_list=True)

ISSUE_FIELDS = (DESCRIPTION, SUMMARY, REPORTER)
