"""Text quality rules, applied as a cascade that short-circuits on the first failure.

Rule order affects cost but not which texts are kept. The order is chosen greedily on a sample: the
next rule is the one that rejects the most remaining texts per second of CPU time.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pigeonhole.llm.documents import with_struct_fields
from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_FROM_FIRST_LETTER = re.compile(r"[^\W\d_][^\x20\x09-\x0D]*")


class TextMetrics:
    """Lazily computed quality metrics for a single text.

    Words are split on ASCII whitespace and lines on line feeds. Null text is treated as empty.
    """

    def __init__(self, text: str | None):
        self.text = text or ""
        self.utf8 = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        """The words as UTF-8 bytes."""
        return self.utf8.split()

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return len(self.utf8.translate(None, _WHITE_SPACE + _UTF8_CONTINUATIONS))

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup and spam."""
        return len(self.utf8) - len(self.utf8.translate(None, _SYMBOLS))

    @cached_property
    def n_letter_words(self) -> int:
        """The number of words containing at least one letter."""
        return len(_FROM_FIRST_LETTER.findall(self.text))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.utf8.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        """The number of bytes in non-blank lines that duplicate an earlier line."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return len({start + offset for start in starts for offset in range(3)})


class Rule(NamedTuple):
    """A named predicate that returns True if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


# Thresholds follow Rae et al., "Scaling Language Models" (2021), relaxed to suit more languages.
DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < 50),
    Rule("repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words),
    Rule("repeated_lines", lambda text: 5 * text.dup_line_bytes > len(text.utf8)),
    Rule("many_symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule("few_letters", lambda text: 10 * text.n_letter_words < 7 * text.n_words),
    Rule(
        "odd_words",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
)


class RuleProfile(NamedTuple):
    """Rule timings and rejection counts measured on a sample.

    Attributes:
        seconds: CPU time of each rule when run in isolation on the whole sample.
        outcomes: Number of texts, keyed by the set of indices of the rules they failed.
    """

    seconds: list[float]
    outcomes: dict[frozenset[int], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 4096, seed: int = 0
) -> RuleProfile:
    """Profile every rule on about ``sample_size`` texts sampled from the whole DataFrame."""

    def time_rule(rule: Rule, text: TextMetrics) -> tuple[bool, float]:
        start_time = time.thread_time()
        return bool(rule.rejects(text)), time.thread_time() - start_time

    def profile_batch(texts: pa.Array) -> pa.Array:
        results = [
            [time_rule(rule, TextMetrics(text.as_py())) for rule in rules]
            for text in texts
        ]
        return pa.array(
            results, pa.list_(pa.struct({"broken": pa.bool_(), "time": pa.float64()}))
        )

    sample = docs.select("text").sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed
    )
    profile_col = F.arrow_udf(
        profile_batch, "array<struct<broken boolean, time double>>"
    )("text")
    cpu_times = F.array(*[F.sum(F.col("tried.time")[i]) for i in range(len(rules))])
    by_outcome = sample.select(profile_col.alias("tried")).groupBy("tried.broken")
    rows = by_outcome.agg(
        F.count("*").alias("texts"), cpu_times.alias("times")
    ).collect()
    return RuleProfile(
        [sum(row.times[i] for row in rows) for i in range(len(rules))],
        {
            frozenset(i for i, failed in enumerate(row.broken) if failed): row.texts
            for row in rows
        },
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by rejections per second, counting only texts that pass earlier rules.

    Rules that reject no additional texts come last, cheapest first.
    """
    ordered, remaining, passing = [], list(range(len(rules))), profile.outcomes

    def score_rule(index: int) -> tuple[float, float]:
        n_rejected = sum(
            count for failed_rules, count in passing.items() if index in failed_rules
        )
        return n_rejected / max(profile.seconds[index], 1e-9), -profile.seconds[index]

    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        ordered.append(rules[best])
        passing = {
            failed_rules: count
            for failed_rules, count in passing.items()
            if best not in failed_rules
        }
    return ordered


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_size: int = 4096,
) -> DataFrame:
    """Evaluate each full text, adding a ``kept`` flag and ``rejected_by`` (a rule name or null).

    If a text fails several rules, the first one evaluated is reported, which can vary between runs.
    Null text is treated as empty, and duplicate rows get the same result. Only ``text`` is read,
    and it is never shuffled. Empty input returns no rows.

    Args:
        measures: Names of :class:`TextMetrics` counts to add as columns, even for rejected rows.
        sample_size: Approximate number of texts sampled to choose the rule order.
    """
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_size))
    fields = dict.fromkeys(measures, pa.int64()) | {
        "kept": pa.bool_(),
        "rejected_by": pa.string(),
    }

    def evaluate_text(text: TextMetrics) -> tuple:
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(text)), None
        )
        return (
            *(getattr(text, name) for name in measures),
            rejected_by is None,
            rejected_by,
        )

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(text.as_py())) for text in texts],
            pa.struct(fields),
        )

    result_col = F.arrow_udf(evaluate_batch, from_arrow_type(pa.struct(fields)))("text")
    return with_struct_fields(docs, result_col, *fields)
