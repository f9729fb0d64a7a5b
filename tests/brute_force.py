"""Pure-Python reference implementations of the token bags, classifier and XML loader."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count, pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from pigeonhole.functions.issue_xml import XML_FIELDS
from pigeonhole.functions.records import DEFAULTS, UNLABELLED
from pigeonhole.functions.stemming import stem_word
from pigeonhole.functions.text import INTERNAL_PACKAGES
from pigeonhole.functions.tokens import TRACE_FLAG

_INTEGER_BITS = {"numberInProject": 32, "created": 64, "updated": 64, "votes": 32}


def value(record: dict, path: str) -> object:
    """A field such as ``subsystem.name``, or its default."""
    current = record
    for name in path.split("."):
        current = (current or {}).get(name)
    return DEFAULTS[path] if current is None else current


def label(record: dict) -> str:
    return value(record, "subsystem.name")


def is_labelled(record: dict) -> bool:
    return UNLABELLED not in (label(record), value(record, "subsystem.id"))


def display_id(record: dict) -> str:
    return f"{value(record, 'project')}-{value(record, 'issue_number')}"


def fold(record: dict) -> int:
    return int(hashlib.md5(display_id(record).encode()).hexdigest()[:7], 16) % 11


def words(text: str) -> list[str]:
    cleaned = "".join(c for c in text if c.isalpha() or c.isdecimal() or c in " \n")
    return [word.lower() for word in cleaned.split()]


def extract_frames(text: str) -> list[str]:
    tokens = []
    for line in text.split("\n"):
        stripped = line.lstrip(" \t\v\f\r")
        is_frame = (
            stripped.startswith("at") and stripped.endswith(")") and "(" in stripped
        )
        has_line_break = any(char in stripped for char in "\r\x85\u2028\u2029")
        if (
            is_frame
            and not has_line_break
            and any(package in stripped for package in INTERNAL_PACKAGES)
        ):
            method = line.rpartition("(")[0].rpartition("\r")[2]
            tokens.append(method.replace("(", "").replace(" at ", ""))
    return tokens[:5]


def bag(record: dict, weights: tuple[int, ...] = (1, 2, 5)) -> Counter:
    terms = Counter()
    for path, weight in zip(("description", "summary", "reporter.short_name"), weights):
        text = value(record, path)
        is_free_text = "." not in path
        tokens = (
            map(stem_word, words(text))
            if is_free_text
            else words(text.replace(" ", ""))
        )
        weighted_tokens = [token for token in tokens for _ in range(weight)]
        terms.update(weighted_tokens)
        terms.update(map(" ".join, pairwise(weighted_tokens)) if is_free_text else [])
        terms.update(
            5 * [*extract_frames(text), TRACE_FLAG] if extract_frames(text) else []
        )
    return terms


class NaiveBayesClassifier:
    """Naive Bayes classifier trained on (label, token bag) pairs."""

    def __init__(self, examples: list[tuple[str, Counter]]) -> None:
        self.sizes = Counter(class_name for class_name, _ in examples)
        self.ctf = Counter()
        self.sums = defaultdict(Counter)
        for _, terms in examples:
            self.ctf.update(terms)
        for class_name, terms in examples:
            self.sums[class_name].update(self.weights(terms))
        self.divisors = {
            class_name: self.sums[class_name].total() + len(self.ctf)
            for class_name in self.sizes
        }

    def weights(self, terms: Counter) -> dict[str, float]:
        num_issues = self.sizes.total()
        num_tokens = terms.total()
        return {
            term: tf * tf * num_issues / (self.ctf[term] * num_tokens)
            for term, tf in terms.items()
        }

    def score(self, class_name: str, terms: Counter) -> float:
        log_prior = math.log(
            (self.sizes[class_name] + 1) / (self.sizes.total() + len(self.sizes))
        )
        return log_prior + sum(
            tf * math.log((self.sums[class_name][term] + 1) / self.divisors[class_name])
            for term, tf in terms.items()
            if term in self.ctf
        )

    def predict(self, terms: Counter) -> dict:
        scores = {
            class_name: self.score(class_name, terms) for class_name in self.sizes
        }
        predicted = min(
            class_name
            for class_name in scores
            if scores[class_name] >= max(scores.values()) - 1e-9
        )
        confidence = 1 / sum(
            math.exp(score - scores[predicted]) for score in scores.values()
        )
        return {
            "predicted": predicted,
            "score": scores[predicted],
            "confidence": confidence,
        }


def train_classifier(
    records: list[dict], bag_fn: Callable[[dict], Counter] = bag
) -> NaiveBayesClassifier:
    return NaiveBayesClassifier(
        [(label(r), bag_fn(r)) for r in records if is_labelled(r)]
    )


def evaluate_folds(
    records: list[dict], fold_fn: Callable[[dict], int] = fold
) -> list[dict]:
    """Train a model on each single fold and evaluate it on the remaining folds."""
    results = []
    for k in range(11):
        model = train_classifier(
            [r for r in records if is_labelled(r) and fold_fn(r) == k]
        )
        test_records = [
            r for r in records if model.sizes and is_labelled(r) and fold_fn(r) != k
        ]
        is_correct = [
            model.predict(bag(r))["predicted"] == value(r, "subsystem.id")
            for r in test_records
        ]
        results.append(
            {"fold": k, "correct": sum(is_correct), "total": len(is_correct)}
        )
    return results


def parse_xml_root(body: str | None) -> minidom.Element | None:
    try:
        return minidom.parseString(body or "").documentElement
    except ExpatError:
        return None


def find_children(node: minidom.Element | None, tag: str) -> list[minidom.Element]:
    return [child for child in node.childNodes if child.nodeName == tag] if node else []


def extract_text(nodes: list[minidom.Node]) -> str:
    return "".join(
        n.data if isinstance(n, minidom.Text) else extract_text(n.childNodes)
        for n in nodes
    )


def _find_fields(element: minidom.Element, name: str) -> list[minidom.Element]:
    return [
        field
        for field in find_children(element, "field")
        if field.getAttribute("name") == name
    ]


def _is_integer(text: str, bits: int) -> bool:
    limit = 2 ** (bits - 1)
    return bool(re.fullmatch("[+-]?[0-9]+", text)) and -limit <= int(text) < limit


def iter_validation_errors(element: minidom.Element) -> Iterator[dict]:
    """Yield the validation errors of an issue element, in order of precedence."""
    for name, bits in _INTEGER_BITS.items():
        for field in _find_fields(element, name)[:1]:
            if not _is_integer(
                text := extract_text(find_children(field, "value")), bits
            ):
                yield {"reason": name, "bad_value": text}
    for comment in find_children(element, "comment"):
        if not _is_integer(text := comment.getAttribute("created"), 64):
            yield {"reason": "comment_created", "bad_value": text}
    for comment in find_children(element, "comment"):
        if (text := comment.getAttribute("deleted")).lower() not in ("true", "false"):
            yield {"reason": "comment_deleted", "bad_value": text}


def _parse_assignee(field: minidom.Element) -> dict:
    values = find_children(field, "value")
    full_name = values[0].getAttribute("fullName") if len(values) == 1 else ""
    return {"short_name": extract_text(values), "full_name": full_name}


def _parse_comment(remark: minidom.Element) -> dict:
    get_attr = remark.getAttribute
    return {
        "author": {
            "short_name": get_attr("author"),
            "full_name": get_attr("authorFullName"),
        },
        "text": get_attr("text"),
        "created": int(get_attr("created")),
        "deleted": get_attr("deleted").lower() == "true",
    }


def parse_issue(element: minidom.Element) -> dict:
    """Parse a valid issue element into a record."""
    record = {}
    for path, (name, child_tag) in XML_FIELDS.items():
        texts = [
            extract_text(find_children(field, child_tag))
            for field in _find_fields(element, name)
        ]
        parsed = type(DEFAULTS[path])([*texts, DEFAULTS[path]][0])
        column, _, subfield = path.partition(".")
        record[column] = (
            {**record.get(column, {}), subfield: parsed} if subfield else parsed
        )
    record["assignees"] = [*map(_parse_assignee, _find_fields(element, "Assignee"))]
    record["comments"] = [*map(_parse_comment, find_children(element, "comment"))]
    return record


def iter_issue_elements(pages: list[dict]) -> Iterator[tuple[dict, minidom.Element]]:
    """Yield a (location, element) pair for each issue in the given pages."""
    for page in pages:
        for position, element in enumerate(
            find_children(parse_xml_root(page["body"]), "issue"), start=1
        ):
            yield {"page_id": page["page_id"], "issue_position": position}, element


def load_valid_issues(pages: list[dict]) -> list[dict]:
    return [
        location | parse_issue(element)
        for location, element in iter_issue_elements(pages)
        if not any(iter_validation_errors(element))
    ]


def iter_crawls(pages: list[dict]) -> Iterator[tuple[int, str, list[dict]]]:
    """Yield each crawl's ID, its stop reason, and the pages accepted before it stopped."""
    sorted_pages = sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    latest_pages = {
        (page["crawl_id"], page["page_offset"]): page for page in sorted_pages
    }
    for crawl_id in {page["crawl_id"] for page in pages}:
        accepted_pages = []
        for offset in count(0, 1000):
            page = latest_pages.get((crawl_id, offset), {"body": None})
            if (
                page["body"] is None
                or "\n" not in page["body"][:-1]
                or not parse_xml_root(page["body"])
            ):
                break
            accepted_pages.append(page)
        if page["body"] is None:
            yield crawl_id, "missing", accepted_pages
        else:
            yield crawl_id, (
                "malformed" if "\n" in page["body"][:-1] else "complete"
            ), accepted_pages
