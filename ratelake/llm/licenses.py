"""Licence detection and filtering for documents.

An Aho-Corasick automaton finds all notice phrases and SPDX tags in a single pass over a text's words, ignoring case,
punctuation and line breaks within a phrase. Words are runs of ASCII letters, digits and non-ASCII characters. The
expression after each tag is evaluated, as are notices joined in prose by ``and``, ``or`` or ``with``.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratelake.llm import license_terms
from ratelake.llm.arrays import from_binary_array
from ratelake.llm.corpus import (
    select_id_and_text,
    restore_column_names,
    alias_passthrough_columns,
)
from ratelake.llm.license_terms import PERMISSIVE, PRECEDENCE, RESERVED, UNRESTRICTED
from ratelake.llm.tasks import map_text_slices
from ratelake.llm.words import DIGITS, LETTERS

SPDX_TAGS = ("spdx license identifier", "spdx licence identifier")
# Words ignored, along with version numbers, when looking for an operator between two notices.
_FILLER_WORDS = frozenset(
    "a any at either gnu later license of only option terms the under version your".split()
)
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte in LETTERS + DIGITS else _SPACE for byte in range(256)
).lower()
_STRING_LIST_TYPE = pa.list_(pa.string())
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "terms": pa.list_(
            pa.struct(
                {
                    "word": pa.int64(),
                    "postfix": _STRING_LIST_TYPE,
                    "labels": _STRING_LIST_TYPE,
                    "restriction": pa.float64(),
                }
            )
        ),
    }
)


@dataclass(frozen=True)
class LicensePolicy:
    """Additional notice ``phrases`` by label, and ``restrictions`` from 0 to 1 that extend or override the defaults."""

    phrases: Mapping[str, Sequence[str]] = field(default_factory=dict)
    restrictions: Mapping[str, float] = field(default_factory=dict)


def scan_licenses(
    docs: DataFrame, policy: LicensePolicy = LicensePolicy()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, ``terms``, their sorted ``labels`` and a ``score`` for each row.

    ``notices`` lists every phrase match, including nested ones, with the zero-based index of its first ``word``.
    ``terms`` lists the evaluated expressions, which ignore nested matches. The score is their highest restriction,
    from 0 (none found, or public domain) to 1 (no rights granted). "All rights reserved" also appears in many open
    licence headers, so it only counts when a text has no other terms.

    Null or empty texts have no words and score 0. Long texts are scanned without truncation, in linear time and
    memory. Rows are scored independently, so duplicate rows get the same result.
    """
    findings = _with_findings(select_id_and_text(docs), ["doc_id"], policy)
    labels = sort_array(array_union("notices.label", flatten("terms.labels")))
    return findings.withColumns({"labels": labels, "score": _restriction_score()})


def filter_by_license(
    docs: DataFrame,
    max_restriction: float = PERMISSIVE,
    policy: LicensePolicy = LicensePolicy(),
) -> DataFrame:
    """Return the rows that score at most ``max_restriction``, unchanged, including those with no licence terms."""
    rows = alias_passthrough_columns(docs).withColumn(
        "text", col("text").cast("string")
    )
    return restore_column_names(
        docs,
        _with_findings(rows, rows.columns, policy).where(
            _restriction_score() <= max_restriction
        ),
    )


def _restriction_score() -> Column:
    grants = F.filter("terms", lambda term: term["labels"] != array(lit(RESERVED)))
    return coalesce(
        array_max(grants["restriction"]),
        array_max("terms.restriction"),
        lit(UNRESTRICTED),
    )


def _with_findings(
    rows: DataFrame, kept: list[str], policy: LicensePolicy
) -> DataFrame:
    label_by_phrase = dict.fromkeys(SPDX_TAGS)
    for label, phrases in (
        *license_terms.NOTICE_PHRASES.items(),
        *policy.phrases.items(),
    ):
        label_by_phrase |= dict.fromkeys(phrases, label)
    automaton = ahocorasick.Automaton()
    for phrase, label in label_by_phrase.items():
        if not (words := _tokenize_words(phrase)):
            raise ValueError(f"the phrase {phrase!r} has no words")
        automaton.add_word(
            b" ".join([b"", *words, b""]).decode("latin-1"), (len(words), phrase, label)
        )
    automaton.make_automaton()
    scan = partial(
        _scan_slice,
        automaton,
        {**license_terms.RESTRICTIONS, **policy.restrictions},
        kept,
    )
    return map_text_slices(
        rows,
        scan,
        StructType([*rows.select(kept).schema, *from_arrow_schema(_FINDINGS_SCHEMA)]),
    )


def _tokenize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class _PhraseMatch(NamedTuple):
    """A match over the word range [``first``, ``stop``) of a slice. ``label`` is None for SPDX tags."""

    first: int
    stop: int
    phrase: str
    label: str | None


class _NormalizedSlice:
    """A slice of texts normalised for phrase matching.

    ``spaced`` separates words with one space and texts with two, so no phrase can match across texts.
    """

    def __init__(self, texts: pa.Array):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()).fill_null(b""), empty, space
        )
        self.raw, self.raw_bounds = from_binary_array(padded)
        normalized = np.frombuffer(self.raw.translate(_NORMALIZATION_TABLE), np.uint8)
        self.raw_stops = _word_end_offsets(normalized)
        keep_mask = normalized != _SPACE
        keep_mask[self.raw_stops] = keep_mask[self.raw_bounds[:-1]] = True
        collapsed = normalized[keep_mask]
        self.spaced = collapsed.tobytes().decode("latin-1")
        self.stops = _word_end_offsets(collapsed)
        self.bounds = np.searchsorted(self.raw_stops, self.raw_bounds)

    def hits_by_text(
        self, automaton: ahocorasick.Automaton
    ) -> dict[int, list[_PhraseMatch]]:
        """Return matches grouped by row index and sorted by start position, longest first on ties."""
        matches_by_row = defaultdict(list)
        for end, (n_words, phrase, label) in automaton.iter(self.spaced):
            stop = int(self.stops.searchsorted(end)) + 1
            matches_by_row[int(self.bounds.searchsorted(stop)) - 1].append(
                _PhraseMatch(stop - n_words, stop, phrase, label)
            )
        return {
            row_index: sorted(matches, key=lambda match: (match.first, -match.stop))
            for row_index, matches in matches_by_row.items()
        }

    def expressions(
        self, row_index: int, matches: list[_PhraseMatch]
    ) -> list[tuple[int, list[str]]]:
        """Return each expression's first word index and tokens. SPDX tags without a colon are skipped as mentions."""
        expressions, last_notice, tag_end = [], None, 0
        for match in _drop_nested_matches(matches):
            end_offset = self.raw_stops[match.stop - 1]
            if match.label is None and self.raw.startswith(b":", end_offset):
                tokens = list(
                    license_terms.tokenize_expression(
                        self.raw, end_offset + 1, self.raw_bounds[row_index + 1]
                    )
                )
                expressions.append((match.first, tokens))
                last_notice = None
                tag_end = match.stop + len(_tokenize_words(" ".join(tokens)))
            elif match.label is not None and match.first >= tag_end:
                if last_notice and (
                    operator := self._operator_between(last_notice, match)
                ):
                    expressions[-1][1].extend([operator, match.label])
                else:
                    expressions.append((match.first, [match.label]))
                last_notice = match
        return expressions

    def _operator_between(self, left: _PhraseMatch, right: _PhraseMatch) -> str | None:
        gap = self.spaced[self.stops[left.stop - 1] : self.stops[right.first - 1] + 1]
        gap = (
            gap.replace(" or later ", " ")
            .replace(" or any later ", " ")
            .replace(" and or ", " or ")
        )
        words = [
            word
            for word in gap.split(" ")
            if word and word not in _FILLER_WORDS and not word.lstrip("v").isdigit()
        ]
        return words[0] if len(words) == 1 and words[0] in PRECEDENCE else None


def _word_end_offsets(normalized: np.ndarray) -> np.ndarray:
    return np.flatnonzero((normalized[:-1] != _SPACE) & (normalized[1:] == _SPACE)) + 1


def _drop_nested_matches(matches: list[_PhraseMatch]) -> Iterator[_PhraseMatch]:
    max_stop = 0
    for match in matches:
        if match.stop > max_stop:
            max_stop = match.stop
            yield match


def _scan_slice(
    automaton: ahocorasick.Automaton,
    restrictions: Mapping[str, float],
    kept: list[str],
    rows: pa.RecordBatch,
) -> dict:
    texts = _NormalizedSlice(rows["text"])
    notices = [()] * len(rows)
    terms = [()] * len(rows)
    for row_index, matches in texts.hits_by_text(automaton).items():
        word_offset = int(texts.bounds[row_index])
        notices[row_index] = [
            (match.first - word_offset, match.phrase, match.label)
            for match in matches
            if match.label
        ]
        terms[row_index] = [
            (
                start - word_offset,
                *license_terms.evaluate_expression(tokens, restrictions),
            )
            for start, tokens in texts.expressions(row_index, matches)
            if len(tokens) != 1 or tokens[0] not in license_terms.LINKING_EXCEPTIONS
        ]
    findings = pa.record_batch(
        [np.diff(texts.bounds), notices, terms], schema=_FINDINGS_SCHEMA
    )
    return {name: rows[name] for name in kept} | dict(
        zip(_FINDINGS_SCHEMA.names, findings.columns)
    )
