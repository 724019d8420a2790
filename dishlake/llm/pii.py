"""Detect PII with regex patterns and a semi-Markov conditional random field (CRF).

Pattern matches are always kept. The tagger adds what the patterns miss: names, street addresses,
birth dates, account and identity numbers, national phone numbers, IPv6 addresses, spelled-out
emails and mistyped card numbers. Detection is a projection and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    row_number,
    substr,
    when,
    xxhash64,
)

from dishlake.llm.pii_examples import Example, generate_synthetic_examples
from dishlake.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from dishlake.llm.pii_segments import CandidateRegion, find_candidate_regions
from dishlake.llm.semi_crf import Lattice, SemiCrf
from dishlake.llm.spans import Span, spans_column

KINDS = (
    *PATTERN_KINDS,
    "national_id",
    "bank_account",
    "birth_date",
    "address",
    "person",
)
_EXCERPT_CHARS = 160


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF and its feature-to-id mapping. Id 0 is reserved for unseen features."""

    crf: SemiCrf
    features: dict[tuple, int]

    @classmethod
    def from_examples(cls, examples: Iterable[Example]) -> PiiTagger:
        """Fit on labelled passages. Entities that match no candidate segment are left untagged."""
        feature_ids: dict[tuple, int] = {}
        lattices = []
        for text, entities in examples:
            labels = {
                (start, end): KINDS.index(kind) + 1 for kind, start, end in entities
            }
            for region in find_candidate_regions(text):
                lattice = list(
                    _build_lattice(
                        region,
                        lambda f: feature_ids.setdefault(f, len(feature_ids) + 1),
                    )
                )
                segments = [
                    (first, last + 1, label)
                    for last, (first_indices, _) in enumerate(lattice)
                    for first in first_indices.tolist()
                    if (label := labels.get((region.starts[first], region.ends[last])))
                ]
                lattices.append((lattice, segments))
        return cls(SemiCrf.fit(lattices, len(feature_ids) + 1, len(KINDS)), feature_ids)

    def tag(self, text: str) -> Iterator[Span]:
        """Yield the entities predicted by the CRF alone."""
        for region in find_candidate_regions(text):
            lattice = _build_lattice(
                region, lambda feature: self.features.get(feature, 0)
            )
            for first, end, label in self.crf.decode(lattice):
                yield KINDS[label - 1], region.starts[first], region.ends[
                    end - 1
                ], "tagger"

    def find(self, text: str) -> list[Span]:
        """Return the pattern matches, plus any CRF entities they do not fully cover."""
        spans = list(find_pattern_spans(text))
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            covered[start:end] = True
        return spans + [
            span for span in self.tag(text) if not covered[span[1] : span[2]].all()
        ]


def fit_pii_tagger(
    docs: DataFrame, max_excerpts: int = 300, planted: int = 2500
) -> PiiTagger:
    """Fit a tagger on an unlabelled corpus.

    Samples up to ``max_excerpts`` short excerpts with digits or an at sign, and up to as many
    without. The former are weakly labelled by the patterns, provided the matches cover all their
    digits. The latter supply the background text for ``planted`` synthetic examples. An empty
    corpus is supported.
    """
    text_hash = xxhash64("text")
    match_pos = regexp_instr("text", lit("[0-9@]"))
    middle = (
        when(match_pos > 0, match_pos)
        .otherwise(pmod(text_hash, length("text")))
        .cast("int")
    )
    start = greatest(middle - _EXCERPT_CHARS // 2, lit(1))
    excerpt = substr("text", start, lit(_EXCERPT_CHARS))
    sample = (
        docs.filter(col("text") != "")
        .select(
            text_hash.alias("lot"),
            (match_pos > 0).alias("marked"),
            excerpt.alias("excerpt"),
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("marked").orderBy("lot"))
        )
        .filter(col("place") <= max_excerpts)
    )
    background_texts, labelled = [], []
    for text, has_digit_or_at in sorted(
        {(row.excerpt, row.marked) for row in sample.collect()}
    ):
        entities = [span[:3] for span in find_pattern_spans(text)]
        matched_text = "".join(text[start:end] for _, start, end in entities)
        if not has_digit_or_at and not any(find_candidate_regions(text)):
            background_texts.append(text)
        elif entities and sum(map(str.isdigit, matched_text)) == sum(
            map(str.isdigit, text)
        ):
            labelled.append((text, entities))
    return PiiTagger.from_examples(
        [*labelled, *generate_synthetic_examples(background_texts, planted)]
    )


def detect_pii(text: Column | str, tagger: PiiTagger) -> Column:
    """Return the PII spans in each text, with fields ``kind``, ``start``, ``end`` and ``via``.

    Null and empty texts have no spans. Long texts are scanned in full, in linear time. Spans with
    the same start follow the order of ``KINDS``. Rows are scanned independently, so extra columns,
    null ids, duplicate rows and empty tables need no special handling.
    """
    return spans_column(text, tagger.find, KINDS)


def _build_lattice(
    region: CandidateRegion, get_feature_id: Callable[[tuple], int]
) -> Lattice:
    for candidates in region.candidates():
        feature_ids = [
            list(map(get_feature_id, features)) for features in candidates.values()
        ]
        yield np.array(list(candidates), np.int64), np.array(feature_ids, np.int64)
