"""License detection using the Dice coefficient between word bigrams of a text and known templates.

A license statement is usually a small part of a document, so templates are compared with each
sentence, line and paragraph as well as the full text. They are also compared with sliding word
windows, which can cross line and sentence boundaries. The scan uses only column expressions, so it
needs no shuffle and runs no Python on the executors.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.frames import text_or_empty
from smeltery.llm.license_templates import TEMPLATES

# Sentence, line and paragraph delimiters. A line with only comment markers counts as blank.
SEGMENT_DELIMITERS = r"\n|[.!?]\s", r"\n", r"\n[ \t\r#*/]*\n"

# Prevents floating-point error from rounding an exact integer bound the wrong way.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Match each ``text`` against ``templates``, given as (license, template text) pairs.

    Adds ``licenses``, an array of each detected ``license`` with its best ``dice`` score, and the
    top match as ``license`` and ``dice``. Each segment matches only its most similar template, and
    only the best of any overlapping windows is kept. Matches are sorted by descending score, then
    by license name. Matching ignores case, punctuation and whitespace, and treats "licence" as
    "license".

    Null, empty and unmatched texts get an empty array and nulls. Texts are never truncated. Rows
    are processed independently, so ids and duplicates have no effect. Empty input returns an empty
    DataFrame.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_bigrams = [(name, _template_bigrams(text)) for name, text in templates]
    if not template_bigrams or not all(bigrams for _, bigrams in template_bigrams):
        raise ValueError("There must be templates, and each needs two words at least")
    prefilter_words = sorted(
        {
            word
            for _, pairs in template_bigrams
            for word in _select_prefilter_words(pairs, min_dice)
        }
    )
    templates_col = _templates_literal(template_bigrams, min_dice)
    vocabulary = sorted({pair for _, pairs in template_bigrams for pair in pairs})

    def passes_prefilter(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(prefilter_words))

    def find_matches(full_text: Column) -> Column:
        segments = F.filter(
            F.transform(F.array_distinct(_split_segments(full_text)), _tokenize),
            passes_prefilter,
        )
        bigram_sets = F.transform(segments, _bigrams)
        segment_matches = F.transform(
            bigram_sets, lambda bigrams: _best_template(bigrams, templates_col)
        )
        hits = _let(
            _tokenize(full_text), lambda words: _find_bigram_hits(words, vocabulary)
        )
        windows = _let(
            hits,
            lambda doc_hits: _find_matching_windows(doc_hits, templates_col, min_dice),
        )
        return F.concat(segment_matches, _drop_overlapping_windows(windows))

    text = F.replace(F.lower(text_or_empty()), F.lit("licenc"), F.lit("licens"))
    candidates = F.filter(
        F.array(text), lambda full_text: passes_prefilter(_tokenize(full_text))
    )
    matches = F.flatten(F.transform(candidates, find_matches))
    ranked = F.array_sort(
        F.filter(matches, lambda match: -match.negated_dice >= min_dice)
    )
    with_licenses = docs.withColumn("licenses", _deduplicate_by_license(ranked))
    top_match = F.get("licenses", 0)
    return with_licenses.withColumns(
        {"license": top_match.license, "dice": top_match.dice}
    )


def size_bounds(size: int, min_dice: float) -> tuple[int, int]:
    """Return the min and max size of a bigram set that can reach ``min_dice`` with one of ``size``.

    The lower bound is also the minimum overlap between the two sets.
    """
    ratio = min_dice / (2 - min_dice)
    return math.ceil(size * ratio - _EPSILON), math.floor(size / ratio + _EPSILON)


def _template_bigrams(text: str) -> list[tuple[str, str]]:
    return list(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def _select_prefilter_words(
    pairs: Iterable[tuple[str, str]], min_dice: float
) -> list[str]:
    """Select words, longest first, such that any match must contain at least one of them.

    The bigrams that contain none of these words are too few to reach ``min_dice``.
    """
    bigrams = set(pairs)
    min_overlap, _ = size_bounds(len(bigrams), min_dice)
    selected = []
    while len(bigrams) >= min_overlap:
        selected.append(
            max((word for pair in bigrams for word in pair), key=lambda w: (len(w), w))
        )
        bigrams = {pair for pair in bigrams if selected[-1] not in pair}
    return selected


def _templates_literal(
    template_bigrams: Sequence[tuple[str, list[tuple[str, str]]]], min_dice: float
) -> Column:
    fields = ("license", "bigrams", "least", "most", "span")
    rows = []
    for name, pairs in template_bigrams:
        bigrams = sorted(set(map(" ".join, pairs)))
        _, max_span = size_bounds(len(pairs), min_dice)
        rows.append(
            dict(
                zip(
                    fields,
                    (name, bigrams, *size_bounds(len(bigrams), min_dice), max_span),
                )
            )
        )
    schema = "array<struct<license string, bigrams array<string>, least int, most int, span int>>"
    return F.from_json(F.lit(json.dumps(rows)), schema)


def _split_segments(text: Column) -> Column:
    return F.concat(
        *(F.split(text, delimiter) for delimiter in SEGMENT_DELIMITERS), F.array(text)
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    count = F.array_size(words) - 1
    first_words = F.slice(words, 1, count)
    second_words = F.slice(words, 2, count)
    return F.array_distinct(
        F.zip_with(first_words, second_words, lambda a, b: F.concat_ws(" ", a, b))
    )


def _best_template(bigrams: Column, templates: Column) -> Column:
    """Return ``negated_dice`` and ``license`` for the best template that passes the size filter."""
    size = F.array_size(bigrams)

    def score_template(template: Column) -> Column:
        overlap = F.array_size(F.array_intersect(bigrams, template.bigrams))
        dice = 2 * overlap / (size + F.array_size(template.bigrams))
        return F.struct(
            (-dice).alias("negated_dice"), template.license.alias("license")
        )

    candidates = F.filter(
        templates, lambda template: size.between(template.least, template.most)
    )
    return F.array_min(F.transform(candidates, score_template))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it many times."""
    return F.transform(F.array(value), body)[0]


def _find_bigram_hits(words: Column, vocabulary: Sequence[tuple[str, str]]) -> Column:
    """Return each ``bigram`` in the text that occurs in a template, with its ``position``."""
    first_words = sorted({first for first, _ in vocabulary})
    bigrams = list(map(" ".join, vocabulary))

    def match_bigram(word: Column, position: Column) -> Column:
        bigram = F.concat(word, F.lit(" "), F.get(words, position + 1))
        entry = F.struct(position.alias("position"), bigram.alias("bigram"))
        return F.when(word.isin(first_words) & bigram.isin(bigrams), entry)

    return F.filter(F.transform(words, match_bigram), lambda entry: entry.isNotNull())


def _find_matching_windows(hits: Column, templates: Column, min_dice: float) -> Column:
    """Return word windows that start and end on a template's bigrams and reach ``min_dice``.

    A window is scored as at least the template's size, so a partial match cannot improve its score
    by excluding the words that differ. Bigrams not in the template are all counted as distinct.
    """

    def find_template_windows(template: Column, template_hits: Column) -> Column:
        template_size = F.array_size(template.bigrams)

        def score_window(window: Column) -> Column:
            start = window[0].position
            end = F.element_at(window, -1).position
            overlap = F.array_size(F.array_distinct(window.bigram))
            num_unmatched = end - start + 1 - F.array_size(window)
            dice = (
                2
                * overlap
                / (F.greatest(overlap + num_unmatched, template_size) + template_size)
            )
            match = (-dice).alias("negated_dice"), template.license.alias("license")
            return F.struct(*match, start.alias("start"), end.alias("end"))

        def find_windows_from(start_hit: Column, index: Column) -> Column:
            following = F.slice(template_hits, index + 1, template.span)
            in_span = F.filter(
                following, lambda hit: hit.position - start_hit.position < template.span
            )
            hit_counts = F.filter(
                F.transform(in_span, lambda _, n: n + 1), lambda n: n >= template.least
            )
            windows = F.transform(
                hit_counts, lambda count: F.slice(template_hits, index + 1, count)
            )
            return F.filter(
                F.transform(windows, score_window),
                lambda window: -window.negated_dice >= min_dice,
            )

        start_hits = F.slice(
            template_hits,
            1,
            F.greatest(F.array_size(template_hits) - template.least + 1, F.lit(0)),
        )
        return F.flatten(F.transform(start_hits, find_windows_from))

    def match_template(template: Column) -> Column:
        matching_hits = F.filter(
            hits, lambda hit: F.array_contains(template.bigrams, hit.bigram)
        )
        return _let(
            matching_hits,
            lambda template_hits: find_template_windows(template, template_hits),
        )

    def select_candidates(doc_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            overlap = F.array_size(F.array_intersect(template.bigrams, doc_bigrams))
            return (F.array_size(doc_bigrams) >= template.least) & (
                overlap >= template.least
            )

        return F.filter(templates, has_min_overlap)

    return F.flatten(
        F.transform(
            _let(F.array_distinct(hits.bigram), select_candidates), match_template
        )
    )


def _drop_overlapping_windows(windows: Column) -> Column:
    """Select non-overlapping windows, best first; return their ``negated_dice`` and ``license``."""

    def add_if_disjoint(acc: Column, window: Column) -> Column:
        overlaps = F.exists(
            acc, lambda other: (other.start <= window.end) & (window.start <= other.end)
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(window)))

    empty = F.array().cast(
        "array<struct<negated_dice double, license string, start int, end int>>"
    )
    disjoint = F.aggregate(F.sort_array(windows), empty, add_if_disjoint)
    return F.transform(disjoint, lambda window: window.dropFields("start", "end"))


def _deduplicate_by_license(ranked: Column) -> Column:
    def add_if_new(acc: Column, match: Column) -> Column:
        entry = F.struct(
            match.license.alias("license"), (-match.negated_dice).alias("dice")
        )
        is_duplicate = F.array_contains(acc.license, match.license)
        return F.when(is_duplicate, acc).otherwise(F.concat(acc, F.array(entry)))

    empty = F.array().cast("array<struct<license string, dice double>>")
    return F.aggregate(ranked, empty, add_if_new)
