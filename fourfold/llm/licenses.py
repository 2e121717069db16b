"""License scanning by ordered signature rules, in built-in expressions and without a shuffle.

One pass finds which keywords a text has, and only the rules whose keywords are all there are run.
Overlapping detections are then resolved:

- A detection that overlaps one of higher priority is suppressed.
- So is one that lies within another of the same priority; of two equal ones, the earlier rule wins.

Thus "GNU Lesser General Public License, version 2.1" is that, and neither GPL 2 nor LGPL 2.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    create_map,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    replace,
    reverse,
    rlike,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from fourfold.llm.expressions import (
    let_bind,
    find_matches,
    make_struct,
    prefix_scan,
    text_or_empty,
    words,
)
from fourfold.llm.frames import with_struct_fields
from fourfold.llm.license_rules import CONFIDENCE, FIRM_PHRASES, NAME, RULES, Rule

SCAN_COLUMNS = ("n_words", "firm_detections", "detections", "labels", "score")

# Runs of ASCII letters and digits, and of all characters outside ASCII. The separators are listed one by one:
# Java looks such a list up in a table, but tests each character against ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = "array<struct<label: string, keywords: array<string>, pattern: string, priority: int, order: int>>"
_FIRM_RULES = [
    Rule(label, phrase.split(), phrase, NAME) for phrase, label in FIRM_PHRASES.items()
]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add to each row the licenses that its text names or quotes.

    - `n_words`: words, which here end at all ASCII characters other than letters and digits.
    - `firm_detections`: every place of one of the `FIRM_PHRASES`; these are never suppressed.
    - `detections`: the matches of `rules` that survive. Both are arrays, in text order, of `start`
      and exclusive `end` in words from 0, `label` and `priority`.
    - `labels`: the distinct labels of both, sorted.
    - `score`: the `CONFIDENCE` of the strongest detection, or 0.

    Rows are handled alone, so null and repeated ids do not matter; a null text has no words.
    """
    keywords = sorted(
        {word for rule in (*_FIRM_RULES, *rules) for word in rule.keywords}
    )

    def report(tokens: Column) -> Column:
        def search(present: Column) -> Column:
            return make_struct(
                firm=_match_rules(tokens, present, _FIRM_RULES),
                others=_resolve_overlaps(_match_rules(tokens, present, rules)),
            )

        found = let_bind(
            array_distinct(F.filter(tokens, lambda token: token.isin(keywords))), search
        )
        return let_bind(
            found,
            lambda it: _build_scan_summary(
                size(tokens).cast("long"),
                _format_detections(it.firm),
                _format_detections(it.others),
            ),
        )

    return with_struct_fields(
        docs,
        let_bind(words(_lower_ascii(text_or_empty()), _WORD_PATTERN), report),
        SCAN_COLUMNS,
    )


def _lower_ascii(text: Column) -> Column:
    """The text with only A to Z in lower case. `lower` is far cheaper, but would change other capitals too."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def _typed_literal(value: list | dict, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _prefilter_rules(rules: Sequence[Rule], present: Column) -> Column:
    """The rules whose keywords are all among the distinct words `present`.

    Each rule is filed under its longest keyword, or the empty word if it has none, so most are never looked at.
    """
    filed = defaultdict(list)
    for k, rule in enumerate(rules):
        entry = rule._asdict() | {"pattern": f"(?:{rule.pattern}) ", "order": k}
        filed[max(rule.keywords, key=len, default="")].append(entry)
    index = _typed_literal(filed, f"map<string, {_RULES_SCHEMA}>")
    candidates = transform(
        array_append(present, ""), lambda keyword: try_element_at(index, keyword)
    )
    return F.filter(
        flatten(array_compact(candidates)),
        lambda rule: forall(
            rule.keywords, lambda keyword: array_contains(present, keyword)
        ),
    )


def _match_rules(tokens: Column, present: Column, rules: Sequence[Rule]) -> Column:
    """The matches of all rules whose keywords are present, sorted so that a match follows any that holds it."""

    def n_words(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(" ")))

    def after(prefix: str, rule: Column) -> Column:
        return concat(lit(prefix), rule.pattern)

    def matches_of(rule: Column, text: Column) -> Column:
        return transform(
            find_matches(text, after("(?<![^ ])", rule), n_words),
            lambda match: make_struct(
                start=match.start,
                width=match.start - match.end,
                order=rule.order,
                end=match.end,
                label=rule.label,
                priority=rule.priority,
            ),
        )

    def matches_of_each(gated: Column) -> Column:
        def search(text: Column) -> Column:
            # Most rules match nowhere, which is far cheaper to learn without looking behind every character.
            hits = F.filter(
                gated,
                lambda rule: rlike(text, after(" ", rule))
                | rlike(text, after("^", rule)),
            )
            return transform(hits, lambda rule: matches_of(rule, text))

        return let_bind(
            when(size(gated) > 0, concat(array_join(tokens, " "), lit(" "))), search
        )

    return sort_array(
        flatten(let_bind(_prefilter_rules(rules, present), matches_of_each))
    )


def _resolve_overlaps(detections: Column) -> Column:
    """The detections that are not suppressed, found by sweeps rather than by comparing all pairs."""

    def survivors(found: Column, priority: Column) -> Column:
        def ends(keep: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                transform(found, lambda it: when(keep(it), it.end).otherwise(0)),
                greatest,
            )

        stronger_starts = transform(
            found, lambda it: when(it.priority > priority, it.start)
        )
        sweeps = make_struct(
            equal_reach=ends(lambda it: it.priority == priority),
            stronger_reach=ends(lambda it: it.priority > priority),
            stronger_ahead=reverse(prefix_scan(reverse(stronger_starts), least)),
        )

        def is_suppressed(it: Column, i: Column, swept: Column) -> Column:
            is_contained = get(swept.equal_reach, i - 1) >= it.end
            is_outranked = (get(swept.stronger_reach, i) > it.start) | (
                get(swept.stronger_ahead, i) < it.end
            )
            return coalesce(is_contained | is_outranked, lit(False))

        return let_bind(
            sweeps,
            lambda swept: F.filter(
                found,
                lambda it, i: (it.priority == priority) & ~is_suppressed(it, i, swept),
            ),
        )

    def of_all_priorities(found: Column) -> Column:
        return flatten(
            transform(
                array_distinct(found.priority),
                lambda priority: survivors(found, priority),
            )
        )

    return sort_array(let_bind(detections, of_all_priorities))


def _format_detections(detections: Column) -> Column:
    return transform(
        F.filter(detections, lambda it: it.label.isNotNull()),
        lambda it: make_struct(
            start=it.start, end=it.end, label=it.label, priority=it.priority
        ),
    )


def _build_scan_summary(n_words: Column, firm: Column, others: Column) -> Column:
    both = concat(firm, others)
    confidence = create_map(
        *(lit(value) for entry in CONFIDENCE.items() for value in entry)
    )
    score = coalesce(try_element_at(confidence, array_max(both.priority)), lit(0.0))
    return struct(n_words, firm, others, sort_array(array_distinct(both.label)), score)
