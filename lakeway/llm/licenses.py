"""Finding licences by their sentences (German et al., 2010), with built-in functions and without a shuffle.

The legal sentences of a text are normalised and mapped to the identifiers of known sentences. Ordered rules then
look for runs of identifiers, which tells apart licences that differ by one clause.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    contains,
    expr,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from lakeway.llm.corpus import annotate, text_or_empty
from lakeway.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORD_PATTERN,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCES,
    LicenseRule,
)

UNKNOWN_SENTENCE = "unknown"

# A single line break ends a sentence only before the usual first words of a notice, as licences are often wrapped.
_SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)\s+|\n[^\w\n]*+\n"
    r"|\n(?=[^\w\n]*+(?:Copyright|All [Rr]ights|Licen[cs]ed|Licen[cs]e:|Released|SPDX|This|Permission|Redistribution))"
)
_NORMALISATION_RULES = (
    (r"©|\(c\)", " copyright "),
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    ("[^a-z0-9.]+", " "),
)
_LICENSE_GRANT_PATTERN = r"\blicensed under\b|\bspdx license identifier\b|\bunder (?:the|a|an) .{0,80}license\b"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: str = LEGAL_KEYWORD_PATTERN,
) -> DataFrame:
    """Add what each whole ``text`` says about its licence.

    * ``sentence_ids``: the known sentences in order, with ``unknown`` for a grant of a licence that is not known.
    * ``licenses``: every licence found, once each, the most restrictive first and ties in the order of the alphabet.
    * ``license`` and ``license_category``: the first of those. Without any, the licence is null and the category is
      ``unknown`` if there were legal sentences, else ``none``.

    A null text is empty, and has no sentences. Each row is scanned alone, whatever its length or id, so repeated
    rows get equal results. Columns with these names are replaced and others are kept.
    """
    legal = f"(?i){legal_words}"
    candidates = F.filter(
        split(text_or_empty(), _SENTENCE_END), lambda sentence: sentence.rlike(legal)
    )
    known = flatten(
        transform(
            transform(candidates, _normalise_sentence),
            lambda text: _match_sentence_ids(text, sentences),
        )
    )
    identifiers = when(text_or_empty().rlike(legal), known).otherwise(
        array().cast("array<string>")
    )
    return annotate(
        docs,
        _let(
            identifiers,
            lambda ids: _let(
                _match_rules(ids, rules), lambda found: _build_report(ids, found)
            ),
        ),
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return transform(array(value), use)[0]


def _normalise_sentence(sentence: Column) -> Column:
    sentence = lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    tested = array(
        *(when(sentence.rlike(pattern), name) for name, pattern in sentences.items())
    )
    return _let(
        array_compact(tested),
        lambda ids: when(
            (size(ids) == 0) & sentence.rlike(_LICENSE_GRANT_PATTERN),
            lit([UNKNOWN_SENTENCE]),
        ).otherwise(ids),
    )


def _rule_to_sql(rule: LicenseRule) -> str:
    run = "".join(f"<{sentence}>" for sentence in rule.sentences)
    rank = CATEGORIES.index(rule.category)
    return f"named_struct('rank', {rank}, 'license', {rule.license!r}, 'category', {rule.category!r}, 'run', {run!r})"


def _match_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """The rules that match, the most restrictive first."""
    table, reserved = (
        expr(f"array({', '.join(map(_rule_to_sql, listed))})")
        for listed in (rules, [ALL_RIGHTS_RESERVED_RULE])
    )
    nothing = F.slice(reserved, 1, 0)

    def try_rule(state: Column, rule: Column) -> Column:
        rest = replace(state["rest"], rule["run"], lit("|"))
        matched = struct(
            rest.alias("rest"), array_append(state["found"], rule).alias("found")
        )
        return when(contains(state["rest"], rule["run"]), matched).otherwise(state)

    def finish(state: Column) -> Column:
        only_reserved = (size(state["found"]) == 0) & contains(
            state["rest"], reserved[0]["run"]
        )
        return when(only_reserved, reserved).otherwise(sort_array(state["found"]))

    start = struct(
        concat(lit("<"), array_join(ids, "><"), lit(">")).alias("rest"),
        nothing.alias("found"),
    )
    return when(size(ids) > 0, aggregate(table, start, try_rule, finish)).otherwise(
        nothing
    )


def _build_report(ids: Column, found: Column) -> Column:
    first = get(found, 0)
    category = coalesce(
        first["category"], when(size(ids) > 0, "unknown").otherwise("none")
    )
    return struct(
        first["license"].alias("license"),
        category.alias("license_category"),
        array_distinct(found["license"]).alias("licenses"),
        ids.alias("sentence_ids"),
    )
