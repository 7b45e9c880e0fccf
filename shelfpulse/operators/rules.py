"""Ranked text-matching rules. When several rules match a row, the lowest rank takes precedence."""

import functools
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfpulse.functions.literals import typed_literal
from shelfpulse.functions.text import (
    NON_WORD_CHAR,
    WORD_CHAR,
    normalize_text_key,
    words,
)
from shelfpulse.operators.keyed import lookup
from shelfpulse.session import run_concurrently
from shelfpulse.sources.scratch import materialize

# Maximum number of rules to compile into expressions. Larger rule tables always use a join.
MAX_COMPILED_RULES = 1_000

_RULE_COLUMNS = ["rule_rank", "rule_kind", "label"]
_RULE_TYPE = "struct<rule_rank:bigint,rule_kind:string,label:string>"


@dataclass(frozen=True)
class Matcher(ABC):
    """Strategy for matching rules of one ``kind`` against a text ``column``."""

    kind: str
    column: str

    def normalize(self, text: Column | str) -> Column:
        """Normalise a phrase or text for comparison. The other methods expect normalised input."""
        return normalize_text_key(text)

    def first_position(self, text: Column, positions: dict[str, int]) -> Column | None:
        """Return an expression for the position of the first matching phrase, or None if no cheap one exists."""
        return None

    @abstractmethod
    def phrase_anchor(self, phrase: Column) -> Column:
        """Return the phrase's join key, which must be in the ``text_anchors`` of every text it matches."""

    @abstractmethod
    def text_anchors(self, text: Column) -> Column:
        """Return the array of join keys used to look up candidate phrases for a text."""

    @abstractmethod
    def confirms(self, text: Column, phrase: Column) -> Column:
        """Return whether a candidate phrase from the anchor join actually matches the text."""


class ExactMatcher(Matcher):
    """Matches phrases that equal the whole text, ignoring differences in case and spacing."""

    def first_position(self, text: Column, positions: dict[str, int]) -> Column:
        return try_element_at(typed_literal(positions, "map<string,int>"), text)

    def phrase_anchor(self, phrase: Column) -> Column:
        return phrase

    def text_anchors(self, text: Column) -> Column:
        return array(text)

    def confirms(self, text: Column, phrase: Column) -> Column:
        return text == phrase


class WholeWordMatcher(Matcher):
    """Matches phrases on word boundaries, with no adjacent letter, digit or underscore."""

    def phrase_anchor(self, phrase: Column) -> Column:
        return regexp_extract(phrase, f"{WORD_CHAR}+", 0)

    def text_anchors(self, text: Column) -> Column:
        return array_append(words(text), "")

    def confirms(self, text: Column, phrase: Column) -> Column:
        # Normalised text has no tabs or newlines, so they are safe to use as word boundary markers.
        def mark_word_boundaries(value: Column) -> Column:
            return concat(
                lit("\t"), regexp_replace(value, NON_WORD_CHAR, "\n$0\t"), lit("\n")
            )

        return (phrase != "") & contains(
            mark_word_boundaries(text), mark_word_boundaries(phrase)
        )


class SubstringMatcher(Matcher):
    """Matches phrases as case-insensitive substrings, including inside longer words."""

    TRIGRAM = "(?s)(?=(...))"

    def normalize(self, text: Column | str) -> Column:
        return lower(text)

    def first_position(self, text: Column, positions: dict[str, int]) -> Column:
        return coalesce(
            *(
                when(contains(text, lit(phrase)), pos)
                for phrase, pos in positions.items()
            )
        )

    def phrase_anchor(self, phrase: Column) -> Column:
        return regexp_extract(phrase, self.TRIGRAM, 1)

    def text_anchors(self, text: Column) -> Column:
        return array_append(regexp_extract_all(text, lit(self.TRIGRAM), 1), "")

    def confirms(self, text: Column, phrase: Column) -> Column:
        return contains(text, phrase)


class RuleSet:
    """A rule table (``rule_rank``, ``rule_kind``, ``phrase``, ``label``) with a matcher per rule kind.

    Null texts and rules whose kind has no matcher never match.

    In the general case, each distinct text is matched once via an equi-join with the rules, and the result
    is joined back to the input. If there are at most ``max_compiled`` rules, kinds that are cheap to
    evaluate are compiled into column expressions instead, avoiding the second pass and the join.
    """

    def __init__(
        self,
        rules: DataFrame,
        matchers: Sequence[Matcher],
        max_compiled: int = MAX_COMPILED_RULES,
    ) -> None:
        kind = col("rule_kind")
        phrase = coalesce(
            *(
                when(kind == matcher.kind, matcher.normalize("phrase"))
                for matcher in matchers
            )
        )
        self._rules = rules.filter(kind.isin([m.kind for m in matchers])).select(
            *_RULE_COLUMNS, phrase.alias("phrase")
        )
        self._matchers = matchers
        self._max_compiled = max_compiled

    def with_winner(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a struct column with the rank, kind and label of the highest-priority match, or null if none."""
        join_matchers = [
            matcher for matcher in self._matchers if matcher not in self._compiled
        ]
        # Project the normalised text as a column so it is computed once rather than once per phrase.
        normalized_texts = {
            f"{matcher.kind}_text": matcher.normalize(matcher.column)
            for matcher in self._compiled
        }
        first_matches = [
            *self._compiled.values(),
            *(get(f"{matcher.kind}_rules", 0) for matcher in join_matchers),
        ]
        matched_df = self._join_matches(df, join_matchers).withColumns(normalized_texts)
        # Predicate pushdown would inline a plain expression and re-evaluate every rule. A generator prevents that.
        return matched_df.select(
            *df.columns,
            explode(array(least(*first_matches, lit(None)))).alias(output_column),
        )

    def with_matches(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add an array column of all matching rules, highest priority first."""
        matches_by_kind = array_compact(
            array(*(f"{matcher.kind}_rules" for matcher in self._matchers))
        )
        matched_df = self._join_matches(df, self._matchers)
        return matched_df.select(
            *df.columns, sort_array(flatten(matches_by_kind)).alias(output_column)
        )

    def _join_matches(self, df: DataFrame, matchers: Sequence[Matcher]) -> DataFrame:
        """Join each kind's matches, materialising them first so Spark knows if they are small enough to broadcast."""
        write_jobs = [
            functools.partial(materialize, self._matches(df, matcher), "rules")
            for matcher in matchers
        ]
        for matcher, matches in zip(
            matchers, run_concurrently(df.sparkSession, *write_jobs)
        ):
            df = lookup(df, matches, [matcher.column])
        return df

    def _matches(self, df: DataFrame, matcher: Matcher) -> DataFrame:
        """Return each distinct text matched by rules of the matcher's kind, with those rules sorted by rank."""
        text, phrase = col("text"), col("phrase")
        rules = self._rules.filter(col("rule_kind") == matcher.kind)
        return (
            df.select(matcher.column)
            .distinct()
            .withColumn("text", matcher.normalize(matcher.column))
            .withColumn("anchor", explode(array_distinct(matcher.text_anchors(text))))
            .join(rules.withColumn("anchor", matcher.phrase_anchor(phrase)), "anchor")
            .filter(matcher.confirms(text, phrase))
            .groupBy(matcher.column)
            .agg(
                sort_array(collect_list(struct(*_RULE_COLUMNS))).alias(
                    f"{matcher.kind}_rules"
                )
            )
        )

    @functools.cached_property
    def _compiled(self) -> dict[Matcher, Column]:
        """Map each matcher that needs no join to the expression for its first matching rule."""
        rules = sorted(self._rules.take(self._max_compiled + 1))
        if len(rules) > self._max_compiled:
            return {}
        match_exprs = {
            m: _first_matching_rule(
                m, [rule for rule in rules if rule.rule_kind == m.kind]
            )
            for m in self._matchers
        }
        return {
            matcher: expr for matcher, expr in match_exprs.items() if expr is not None
        }


def _first_matching_rule(matcher: Matcher, rules: list[Row]) -> Column | None:
    if not rules:
        return lit(None).cast(_RULE_TYPE)
    positions = {}
    for position, rule in enumerate(rules):
        positions.setdefault(rule.phrase, position)
    match_position = matcher.first_position(col(f"{matcher.kind}_text"), positions)
    rule_structs = [{name: rule[name] for name in _RULE_COLUMNS} for rule in rules]
    return (
        None
        if match_position is None
        else get(typed_literal(rule_structs, f"array<{_RULE_TYPE}>"), match_position)
    )
