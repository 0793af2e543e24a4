"""Regular expressions for detecting PII and secrets in text."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

# Common given names that are not also common words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Isabel Jane "
        "Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Monika Olivia Patricia Priya "
        "Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David François Hans Jacques James Javier "
        "John José Joseph Juan Klaus Luis Matthew Michael Mohammed Paul Peter Pierre Richard "
        "Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
# Honorifics that precede a surname.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Mme Monsieur Señor Señora господин госпожа"
)
# Gender-specific suffixes of Russian and Greek surnames.
_GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης η"
# The most common Chinese surnames.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高"


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex matching any of the words, grouped by first letter to limit backtracking."""
    alternatives = (
        f"{prefix}(?:{'|'.join(word[1:] for word in group)})"
        for prefix, group in groupby(sorted(words), lambda word: word[0])
    )
    return f"(?:{'|'.join(alternatives)})"


_GIVEN = _build_alternation(chain(*GIVEN_NAMES.values()))
_TITLE = _build_alternation(_TITLES.split()) + r"\.? "
_ENDING = _build_alternation(_GENDERED_ENDINGS.split()) + "?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
# Chinese is written without spaces, so Han characters may be adjacent to an entity.
_IN_WORD = r"[\p{L}\p{N}&&[^一-鿿]]"
# The start boundary is tested at every character, so a cheap lookbehind rejects most of them first.
_WORD_START = f"(?<![a-z])(?<!{_IN_WORD})"
_WORD_END = f"(?!{_IN_WORD})"
# Formatting characters that may appear between digits without changing the number.
SEPARATORS = r"[ .()\-]"


@dataclass(frozen=True)
class EntityPattern:
    """One entity format: a ``value`` between a ``lead`` and a ``tail`` that identify its type.

    ``hint`` is a cheap lookahead that rejects most words before the full pattern is tried.
    """

    kind: str
    hint: str
    lead: str
    value: str
    tail: str = ""


_NUMBER, _NAME = r"(?=[\d+(])", r"(?=[\p{Lu}г])"
_SECRET_NAME = (
    r"(?i:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|token|password|passwd)"
)
# Patterns matched between word boundaries, in order of precedence.
_WORD_PATTERNS = (
    EntityPattern(
        "email",
        "(?=[^ @]{1,128}+@)",
        "",
        rf"{_IN_WORD}[{_IN_WORD}._%+-]{{0,127}}+@[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}.-]{{0,250}}",
        r"\.[A-Za-z]{2,24}",
    ),
    EntityPattern(
        "secret", "", rf"""{_SECRET_NAME}["']? ?[=:] ?["']?""", r"[\w+/-]{8,}+"
    ),
    EntityPattern(
        "secret",
        "",
        "(?:AKIA|gh[pousr]_|sk-|sk_live_|xox[abp]-|Bearer )",
        r"[\w-]{16,}+",
    ),
    EntityPattern(
        "card", _NUMBER, "", r"\d{4}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"
    ),
    EntityPattern(
        "ipv4", _NUMBER, r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}", r"(?!\.\d)"
    ),
    EntityPattern("ssn", _NUMBER, "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "phone",
        _NUMBER,
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    ),
    EntityPattern(
        "phone", _NUMBER, _COUNTRY_CODE, r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
    ),
    EntityPattern(
        "iban", _NAME, "", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"
    ),
    EntityPattern(
        "person",
        _NAME,
        f"(?:(?:{_TITLE}){{0,2}}(?:{_GIVEN} ){{1,3}}|(?:{_TITLE}){{1,2}}+)",
        rf"(?!{_GIVEN}{_WORD_END})(?:O'|Ma?c|\p{{Lu}}\p{{Ll}}{{1,30}}-)?\p{{Lu}}\p{{Ll}}{{1,30}}?",
        _ENDING,
    ),
    EntityPattern("person", _NAME, f"(?:{_TITLE}){{0,2}}{_GIVEN}", ""),
)
_HAN_NAME = rf"[一-鿿](?<=[{HAN_SURNAMES}])[一-鿿]{{0,2}}?"
_HAN_PERSON = EntityPattern("person", "", "", _HAN_NAME, "(?:先生|女士|小姐)")


def _build_mention_regex() -> str:
    alternatives = [
        hint
        + "(?:"
        + "|".join(pattern.lead + pattern.value + pattern.tail for pattern in group)
        + ")"
        for hint, group in groupby(_WORD_PATTERNS, lambda pattern: pattern.hint)
    ]
    return f"{_WORD_START}(?:{'|'.join(alternatives)}){_WORD_END}|{_HAN_PERSON.value}{_HAN_PERSON.tail}"


MENTION_REGEX = _build_mention_regex()
# Entity kinds that are separator-insensitive and case-insensitive, respectively.
SPACED_KINDS = ["card", "iban", "phone", "ssn"]
CASELESS_KINDS = ["email", "person"]


def parse_mention(mention: Column) -> Column:
    """Parse a ``MENTION_REGEX`` match into a struct of ``kind``, ``lead``, ``value``, ``tail``."""

    def try_parse(pattern: EntityPattern) -> Column:
        regex = rf"\A({pattern.lead})({pattern.value})({pattern.tail})\z"
        fields = [
            regexp_extract(mention, regex, group).alias(name)
            for group, name in enumerate(("lead", "value", "tail"), 1)
        ]
        return when(
            mention.rlike(regex), struct(lit(pattern.kind).alias("kind"), *fields)
        )

    return coalesce(*map(try_parse, (*_WORD_PATTERNS, _HAN_PERSON)))


def normalize_entity(kind: Column, value: Column) -> Column:
    """Return a value's canonical form, stripping separators or lowercasing as its kind requires."""
    stripped = when(kind.isin(SPACED_KINDS), regexp_replace(value, SEPARATORS, ""))
    return stripped.when(kind.isin(CASELESS_KINDS), lower(value)).otherwise(value)
