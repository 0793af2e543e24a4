"""Column expressions that derive format-preserving PII surrogates from a secret key."""

import hmac
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    sha2,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from rowtide.llm.columns import collection_lit
from rowtide.llm.entities import (
    CASELESS_KINDS,
    GIVEN_NAMES,
    HAN_SURNAMES,
    SEPARATORS,
    SPACED_KINDS,
)

# After this many collisions a format is considered exhausted and longer surrogates are allowed.
STRICT_ATTEMPTS = 6

# Vowels and consonants of the Latin, Cyrillic and Greek scripts, and accented Latin letters.
_CASED = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäåèéêëíîïòóôöøùúûü", "çčłñřšž"]
_CASED += [
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρτφχψ",
]
# Common characters in female and male Chinese given names, respectively.
_HAN_GIVEN = ["芳娜丽敏静秀英玲婷", "伟强磊军勇杰涛明刚"]
# A character's replacement is drawn from the first alphabet that contains it.
_ALPHABETS = [
    string.digits,
    *_CASED,
    *map(str.upper, _CASED),
    HAN_SURNAMES,
    *_HAN_GIVEN,
]
_HEX_ALPHABETS = [string.digits, "abcdef", "ABCDEF"]
# Other letters fall back to one of the 16 code points starting at their script's entry here.
_SCRIPT_STARTS = {
    "Arabic": "ب",
    "Cyrillic": "а",
    "Devanagari": "क",
    "Greek": "α",
    "Han": "中",
    "Hangul": "가",
    "Hebrew": "א",
    "Hiragana": "か",
    "Katakana": "カ",
    "Thai": "ก",
    "Alphabetic": "a",
}


def propose_surrogate(
    kind: Column, entity: Column, secret_key: str, attempt: int
) -> Column:
    """Generate a candidate surrogate in the entity's format. Attempts are independent."""
    inner_hash = sha2(
        concat_ws("\x1f", lit(secret_key), lit(str(attempt)), kind, entity), 256
    )
    seed = sha2(concat(lit(secret_key), inner_hash), 256)
    extra_chars = max(attempt - STRICT_ATTEMPTS + 1, 0)
    template = concat(entity, repeat(right(entity, lit(1)), extra_chars))

    def generate_from_seed(seed: Column) -> Column:
        network_digit = left(entity, lit(1))
        leading_digit = _random_char(lit("23457"), seed, -1)

        def apply_format_rules(randomized: Column) -> Column:
            return (
                when(
                    kind == "ipv4",
                    _surrogate_ip_address(entity, seed, any_length=extra_chars > 0),
                )
                .when(
                    kind == "card",
                    _with_luhn_digit(overlay(randomized, network_digit, 1)),
                )
                .when(
                    kind == "iban",
                    _build_iban(left(entity, lit(2)), substr(randomized, lit(5))),
                )
                .when(kind.isin("phone", "ssn"), overlay(randomized, leading_digit, 1))
                .otherwise(randomized)
            )

        return _let(
            _randomize_chars(template, seed, kind == "secret"), apply_format_rules
        )

    return _let(seed, generate_from_seed)


def match_original_format(kind: Column, original: Column, surrogate: Column) -> Column:
    """Apply the original mention's separators and capitalization to the surrogate."""

    def append_char(acc: Column, character: Column) -> Column:
        is_separator = kind.isin(SPACED_KINDS) & character.rlike(SEPARATORS)
        next_char = substr(surrogate, acc["used"] + 1, lit(1))
        cased = when(character != lower(character), upper(next_char)).otherwise(
            next_char
        )
        text = concat(acc["text"], when(is_separator, character).otherwise(cased))
        num_consumed = acc["used"] + (~is_separator).cast("int")
        return struct(text.alias("text"), num_consumed.alias("used"))

    formatted = aggregate(
        _split_chars(original),
        struct(lit("").alias("text"), lit(0).alias("used")),
        append_char,
        lambda acc: concat(acc["text"], substr(surrogate, acc["used"] + 1)),
    )
    return when(kind.isin(SPACED_KINDS + CASELESS_KINDS), formatted).otherwise(
        surrogate
    )


def replace_given_names(text: Column, secret_key: str) -> Column:
    """Replace each given name with the next of the same script and gender, in keyed HMAC order."""
    replacements = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        replacements.update(zip(cycle, [*cycle[1:], cycle[0]]))
    lookup = collection_lit(replacements, "map<string, string>")
    replaced = transform(split(text, " "), lambda word: coalesce(lookup[word], word))
    return array_join(replaced, " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _random_index(seed: Column, position: Column | int, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, lit(position)), num_choices).cast("int")


def _random_char(alphabet: Column, seed: Column, position: Column | int) -> Column:
    return substr(alphabet, _random_index(seed, position, length(alphabet)) + 1, lit(1))


def _randomize_chars(template: Column, seed: Column, may_be_hex: Column) -> Column:
    """Randomize letters and digits within their character class, preserving other characters."""
    script_alphabets = {
        script: "".join(chr(ord(start) + offset) for offset in range(16))
        for script, start in _SCRIPT_STARTS.items()
    }

    def randomize(alphabets: Column) -> Column:
        def replace_char(character: Column, position: Column) -> Column:
            first_match = get(
                F.filter(alphabets, lambda alphabet: alphabet.contains(character)), 0
            )
            script_fallbacks = [
                when(character.rlike(rf"\p{{Is{script}}}"), letters)
                for script, letters in script_alphabets.items()
            ]
            alphabet = coalesce(first_match, *script_fallbacks, character)
            return _let(alphabet, lambda letters: _random_char(letters, seed, position))

        return array_join(transform(_split_chars(template), replace_char), "")

    is_hex = may_be_hex & template.rlike(r"\A[0-9a-fA-F-]+\z")
    hex_alphabets, default_alphabets = (
        collection_lit(charsets, "array<string>")
        for charsets in (_HEX_ALPHABETS, _ALPHABETS)
    )
    return _let(when(is_hex, hex_alphabets).otherwise(default_alphabets), randomize)


def _surrogate_ip_address(entity: Column, seed: Column, any_length: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if any_length:
            return _random_index(seed, position, lit(256)).cast("string")
        limits = collection_lit([0, 10, 100, 256], "array<int>")
        low = limits[length(octet) - 1]
        high = limits[length(octet)]
        return (low + _random_index(seed, position, high - low)).cast("string")

    return array_join(transform(split(entity, r"\."), replace_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = left(number, length(number) - 1)
    terms = transform(_split_chars(reverse(payload)), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN by prefixing the account with its country code and mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(account, country, lit("00"))
    remainder = aggregate(_split_chars(rotated), lit(0), update_remainder)
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
