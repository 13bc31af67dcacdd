"""Patterns that generate candidate PII spans, and the labelers that vote on them.

Patterns use possessive quantifiers and only match from the start of a run of their characters, so
they take linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.columns import find_all

# Gazetteers: words within a span that are evidence for or against it being PII.
GIVEN_NAMES = """
    Ahmed Alice Andrew Anna Barbara Carlos Carmen Charles Daniel David Elena Elizabeth Emily Emma
    Fatima George Hans James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen
    Klaus Laura Linda Lucas Maria María Marie Mary Matthew Michael Mohammed Olga Olivia Patricia
    Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas William Yuki"""
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us"
)
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ sk_live_"
PLACE_AND_ORG_WORDS = """
    Bank City College Company County Foundation General Hospital Institute License Museum National
    Park Public School Software States Street University"""

# Context cues: words shortly before a span that are evidence for or against it being PII.
EMAIL_CUES = "contact e-mail email mail mailto reach write"
IP_CUES = "address client host ip server"
CARD_CUES = "amex card credit debit mastercard payment visa"
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
ID_CUES = "security ssn taxpayer"
ADDRESS_CUES = "address deliver lives resides ship"
NAME_CUES = "contact dear dr frau herr madame monsieur mr mrs ms name named patient señor señora signed"
SECRET_CUES = "api_key apikey bearer key passwd password secret token"
NEGATIVE_CUES = "build checksum commit invoice isbn md5 order release section serial sha1 sha256 sku version"


def _one_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _digit_count(span: Column) -> Column:
    return F.size(find_all(span, "[0-9]"))


def _is_ip(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card(span: Column) -> Column:
    """Check that the span has 13 to 19 digits and a valid Luhn checksum."""

    def to_luhn_value(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    total = F.aggregate(
        F.transform(F.reverse(find_all(span, "[0-9]")), to_luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return _digit_count(span).between(13, 19) & (total % 10 == 0)


@dataclass(frozen=True)
class SpanFinder:
    """Defines candidate spans of a `kind` as the leftmost non-overlapping matches of `pattern`.

    The pattern only runs on texts that contain one of the substrings in `needs`. `is_valid` validates
    the format of a match; if `is_base`, a valid match is PII regardless of the labelers' votes. `known`
    and `harmless` are positive and negative gazetteer patterns for the span, and `cues` are context
    words that may precede it.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...]
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    known: str | None = None
    harmless: str | None = None
    is_base: bool = False


_DIGITS = tuple("0123456789")
_KNOWN_DOMAIN = rf"(?i)[. \])]{_one_of(TOP_LEVEL_DOMAINS)}$"

FINDERS = (
    SpanFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
        cues=EMAIL_CUES,
        is_valid=lambda span: F.lit(True),
        known=_KNOWN_DOMAIN,
        harmless="(?i)^(?:info|no-?reply|support)@",
        is_base=True,
    ),
    SpanFinder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_DIGITS,
        cues=IP_CUES,
        is_valid=_is_ip,
        harmless=r"^(?:0|127|255)\.",
        is_base=True,
    ),
    SpanFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        needs=_DIGITS,
        cues=CARD_CUES,
        is_valid=_is_card,
        known="^(?:3[47]|4|5[1-5]|6011)",
        is_base=True,
    ),
    SpanFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=("+",),
        cues=PHONE_CUES,
        is_valid=lambda span: _digit_count(span).between(9, 15),
        known=r"^\+(?:1|33|34|44|49|81|86|91)",
        is_base=True,
    ),
    SpanFinder(
        "email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=("(at)", "[at]"),
        cues=EMAIL_CUES,
        is_valid=lambda span: span.rlike("[A-Za-z]{2}$"),
        known=_KNOWN_DOMAIN,
    ),
    SpanFinder(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9](?<![0-9+]{2})[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs=_DIGITS,
        cues=PHONE_CUES,
        is_valid=lambda span: span.rlike(r"^\(?[2-9][0-9]{2}[^0-9]+[2-9]"),
        harmless=r"^\(?8(?:00|77|88)",
    ),
    SpanFinder(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs=("-",),
        cues=ID_CUES,
        is_valid=lambda span: ~span.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    SpanFinder(
        "address",
        r"[0-9](?<![\w.-][0-9])[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,3}+",
        needs=_DIGITS,
        cues=ADDRESS_CUES,
        known=rf" {_one_of(STREET_WORDS)}(?: |$)",
    ),
    # Match the last two words of a capitalised run, to exclude a title or a sentence's first word.
    SpanFinder(
        "name",
        r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        needs=(" ",),
        cues=NAME_CUES,
        known=f"^{_one_of(GIVEN_NAMES)} ",
        harmless=f"(?:^| ){_one_of(PLACE_AND_ORG_WORDS)}(?: |$)",
    ),
    SpanFinder(
        "secret",
        r"(?<!\w)(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{16,}+",
        needs=_DIGITS,
        cues=SECRET_CUES,
        known=f"^{_one_of(KEY_PREFIXES)}",
        harmless="(?i)changeme|placeholder",
    ),
)
KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))


def _vote(text: Column, pattern: str | None, vote: int) -> Column:
    return F.when(text.rlike(pattern), vote).otherwise(0) if pattern else F.lit(0)


def _preceding_cue_pattern(cues: str) -> str:
    """Build a regex matching a cue, plus at most one more word, at the end of a span's left context."""
    return rf"(?iu)(?<!\p{{L}}){_one_of(cues)}(?:[^\p{{L}}\p{{N}}]++\p{{L}}++)?[^\p{{L}}\p{{N}}]++\z"


def _vote_on_format(finder: SpanFinder, found: Column) -> Column:
    return (
        F.when(finder.is_valid(found["span"]), 1).otherwise(-1)
        if finder.is_valid
        else F.lit(0)
    )


def _vote_on_word_boundary(finder: SpanFinder, found: Column) -> Column:
    adjacent_chars = F.concat(
        F.right(found["before"], F.lit(1)), F.left(found["after"], F.lit(1))
    )
    return _vote(adjacent_chars, r"[\p{L}\p{N}]", -1)


# Each labeler takes a finder and a struct of `span`, `before` and `after`, and returns 1 (PII),
# -1 (not PII) or 0 (abstain).
LABELERS: dict[str, Callable[[SpanFinder, Column], Column]] = {
    "regex_format": _vote_on_format,
    "regex_inside_a_word": _vote_on_word_boundary,
    "regex_filler": lambda _, found: _vote(found["span"], r"(\w)\1{7}|^(\S++) \2$", -1),
    "gazetteer_known": lambda finder, found: _vote(found["span"], finder.known, 1),
    "gazetteer_harmless": lambda finder, found: _vote(
        found["span"], finder.harmless, -1
    ),
    "context_cue": lambda finder, found: _vote(
        found["before"], _preceding_cue_pattern(finder.cues), 1
    ),
    "context_counter_cue": lambda _, found: _vote(
        found["before"], _preceding_cue_pattern(NEGATIVE_CUES), -1
    ),
}
