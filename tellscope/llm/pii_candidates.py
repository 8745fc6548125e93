"""PII candidate generation: strict patterns, loose patterns and feature extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellscope.functions.text import translate
from tellscope.llm.spans import find_matches

# Matches that pass validation are always treated as PII. The possessive quantifiers and lookbehinds
# do not affect the results; they prevent quadratic runtime on long runs of digits or letters.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# High-recall patterns whose matches may overlap. The model decides which candidates to keep.
LOOSE_PATTERNS = (
    (
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)*+",
    ),
    (
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)\w++)++",
    ),
    ("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])"),
    ("card", r"[0-9](?<!\w{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?!\w)"),
    ("card", r"[0-9](?<!\w{2})(?:[0-9]{12,18}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?!\w)"),
    (
        "phone",
        r"[0-9(+](?<![\w+].)[0-9]{0,11}+(?:[ .)/-]{1,2}+\(?[0-9]{1,8}+){1,5}+(?!\w)",
    ),
    ("phone", r"[0-9](?<!\w{2})[0-9]{6,12}+(?!\w)"),
    ("national_id", r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    (
        "iban",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    (
        "birth_date",
        r"[0-9](?<![\w./-].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w|[./-][0-9])",
    ),
)

KINDS = tuple(dict.fromkeys([*STRICT_PATTERNS, *(kind for kind, _ in LOOSE_PATTERNS)]))

# Every pattern requires one of these characters, so texts without any can be skipped early.
PREFILTER_PATTERN = r"[0-9@:\[(]"

# Context keywords for each kind, in English, German, French and Spanish. Possessives ("my number")
# and contact phrases ("reach me at") indicate a phone number.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server|from",
    "card": r"\w*card|visa|amex|\w*karte|carte|tarjeta",
    "phone": (
        r"t[eé]l|\w*phone|tel[eé]fon\w*|call|dial|ring|text|sms|whatsapp|fax|mobile?|cell|handy"
        r"|móvil|portable|(?:hot|help|land)line|appelez|llam[ae]\w*|ruf\w*"
        r"|(?:my|his|her|our|their|\w+['’]s|meine|mon|mi) (?:\w+ )?(?:number|line|n[uú]mm?[eé]ro?)"
        r"|(?:me|us|him|her|them|reached) (?:at|on)"
    ),
    "national_id": "ssn|social security|tax id|taxpayer|national (?:id|insurance)",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": r"born|birth\w*|dob|geb(?:oren|urt\w+)|née?|naissance|naci(?:ó|d[oa]|miento)",
}
# Non-PII context: keywords that precede identifiers or quantities, and units that follow a number.
_IDENTIFIER_KEYWORDS = (
    "order|invoice|isbn|issn|ean|sku|serial|version|build|ref|reference|tracking|ticket|part|model"
    "|patent|case|docket|doi|flight|pages?|pp|item|lot|batch|code|booking|receipt|timestamp"
)
_QUANTITY_KEYWORDS = (
    "about|around|almost|nearly|over|than|total|sum|costs?|price|budget|sales|revenue|profit"
    "|population|rose|fell|grew|reached|number of"
)
_UNITS = r"%|€|\$|£|(?:eur|usd|km|kg|ms|people|[a-z]{3,}[^\Wisu]s)\b"

_YEAR = r"(?:1[5-9]|20)\d\d"

# Shape features that describe a value's format rather than its specific digits.
_SHAPE_PATTERNS = {
    "dialled": r"^(?:\+|\(|0\d)",
    "three, three and four digits": r"\d{3}\W{1,2}\d{3}\W\d{4}$",
    "three, two and four digits": r"^\d{3}\W\d\d\W\d{4}$",
    "hexadecimal": "::|[A-Fa-f]",
    "thousands": r"^[1-9]\d{0,2}([ .])\d{3}(?:\1\d{3})*$",
    "round": "000$",
    "date": rf"^(?:\d\d?([./-])\d\d?\1(?:{_YEAR}|\d\d)$|{_YEAR}([./-])\d\d?\2\d\d?\b)",
    "from a year": rf"^{_YEAR}\D",
    "years": rf"^{_YEAR}(?:\W+{_YEAR})+$",
}


def strict_matches(text: Column) -> Column:
    """Return `STRICT_PATTERNS` matches that pass validation. Invalid matches are not rescanned."""

    def is_valid(match):
        value = match["value"]
        digit_count = F.length(_extract_digits(value))
        checks = {
            "ip": F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
            ),
            "card": F.when(digit_count.between(14, 19), _passes_luhn(value)),
            "phone": digit_count.between(10, 15),
        }
        return translate(match["kind"], checks, True)

    return F.filter(find_matches(text, STRICT_PATTERNS.items()), is_valid)


def candidates(text: Column) -> Column:
    """Return all candidates matched by `LOOSE_PATTERNS`."""
    return find_matches(text, LOOSE_PATTERNS)


def features(candidate: Column) -> Column:
    """Build a candidate's feature array from its kind, format and surrounding context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def is_preceded_by(keywords, max_gap=16):
        return before.rlike(rf"(?iU)\b(?:{keywords})\b[^\d\n]{{0,{max_gap}}}\s*$")

    def match_kind_keywords(predicate):
        return translate(
            kind,
            {name: predicate(keywords) for name, keywords in _CONTEXT_KEYWORDS.items()},
            False,
        )

    digit_groups = F.transform(
        F.split(value, r"\D+"), lambda group: group.try_cast("long")
    )
    format_features = [
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit(r"\w+")),
        F.length(F.regexp_extract(value, r"\w+", 0)),
        *(value.contains(separator) for separator in " .:/-"),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS.values()),
        F.coalesce(
            (F.size(digit_groups) > 3) & (digit_groups == F.sort_array(digit_groups)),
            F.lit(False),
        ),
        F.when(kind == "card", _passes_luhn(value)).otherwise(False),
    ]
    # Match context keywords on either side; skip a preceding one if an identifier keyword is closer.
    has_context_keyword = match_kind_keywords(
        lambda keywords: before.rlike(
            rf"(?iU)\b(?:{keywords})\b(?:(?!\b(?:{_IDENTIFIER_KEYWORDS})\b)\D){{0,20}}$"
        )
        | after.rlike(rf"(?iU)^ (?:\(|is (?:\w+ )?)(?:{keywords})\b")
    )
    has_identifier_prefix = is_preceded_by(
        f"(?:{_IDENTIFIER_KEYWORDS}) (?:number|no)", 4
    )
    context_features = [
        has_context_keyword & ~has_identifier_prefix,
        is_preceded_by(_IDENTIFIER_KEYWORDS),
        is_preceded_by(_QUANTITY_KEYWORDS, 8),
        before.rlike(r"\b[A-Z]{2,5} $|[$€£#=/] ?$|\d[.,]$"),
        after.rlike(rf"(?i)^ ?(?:{_UNITS})|^[.,:]\d"),
    ]
    all_features = [
        *(kind == name for name in KINDS),
        *format_features,
        *context_features,
    ]
    return F.array(*(feature.cast("double") for feature in all_features))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(char, index):
        digit = char.cast("int")
        return F.when((index % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), weight_digit
    )
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, digit: total + digit) % 10
        == 0
    )
