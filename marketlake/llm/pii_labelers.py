"""PII detection rules: exact formats, looser candidate patterns, and the labelers that vote on candidates.

The patterns use possessive quantifiers and match only from the start of a run, so Java evaluates them in
linear time and without recursion, regardless of the length of a run of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.spans import let

# Masks exact-format PII while the rest of the text is searched for candidates.
MASK_CHAR = "\ue000"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        return F.when(index % 2 == 1, doubled[digit.cast("int")]).otherwise(
            digit.cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def _is_card(value: Column, fewest_digits: int = 16) -> Column:
    def is_valid(digits: Column) -> Column:
        return F.when(
            F.length(digits).between(fewest_digits, 19), _passes_luhn(digits)
        ).otherwise(False)

    return let(_extract_digits(value), is_valid)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _passes_mod_97(iban: Column) -> Column:
    rotated = F.regexp_replace(F.translate(iban, " ", ""), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda remainder, n: (remainder * F.when(n > 9, 100).otherwise(10) + n)
            % 97,
        )
        == 1
    )


# Exact formats that are always treated as PII: each kind's pattern and the validator a match must pass.
BASE_FORMATS = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


@dataclass(frozen=True)
class PiiPattern:
    """Regexes for one kind of candidate PII: a loose ``pattern``, its canonical ``strict`` form, and context ``cues``."""

    kind: str
    pattern: str
    strict: str
    cues: str


_CAPITALISED = r"\p{Lu}\p{Ll}{1,20}+"
_HONORIFIC = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|Srta)\.? "
_MASKED_AT = r"(?: ?[\[({](?:at|AT)[\])}] ?| @ )"
_MASKED_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| dot |\.)"

# Order matters: when several patterns match, the first takes precedence.
PII_PATTERNS = (
    PiiPattern(
        "masked_email",
        rf"[A-Za-z0-9._%+-]{{1,64}}+{_MASKED_AT}[A-Za-z0-9-]{{1,63}}+(?:{_MASKED_DOT}[A-Za-z0-9-]{{1,63}}+){{1,4}}",
        r".+[\[({](?:at|AT)[\])}].+",
        "e-?mail|mail|contact|write|courriel|correo",
    ),
    PiiPattern(
        "bank_account",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4})(?: [0-9]{4})+(?: [0-9]{1,3})?",
        "iban|account|konto|compte|cuenta",
    ),
    PiiPattern(
        "national_id",
        r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        "ssn|social security|national id|tax id",
    ),
    PiiPattern(
        "birth_date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        "(?!)",
        "born|birth|birthday|dob|geboren|née? le|naissance|nacid[oa]|nacimiento",
    ),
    PiiPattern(
        "account_number",
        r"[0-9]{4}(?:[ -]?[0-9]){9,15}",
        r"[0-9]{4}(?:[ -][0-9]{4}){3}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}",
        "card|visa|mastercard|amex|account|karte|carte|tarjeta",
    ),
    PiiPattern(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2})[ .-]?[0-9](?:[ .-]?[0-9]){4,9}",
        r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
        "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    PiiPattern(
        "address",
        rf"[0-9]{{1,5}},? (?:(?:rue|avenue|calle) )?{_CAPITALISED}(?: {_CAPITALISED}){{0,3}}",
        "(?!)",
        "address|lives at|ship to|adresse|habite|dirección",
    ),
    PiiPattern(
        "name",
        rf"{_HONORIFIC}{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}|{_CAPITALISED}(?:[ -]{_CAPITALISED}){{1,3}}",
        rf"{_HONORIFIC}.+",
        "name is|name:|named|dear|signed|sincerely|regards|heiße|m'appelle|me llamo",
    ),
)

_ANY_PII_PATTERN = "|".join(spec.pattern for spec in PII_PATTERNS)
CANDIDATE_PATTERN = rf"(?<![\p{{L}}0-9])(?:{_ANY_PII_PATTERN})(?![\p{{L}}0-9])"


def candidate_kind(value: Column) -> Column:
    """Return the PII kind of a ``CANDIDATE_PATTERN`` match."""
    return F.coalesce(
        *(
            F.when(value.rlike(f"^(?:{spec.pattern})$"), spec.kind)
            for spec in PII_PATTERNS
        )
    )


# Gazetteers for English, German, French and Spanish.
GIVEN_NAMES = """
alice ana andrea andreas anna anne antonio barbara carlos carmen charles claire daniel david elena elizabeth emily
emma francisco hans helen isabel james jane javier jean jennifer john josé joseph juan julia karen klaus laura linda
lisa louis lucía luis manuel maria maría marie mary michael michel monika nathalie nicolas olivia patricia paul peter
philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()
FAMILY_NAMES = """
anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gómez gonzález
harris hernández hoffmann jackson johnson jones laurent lefebvre leroy lewis lópez martin martínez meyer miller
moore moreau müller pérez robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber
williams wilson
""".split()
STREET_WORDS = "avenue ave boulevard blvd calle court drive lane road rd rue square strasse straße street".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()
INSTITUTION_WORDS = """
airport bank church city college company corporation county foundation gmbh hospital inc institute library license
ltd museum prize saint san santa school university
""".split()


def _gazetteer_matcher(
    gazetteer: list[str], *kinds: str, followed_by: str = ""
) -> Callable[[Column], Column]:
    word_pattern = rf"(?<!\p{{L}})(?iu:{'|'.join(gazetteer)})(?!\p{{L}}){followed_by}"
    return lambda candidate: candidate["kind"].isin(*kinds) & candidate["value"].rlike(
        word_pattern
    )


def _dispatch_by_kind(
    candidate: Column, predicate: Callable[[PiiPattern], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(candidate["kind"] == spec.kind, predicate(spec))
            for spec in PII_PATTERNS
        )
    )


def _has_strict_form(candidate: Column) -> Column:
    """Check for a strict pattern match, excluding placeholders because they are well-formed by design."""
    matches_strict = _dispatch_by_kind(
        candidate, lambda spec: candidate["value"].rlike(f"^(?:{spec.strict})$")
    )
    return matches_strict & ~_is_placeholder(candidate)


def _has_checksum(candidate: Column) -> Column:
    kind = candidate["kind"]
    value = candidate["value"]
    is_card = F.when(kind == "account_number", _is_card(value, fewest_digits=13))
    return is_card.when(kind == "bank_account", _passes_mod_97(value)).otherwise(False)


def _is_placeholder(candidate: Column) -> Column:
    has_dummy_digits = _extract_digits(candidate["value"]).rlike(
        r"^([0-9])\1{6,}$|^0?123456"
    )
    return has_dummy_digits | candidate["value"].rlike(
        r"(?<!\p{L})(\p{L}+) \1(?!\p{L})"
    )


def _follows_cue(candidate: Column) -> Column:
    at_most_two_words = r"(?:[^\p{L}]+\p{Ll}{1,8}){0,2}[^\p{L}]*\z"
    return _dispatch_by_kind(
        candidate,
        lambda spec: candidate["before"].rlike(
            rf"(?<!\p{{L}})(?iu:{spec.cues}){at_most_two_words}"
        ),
    )


def _is_number_beside_personal_data(candidate: Column) -> Column:
    is_near_pii = F.concat(candidate["before"], candidate["after"]).contains(MASK_CHAR)
    return (
        candidate["kind"].isin("national_id", "account_number", "local_phone")
        & is_near_pii
    )


def _follows_reference_word(candidate: Column) -> Column:
    keywords = "order|invoice|isbn|ean|serial|tracking|ticket|version|build|sku|reference|timestamp|chapter|page"
    return candidate["before"].rlike(
        rf"(?i)\b(?:{keywords})(?: (?:number|no|id))?\W{{0,3}}\z"
    )


def _is_quantity(candidate: Column) -> Column:
    has_unit = candidate["after"].rlike(
        r"(?i)^ ?(?:bytes|kg|km|ms|usd|eur|dollars|euros)\b"
    )
    return has_unit | candidate["before"].rlike(r"(?<!\S)[$€£] ?\z")


@dataclass(frozen=True)
class Labeler:
    """A labeling function that emits ``vote`` (1 for PII, -1 for non-PII) when ``fires`` is true, and otherwise abstains."""

    name: str
    family: str
    vote: int
    fires: Callable[[Column], Column]


LABELERS = (
    Labeler("strict_form", "regex", 1, _has_strict_form),
    Labeler(
        "card_length",
        "regex",
        1,
        lambda candidate: candidate["value"].rlike("^[0-9]{16}$"),
    ),
    Labeler("checksum", "regex", 1, _has_checksum),
    Labeler("placeholder", "regex", -1, _is_placeholder),
    Labeler(
        "given_name",
        "gazetteer",
        1,
        _gazetteer_matcher(GIVEN_NAMES, "name", "masked_email"),
    ),
    Labeler(
        "family_name",
        "gazetteer",
        1,
        _gazetteer_matcher(
            FAMILY_NAMES, "name", "masked_email", followed_by=r"(?! \p{Lu})"
        ),
    ),
    Labeler("street", "gazetteer", 1, _gazetteer_matcher(STREET_WORDS, "address")),
    Labeler(
        "mail_provider",
        "gazetteer",
        1,
        _gazetteer_matcher(MAIL_PROVIDERS, "masked_email"),
    ),
    Labeler(
        "institution",
        "gazetteer",
        -1,
        _gazetteer_matcher(INSTITUTION_WORDS + STREET_WORDS, "name"),
    ),
    Labeler("cue", "context", 1, _follows_cue),
    Labeler("beside_personal_data", "context", 1, _is_number_beside_personal_data),
    Labeler("reference_word", "context", -1, _follows_reference_word),
    Labeler("quantity", "context", -1, _is_quantity),
)
