"""PII candidate patterns, and the regex, gazetteer and context labelers that vote on each candidate.

Labelers read a candidate's ``kind`` and ``value``, and the text just ``before`` and ``after`` it. The patterns use
possessive quantifiers and match only at the start of a character run, so they take linear time without recursion.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PiiKind(NamedTuple):
    """A candidate regex (``pattern``), a text prefilter (``guard``) and keywords that precede a match (``cues``)."""

    pattern: str
    guard: str
    cues: str


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|reach|write"
_HOST_CUES = "address|client|host|ip|ipv6|login|server"
_CARD_CUES = "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"

# The base kinds come first. Their valid matches are always reported; all other spans are up to the classifier.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = {
    "email": PiiKind(
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _MAIL_CUES,
    ),
    "ip": PiiKind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _DIGIT, _HOST_CUES),
    "card": PiiKind(
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+", _DIGIT, _CARD_CUES
    ),
    "phone": PiiKind(r"\+[0-9][ ().0-9-]+[0-9]", _DIGIT, _PHONE_CUES),
    "spelled_email": PiiKind(
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"[\[(]at[\])]",
        _MAIL_CUES,
    ),
    "ipv6": PiiKind(
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        _DIGIT,
        _HOST_CUES,
    ),
    "short_card": PiiKind(
        r"(?<![0-9])[3-6](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])", _DIGIT, _CARD_CUES
    ),
    "local_phone": PiiKind(
        r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ ./-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _DIGIT,
        _PHONE_CUES,
    ),
    "national_id": PiiKind(
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGIT,
        "social security|ssn|taxpayer",
    ),
    "bank_account": PiiKind(
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _DIGIT,
        "account|bank|iban|konto",
    ),
    "secret": PiiKind(
        r"""(?<=[=:] ?["']?)[\w-]{20,}+""",
        "[=:]",
        "api_?key|key|passwd|password|secret|token",
    ),
    "address": PiiKind(
        r"(?<!\w)[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        _DIGIT,
        "address|deliver|lives?|living|moved|resides?|ship",
    ),
    "name": PiiKind(
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Herr|Mr|Mrs|Ms)(?: \p{Lu}\p{Ll}++){1,2}+",
        "",
        "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|named|prof|regards|señor|señora|signed|sincerely",
    ),
}

# Gazetteers: common names in four languages, location and organisation terms, and well-known identifier components.
_GIVEN_NAMES = (
    "Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Claire Daniel David Elizabeth Emily Emma Hans James Jane "
    "Jean Jennifer John José Juan Julia Klaus Laura Linda Luis Maria Marie María Mary Michael Michel Patricia Paul "
    "Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William"
)
_FAMILY_NAMES = (
    "Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Johnson "
    "Jones López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Schmidt Schneider Smith Sánchez Taylor "
    "Wagner Weber Williams Wilson"
)
_NAME_STOPWORDS = (
    "Bank City Commons Company Corporation County East Foundation General Group Inc Institute International Lake "
    "License Ltd National New North Public River San South States Street The United University West"
)
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
_MAIL_DOMAINS = "com de edu es fr gmail gov hotmail net org outlook uk yahoo"
_CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[0468]|37|35|6011|65)"
_TECHNICAL_CUES = "build|checksum|commit|doi|invoice|isbn|order|part|release|serial|sha[0-9]*|sku|tracking|version"

_COMMON_DIGIT_GROUPS = (
    r"\([0-9]{3}\) ?[0-9]{3}-|^[0-9]{3}-[0-9]{2,3}-|^([0-9]{4}[ -]){3}"
)
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def is_valid_candidate() -> Column:
    """Return whether a candidate passes its kind's range or checksum validation, or null if the kind has none."""
    value, digits = F.col("value"), _extract_digits()
    return _select_by_kind(
        email=F.lit(True),
        ip=value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        card=F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
            False
        ),
        phone=F.length(digits).between(8, 15),
        spelled_email=F.lit(True),
        ipv6=(F.regexp_count(value, F.lit("::")) == 1)
        | value.rlike(r"^(?:\w+:){7}\w+$"),
        short_card=_passes_luhn(digits),
        national_id=~value.rlike("^(?:000|666|9)|-00-|-0000"),
        bank_account=_passes_mod_97(F.replace(value, F.lit(" "))),
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote: 1 for PII, -1 for non-PII or 0 to abstain. Labelers may read the ``valid`` column."""
    value = F.col("value")
    kind = F.col("kind")
    digits = _extract_digits()
    has_cue = _select_by_kind(
        **{name: _is_preceded_by(spec.cues) for name, spec in KINDS.items()}
    )
    votes = {
        "regex_check_digits": F.col("valid"),
        "regex_customary_layout": _true_or_null(value.rlike(_COMMON_DIGIT_GROUPS)),
        "regex_inside_a_token": ~_true_or_null(
            F.col("before").rlike(r"\w\z") | F.col("after").rlike(r"^\w")
        ),
        "regex_filler": ~_true_or_null(digits.rlike(r"^([0-9])\1{7}|^0?123456789")),
        "gazetteer_given_name": _true_or_null(
            (kind == "name") & _matches_gazetteer(_GIVEN_NAMES)
        ),
        "gazetteer_family_name": _true_or_null(
            (kind == "name") & _matches_gazetteer(_FAMILY_NAMES)
        ),
        "gazetteer_place_or_body": ~_true_or_null(
            (kind == "name") & _matches_gazetteer(_NAME_STOPWORDS)
        ),
        "gazetteer_street_type": _select_by_kind(
            address=_matches_gazetteer(_STREET_TYPES)
        ),
        "gazetteer_mail_domain": _true_or_null(
            kind.endswith("email") & _matches_gazetteer(_MAIL_DOMAINS)
        ),
        "gazetteer_card_issuer": F.when(
            kind.endswith("card"), digits.rlike(_CARD_ISSUERS)
        ),
        "context_announced": F.when(
            has_cue | kind.isin("name", "secret", "short_card"), has_cue
        ),
        "context_technical": ~_true_or_null(_is_preceded_by(_TECHNICAL_CUES)),
    }
    return {
        name: F.coalesce(2 * vote.cast("int") - 1, F.lit(0))
        for name, vote in votes.items()
    }


def shape_features() -> list[Column]:
    """Return the classifier's non-vote features: the one-hot encoded kind and shape flags that no labeler uses."""
    follows_label = F.col("before").rlike(r"[:=]\W{0,3}\z")
    starts_sentence = F.col("before").rlike(r"(?:^|[.!?\n])\s*\z")
    shape_flags = [follows_label, starts_sentence, F.length("value") > 12]
    return [
        flag.cast("int")
        for flag in (*(F.col("kind") == name for name in KINDS), *shape_flags)
    ]


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]+", "")


def _select_by_kind(**exprs_by_kind: Column) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def _true_or_null(condition: Column) -> Column:
    """Return true where the condition holds, and null (abstain) otherwise."""
    return F.when(condition, True)


def _is_preceded_by(cues: str) -> Column:
    return F.col("before").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:[^\p{{L}}0-9]+\p{{L}}+){{0,2}}[^\p{{L}}0-9]*\z"
    )


def _matches_gazetteer(gazetteer: str) -> Column:
    return F.arrays_overlap(F.split("value", r"\P{L}+"), F.split(F.lit(gazetteer), " "))


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
        )
        == 1
    )
