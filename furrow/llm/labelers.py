"""PII entity types, regexes that extract candidate spans, and the labeling functions that vote on them.

A candidate is a struct of `kind`, `start`, `end`, `text`, and the context immediately `before` and `after` the span.
Each labeler returns a vote: 1 for PII, -1 for non-PII, or 0 to abstain.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.llm import gazetteers
from furrow.llm.expressions import evaluate_once


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _is_ip(text: Column) -> Column:
    return F.forall(
        F.split(text, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(text: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return evaluate_once(_extract_digits(text), is_valid_number)


def _is_iban(text: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map letters to 10-35, and expect 1 modulo 97."""
    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(....)(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return remainder == 1


def _is_secret(text: Column) -> Column:
    """Return false if the text lacks letters or digits, true if it has a known access key prefix, otherwise null."""
    has_letter_and_digit = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    return F.when(~has_letter_and_digit, False).when(
        text.rlike("^(AIza|AKIA|gh[opsu]_|sk_live_|xox[abp]-)"), True
    )


class Kind(NamedTuple):
    """Detection rules for one PII entity type.

    `check` validates the format of a match and returns null if inconclusive. `clue` is a cheap prefilter regex found
    in every match, so texts without it can be skipped.
    """

    name: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] = lambda text: F.lit(None).cast("boolean")
    gazetteer: Sequence[str] = ()
    clue: str = "[0-9]"


_MAIL_CUES = "contact|courriel|correo|e-?mail|mail|write"
_MAIL_WORDS = (*gazetteers.GIVEN_NAMES, *gazetteers.MAIL_PROVIDERS)
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
_PERSON_CUES = "contact|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name is|name:|prof|regards|señor|señora|signed"

# Quantifiers are possessive and anchored to the start of a character run. This matches the same text as the plain
# patterns, but in linear time and without the recursion that overflows the JVM stack on long runs.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        lambda text: F.lit(True),
        _MAIL_WORDS,
        clue="@",
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "address|client|host|ip|login",
        _is_ip,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        _is_card,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        lambda text: F.length(_extract_digits(text)).between(9, 15),
    ),
)
VOTED_KINDS = (
    Kind(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _PHONE_CUES,
        lambda text: F.when(text.rlike(r"^(\([2-9]..\) ?|[2-9]..-)[2-9]..-"), True),
    ),
    Kind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "social security|ssn|tax id",
        lambda text: ~text.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Kind(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        "account|compte|cuenta|iban|konto",
        _is_iban,
    ),
    Kind(
        "birth_date",
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        "birth|birthday|born|dob|geboren|nacida|nacido|naissance",
    ),
    Kind(
        "address",
        r"[0-9](?<![\w.-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        "address|deliver to|live at|lives at|ship to",
        gazetteer=gazetteers.STREET_TYPES,
    ),
    Kind(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        "apikey|bearer|key|passwd|password|secret|token",
        _is_secret,
    ),
    Kind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_PERSON_CUES}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\.)?"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        _PERSON_CUES,
        gazetteer=gazetteers.GIVEN_NAMES,
        clue=r" \p{Lu}",
    ),
)
KINDS = (*BASE_KINDS, *VOTED_KINDS)


def _select_by_kind(candidate: Column, cases: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(candidate["kind"] == name, expr) for name, expr in cases.items())
    )


def _contains_word(candidate: Column, words: Sequence[str]) -> Column:
    return candidate["text"].rlike(rf"(?iu)(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})")


def _follows_cue(candidate: Column, cues: str, max_gap_words: int) -> Column:
    sep = r"[^\p{L}\p{N}]"
    return candidate["before"].rlike(
        rf"(?iu)(?<!\p{{L}})({cues})({sep}++\p{{L}}++){{0,{max_gap_words}}}{sep}*+\z"
    )


def _vote_if(condition: Column, vote: int) -> Column:
    return F.when(condition, vote).otherwise(0)


def well_formed(candidate: Column) -> Column:
    """Vote PII if the span passes the checksum or format validation for its type, and non-PII if it fails."""
    is_valid = _select_by_kind(
        candidate, {kind.name: kind.check(candidate["text"]) for kind in KINDS}
    )
    return F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0))


def placeholder(candidate: Column) -> Column:
    """Vote non-PII for placeholder values: a repeated character or sequential digits."""
    return _vote_if(
        candidate["text"].rlike(r"(\w)(\W?\1){7}|1\W?2\W?3\W{0,2}4\W?5\W?6\W?7\W?8"), -1
    )


def listed_word(candidate: Column) -> Column:
    """Vote PII if the span contains a gazetteer entry for its type: a given name, email provider or street suffix."""
    cases = {
        kind.name: _contains_word(candidate, kind.gazetteer)
        for kind in KINDS
        if kind.gazetteer
    }
    return _vote_if(_select_by_kind(candidate, cases), 1)


def family_name(candidate: Column) -> Column:
    """Vote PII if a person or email span contains a known family name."""
    return _vote_if(
        candidate["kind"].isin("person", "email")
        & _contains_word(candidate, gazetteers.FAMILY_NAMES),
        1,
    )


def public_term(candidate: Column) -> Column:
    """Vote non-PII if a person span appears to name an organisation, place or creative work."""
    return _vote_if(
        (candidate["kind"] == "person")
        & _contains_word(candidate, gazetteers.PUBLIC_TERMS),
        -1,
    )


def personal_cue(candidate: Column) -> Column:
    """Vote PII if the span follows a context cue for its type. Person names must follow the cue immediately."""
    cases = {
        kind.name: _follows_cue(candidate, kind.cues, 0 if kind.name == "person" else 2)
        for kind in KINDS
    }
    return _vote_if(_select_by_kind(candidate, cases), 1)


def impersonal_cue(candidate: Column) -> Column:
    """Vote non-PII if the span follows a cue such as "version", "order" or "hash", or precedes a unit."""
    has_unit = candidate["after"].rlike(
        rf"(?i)^ ?({'|'.join(gazetteers.UNITS)})(?!\p{{L}})"
    )
    return _vote_if(
        _follows_cue(candidate, "|".join(gazetteers.NON_PII_CUES), 1) | has_unit, -1
    )


# Prior reliability of each labeler. Two check the span's format, three use gazetteers and two use its context.
LABELERS: dict[Callable[[Column], Column], float] = {
    well_formed: 0.85,
    placeholder: 0.95,
    listed_word: 0.75,
    family_name: 0.75,
    public_term: 0.95,
    personal_cue: 0.8,
    impersonal_cue: 0.9,
}


def shape_features(candidate: Column) -> list[Column]:
    """Return the span classifier's non-vote features: quoted, adjacent to a letter, and longer than 30 characters."""
    before = candidate["before"]
    after = candidate["after"]
    is_quoted = before.rlike(r"""["'<]\z""") & after.rlike("""^["'>]""")
    has_adjacent_letter = before.rlike(r"\p{L}\z") | after.rlike(r"^\p{L}")
    return [
        feature.cast("int")
        for feature in (
            is_quoted,
            has_adjacent_letter,
            F.length(candidate["text"]) > 30,
        )
    ]
