"""Regex-based generation of candidate PII spans and extraction of their format and context features.

Patterns use possessive quantifiers and match only from the start of a character run, so long runs of
letters or digits take linear time and do not grow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    rlike,
    split,
    transform,
    translate,
    when,
)

from fourfold.llm.expressions import find_matches, count_matches, make_struct, array_sum

CONTEXT_CHARS = 48

# Context keywords for each PII kind, in English, German, French and Spanish. Spans with the same
# start offset are listed in this order of kinds.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write to|reach|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|address|gateway",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|passport|taxpayer|national id|ausweis|passeport|dni",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacimiento",
    "device": "mac|device|adapter|hardware",
    "secret": "password|passwd|pwd|passphrase|secret|token|(?:api|access|private).?key|bearer|passwort|contraseña",
    "name": "(?:my|his|her|full|first|last|patient|customer) name|signed|dear",
    "postal_address": "address|lives?|living|resides?|ship|send|deliver|wohnt|adresse|habite|dirección|vive",
}
PII_KINDS = tuple(CONTEXT_KEYWORDS)

# Keywords that precede non-personal numbers and codes.
NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|release|build|commit|sha|sha1|sha256|md5|checksum|serial|sku|ref|tracking|"
    "ticket|model|part|section|page|total|price|published|updated|doi|id"
)
UNITS = "%|usd|eur|kg|km|ms|bytes|units|people|times"

# Honorifics, qualifiers of non-person names (as in "file name"), and words that rule out a person's name.
TITLES = "Mrs?|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Mlle|Sra?"
NON_PERSON_QUALIFIERS = (
    "file|product|company|brand|project|domain|table|column|field|street|band|the"
)
NON_PERSON_NAMES = "Customers?|Readers?|Users?|Friends?|Colleagues?|Members?|Sirs?|Madam|Team|Everyone|Inc|Ltd|Corp|University"

# Street types in English, German, French and Spanish.
STREET_TYPES = {
    "en": "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Way|Court|Place",
    "de": r"straße|strasse|str\.|weg|platz|allee|gasse",
    "fr": "rue|avenue|boulevard|chemin|impasse",
    "es": "Calle|Avenida|Plaza|Paseo",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]++", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "123456789", "246813579"))
            .cast("int")
        )

    return array_sum(transform(split(reverse(digits), ""), luhn_term)) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_ip(value: Column) -> Column:
    return concat(value, lit(".")).rlike(
        r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)\.){4}$"
    )


def _is_iban(value: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    is_valid = aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    return when(value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,38}$"), is_valid).otherwise(
        False
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from matches of `pattern` in texts that pass the cheaper `gate` prefilter.

    A prefilter match must not start with a space or a-z: those make up most prose, so they are skipped.
    A match that passes the `proof` validator is PII based on format alone, regardless of the model score.
    """

    kind: str
    gate: str
    pattern: str
    proof: Callable[[Column], Column] = lambda _: lit(False)


_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| AT )"
_KEY_PREFIX = "AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|[sr]k_live_|-----BEGIN "
_KEY_PREFILTER = f"A(?:KIA|SIA|Iza)|-----BEGIN |[_-](?<={_KEY_PREFIX})"
_PRIVATE_KEY_BLOCK = (
    "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]++-----)?"
)
_PROPER_NOUN = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}++"
_FULL_NAME = (
    rf"{_PROPER_NOUN}(?:[ -](?:\p{{Lu}}\. |(?:van|von|de|del) )?{_PROPER_NOUN}){{0,3}}"
)
_NAME_PREFIX = "ame: |ame is |Dear |igned by "
_ARTICLE = "(?:(?:de la|des|del|de|du) )?"
_HOUSE_NUMBER = "[0-9]{1,5}+[a-z]?"
_STREET_ADDRESS = (
    rf"{_HOUSE_NUMBER} (?:{_PROPER_NOUN} ){{1,3}}(?:{STREET_TYPES['en']})"
    rf"|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{STREET_TYPES['de']}) {_HOUSE_NUMBER}"
    rf"|{_HOUSE_NUMBER},? (?:{STREET_TYPES['fr']}) {_ARTICLE}{_FULL_NAME}"
    rf"|(?:{STREET_TYPES['es']}) {_ARTICLE}{_FULL_NAME},? {_HOUSE_NUMBER}"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip
    ),
    CandidateGenerator("card", "[0-9][ -]?[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        r"[\[({]at[\])}]|AT ",
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:(?:\.| ?[\[({{]dot[\])}}] ?| DOT )[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)",
    ),
    CandidateGenerator(
        "card",
        "[0-9]{4}",
        "(?<![0-9])[0-9]{4}([ -]?)(?:(?:[0-9]{4}\\1){2}[0-9]{4}|[0-9]{6}\\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]{2}",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "national_id",
        "[0-9]{3}",
        r"\b(?:[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}|[A-Z]{1,2}[0-9]{7,8}|[0-9]{8}[A-Z])\b",
    ),
    CandidateGenerator(
        "birth_date",
        "[0-9]{4}",
        r"\b(?:[0-3]?[0-9][./-][0-3]?[0-9][./-][12][0-9]{3}|[12][0-9]{3}-[01][0-9]-[0-3][0-9])\b",
    ),
    CandidateGenerator(
        "device",
        "[:-][0-9A-Fa-f]{2}[:-]",
        r"\b[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}\b",
    ),
    CandidateGenerator(
        "secret",
        _KEY_PREFILTER,
        rf"{_PRIVATE_KEY_BLOCK}|\b(?:{_KEY_PREFIX})[\w-]{{16,}}+",
    ),
    CandidateGenerator(
        "secret",
        "[0-9][A-Za-z]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"',;]{5,}[^\s"',;.]"""
    ),
    CandidateGenerator(
        "name",
        rf"(?=\p{{Lu}})(?:{TITLES})\.? \p{{Lu}}",
        rf"\b(?:(?:{TITLES})\.? ){{1,3}}{_FULL_NAME}",
    ),
    CandidateGenerator(
        "name",
        rf"(?=\p{{Lu}})(?<={_NAME_PREFIX})",
        rf"(?=\p{{Lu}})(?<={_NAME_PREFIX}){_FULL_NAME}",
    ),
    CandidateGenerator(
        "postal_address",
        r"[0-9](?:[a-z]?,? \p{L}|(?<= [0-9]))",
        rf"(?=[0-9\p{{Lu}}])(?<![\p{{L}}0-9])(?:{_STREET_ADDRESS})(?![\p{{L}}0-9])",
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans: `start` and `end` in code points, `kind` index, `is_proven` and `features`."""

    def run_generator(index: int, generator: CandidateGenerator) -> Column:
        def to_candidate(match: Column) -> Column:
            kind = lit(PII_KINDS.index(generator.kind))
            is_validated = generator.proof(match.value)
            return make_struct(
                match=match, generator=lit(index), kind=kind, is_proven=is_validated
            )

        matches = F.filter(
            find_matches(text, lit(generator.pattern)),
            lambda match: match.end - match.start >= 5,
        )
        return when(
            _matches_prefilter(text, generator.gate), transform(matches, to_candidate)
        ).otherwise(array())

    def add_features(candidate: Column) -> Column:
        match = candidate.match
        before = right(match.before, lit(CONTEXT_CHARS))
        after = left(match.after, lit(CONTEXT_CHARS))
        features = _extract_features(match.value, before, after, candidate)
        return make_struct(
            start=match.start,
            end=match.end,
            kind=candidate.kind,
            is_proven=candidate.is_proven,
            features=features,
        )

    candidates = transform(
        concat(*(run_generator(*item) for item in enumerate(CANDIDATE_GENERATORS))),
        add_features,
    )
    combined_prefilter = "|".join(
        dict.fromkeys(generator.gate for generator in CANDIDATE_GENERATORS)
    )
    return when(_matches_prefilter(text, combined_prefilter), candidates).otherwise(
        array()
    )


def _matches_prefilter(text: Column, prefilter: str) -> Column:
    return text.rlike(f"(?=[^a-z ])(?:{prefilter})" if "|" in prefilter else prefilter)


def _extract_features(
    value: Column, before: Column, after: Column, candidate: Column
) -> Column:
    def keyword_pattern(keywords: str, max_gap_words: int) -> str:
        return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+$"

    def follows_kind_keyword(max_gap_words: int) -> Column:
        return rlike(
            before,
            get(
                lit(
                    [
                        keyword_pattern(keywords, max_gap_words)
                        for keywords in CONTEXT_KEYWORDS.values()
                    ]
                ),
                candidate.kind,
            ),
        )

    generator_one_hot = [
        candidate.generator == index for index in range(len(CANDIDATE_GENERATORS))
    ]
    format_features = [
        length(value),
        *(
            count_matches(value, pattern)
            for pattern in ("[0-9]", "[A-Z]", "[a-z]", " ", "-", r"\.", ":")
        ),
        count_matches(value, "[0-9][A-Za-z]|[a-z][A-Z]") / length(value),
        *(
            value.rlike(pattern)
            for pattern in (
                r"^[+(0]",
                "^[0-9a-f]++$",
                f"^(?:{_KEY_PREFIX})",
                "::",
                "^/",
            )
        ),
        *(
            value.rlike(pattern)
            for pattern in (
                r"^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$",
                "^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
            )
        ),
        *(
            value.rlike(pattern)
            for pattern in ("^(?:19|20)[0-9]{2} ", rf"\b(?:{NON_PERSON_NAMES})\b")
        ),
        *(validator(value) for validator in (_is_card, _is_ip, _is_iban)),
    ]
    context_features = [
        follows_kind_keyword(0),
        follows_kind_keyword(3),
        before.rlike(keyword_pattern(NON_PII_KEYWORDS, 1)),
        before.rlike(keyword_pattern(f"(?:{NON_PERSON_QUALIFIERS}) ?name", 1)),
        before.rlike(r"(?:[0-9][ .:-]?|[\w/+-])$"),
        before.rlike(r"://\S*+$"),
        after.rlike(r"^(?:[ .:-]?[0-9]|[\w/@])"),
        after.rlike(f"(?i)^ ?(?:{UNITS})"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in generator_one_hot + format_features + context_features
        )
    )
