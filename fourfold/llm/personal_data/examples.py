"""Synthetic annotated sentences for training a model when no labeled documents are available.

All values are randomly generated, not real PII. Half are hard negatives that must not be redacted.
"""

import json
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)

# Template placeholders: <d4> expands to four digits, <l3-8> to three to eight lowercase letters, and so on.
ALPHABETS = {
    "d": digits,
    "n": "123456789",
    "l": ascii_lowercase,
    "u": ascii_uppercase,
    "U": ascii_uppercase + "234567",
    "a": ascii_letters + digits,
    "p": ascii_letters + digits + "!#$%&*",
    "x": "0123456789abcdef",
}

_DATE_FORMATS = ("1<d1>/0<n1>/19<d2>", "19<d2>-0<n1>-2<d1>", "<n1>.<n1>.200<d1>")
_CODE_FORMATS = ("<x32>", "<x40>", "<x64>", "<a20-44>7k")
_NUMBER_FORMATS = ("<d9>", "<u1><d8>", "<d8><u1>", "<d3> <d2> <d4>")
_CARD_FORMATS = (
    "4<d15>",
    "4<d3> <d4> <d4> <d4>",
    "5<d3>-<d4>-<d4>-<d4>",
    "37<d2> <d6> <d5>",
)
_GROUPED_DIGIT_FORMATS = (
    "<n3> <d3> <d4>",
    "<n3>-<d4>",
    "<n2> <d3> <d2> <d2>",
    "<n3> <d3> <d3>",
)
_NAME_FORMATS = (
    "<u1><l4-8>",
    "<u1><l2-7> <u1><l3-9>",
    "<u1><l4> <u1>. <u1><l6>",
    "<u1><l3>-<u1><l4> von <u1><l5>",
)
_STREET_FORMATS = (
    "<n1-4> <u1><l3-8> Street",
    "<n1-3> <u1><l4> <u1><l5> Road",
    "<n2>b <u1><l3-8> Ave",
    "<u1><l3-8>straße <n1-3>",
    "<u1><l5>weg <n1>a",
    "<n1-2> rue de la <u1><l3-8>",
    "<n2>, avenue <u1><l5> <u1><l4>",
    "Calle <u1><l4-8>, <n1-2>",
)
_GENERIC_PREFIXES = ("", "", "(", "see ")

# (PII kind or None for a hard negative, value templates, possible prefixes)
TEMPLATES = (
    (
        "email",
        (
            "<l3-9> [at] <l4-8> [dot] com",
            "<l4>.<l5>(at)<l6>.org",
            "<l3-8> AT <l5> DOT net",
        ),
        ("", "mail ", "write to "),
    ),
    (
        "ip",
        (
            "2001:db8:<x4>:<x3>:<x4>:<x2>:<x4>:<x4>",
            "fe80::<x4>:<x4>:<x3>",
            "2001:db8::<x1-4>",
        ),
        ("", "host ", "IPv6 "),
    ),
    ("card", _CARD_FORMATS, ("card ", "Visa: ", "credit card number ", "tarjeta ")),
    (
        "phone",
        (
            "(<n3>) 555-<d4>",
            "<n3>-555-<d4>",
            "<n3>.555.<d4>",
            "0<n1> <d2> <d2> <d2> <d2>",
            "(0<d2>) <d4> <d4>",
        ),
        ("", "", "call "),
    ),
    (
        "phone",
        (*_GROUPED_DIGIT_FORMATS, "0<d2>/<d7>"),
        ("phone: ", "call me on ", "Tel. ", "mobile ", "fax number is "),
    ),
    ("national_id", ("<d3>-<d2>-<d4>",), ("", "SSN ", "social security number: ")),
    (
        "national_id",
        _NUMBER_FORMATS,
        ("SSN: ", "passport number ", "DNI ", "taxpayer no. "),
    ),
    (
        "birth_date",
        _DATE_FORMATS,
        ("born ", "born on ", "DOB: ", "date of birth ", "geboren am "),
    ),
    (
        "device",
        ("<x2>:<x2>:<x2>:<x2>:<x2>:<x2>", "<x2>-<x2>-<x2>-<x2>-<x2>-<x2>"),
        ("", "MAC ", "device address "),
    ),
    (
        "secret",
        (
            "AKIA<U16>",
            "AKIA<u16>",
            "ghp_<a36>",
            "xoxb-<d10>-<a24>",
            "sk_live_<a24>",
            "AIza<a35>",
        ),
        (*_GENERIC_PREFIXES, "id "),
    ),
    (
        "secret",
        (
            "-----BEGIN RSA PRIVATE KEY-----\n<a64>\n<a20-60>\n-----END RSA PRIVATE KEY-----",
        ),
        ("", "\n"),
    ),
    (
        "secret",
        (*_CODE_FORMATS, "<p6-16>", "<x12-24>", "<l5-9><d1-4>", "<l6-12>"),
        ("password=", "password: ", 'token = "', "DB_PASSWORD=", "api_key: '"),
    ),
    ("secret", _CODE_FORMATS, ("Bearer ", "the secret is ", "API key ", "token ")),
    (
        "name",
        tuple(
            f"{title} {name}"
            for title in ("Mr.", "Mrs", "Frau Dr.")
            for name in _NAME_FORMATS
        ),
        ("", "Dear ", "by "),
    ),
    (
        "name",
        _NAME_FORMATS,
        (
            "Name: ",
            "my name is ",
            "full name: ",
            "patient name: ",
            "Dear ",
            "signed by ",
        ),
    ),
    (
        "postal_address",
        _STREET_FORMATS,
        ("", "at ", "lives at ", "address: ", "ship to "),
    ),
    (
        None,
        _NAME_FORMATS,
        (
            "file name: ",
            "filename: ",
            "product name: ",
            "the company name is ",
            "Project name: ",
        ),
    ),
    (
        None,
        ("Customer", "Readers", "<u1><l4-8> Team", "<u1><l3-8> Inc", "Valued Member"),
        ("Dear ", "signed by "),
    ),
    (
        None,
        ("19<d2> <u1><l3-6> Street", "20<d2> <u1><l6> Court", "20<d2> <u1><l4> Way"),
        ("in ", "the ", "since "),
    ),
    (
        None,
        _CARD_FORMATS,
        (*_GENERIC_PREFIXES, "order ", "tracking number ", "serial "),
    ),
    (
        None,
        (
            *_GROUPED_DIGIT_FORMATS,
            *_NUMBER_FORMATS,
            "<d5-13>",
            "978-<d1>-<d3>-<d5>-<d1>",
        ),
        (*_GENERIC_PREFIXES, "invoice ", "part no. ", "ISBN ", "total: "),
    ),
    (None, ("<n3>-<d3>-<d4>", "<d3>-<d2>-<d4>"), ("order ", "SKU ", "part number ")),
    (
        None,
        (*_DATE_FORMATS, "19<d2>-20<d2>", "(19<d2>) <n3>-<n3>", "<n2> <n2> <n2> <n2>"),
        (*_GENERIC_PREFIXES, "published ", "updated: ", "on "),
    ),
    (
        None,
        _CODE_FORMATS,
        (
            *_GENERIC_PREFIXES,
            "commit ",
            "sha256: ",
            "checksum=",
            "id=",
            "https://example.com/",
        ),
    ),
    (
        None,
        (
            "<l4-9>_<l3-8>_<d1><l4>_<l4>",
            "<l5>-<l6>-<d4>-<l3><d1><l2>",
            "/<l3>/<l5><d1><l1>/<l8>",
        ),
        _GENERIC_PREFIXES,
    ),
    (
        None,
        ("<l6-12>", "<u1><l5-9>", "<l4-8><d1-3>", "<d6>", "<l5>.<l3>"),
        ("note: ", "name=", 'title = "', "example: ", "mode="),
    ),
    (
        None,
        (
            "1<d1>:<d2>:<d2>",
            "<n1>:<d2>:<d2>",
            "<n1>.<d1>.<n3><d1>.<d2>",
            "<n1-3>.<d2-6>",
        ),
        (*_GENERIC_PREFIXES, "at ", "version "),
    ),
    (
        None,
        ("3<d2>.<n1>.<n1-2>.<n1-2>", "<n1-2>.<n1>.9<d2>.<n1>"),
        ("", "address ", "server "),
    ),
    (
        None,
        ("<u2><d2><U12-16>", "<u2><d18>", "https://<l6>.example/<l4-12>"),
        (*_GENERIC_PREFIXES, "model "),
    ),
)

_FILLER_WORDS = "the of and we it was for with this that please note then after all new und der le la de en".split()


def generate_annotated_sentences(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows, each with a `text` and its labeled PII `spans`."""
    rng = random.Random(seed)
    rows_json = lit(json.dumps([_generate_sentence(rng) for _ in range(count)]))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{ANNOTATED_SCHEMA}>>"))
    )


def _generate_sentence(rng: random.Random) -> dict:
    use_checksum = rng.random() < 0.15
    kind, prefix, value = (
        _generate_checksummed_value(rng)
        if use_checksum
        else _generate_template_value(rng)
    )
    if kind is None and _has_card_checksum(value):
        kind = "card"
    before = (
        "".join(f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(6)))
        + prefix
    )
    suffix = {'"': '"', "'": "'", "(": ")"}.get(prefix[-1:], "") + rng.choice(
        ("", " 12" * use_checksum, ".", ",")
    )
    text = " ".join(
        [before + value + suffix, *rng.choices(_FILLER_WORDS, k=rng.randrange(4))]
    )
    return {
        "text": text,
        "spans": (
            [{"start": len(before), "end": len(before + value), "kind": kind}]
            if kind
            else []
        ),
    }


def _generate_template_value(rng: random.Random) -> tuple[str | None, str, str]:
    kind, templates, prefixes = rng.choice(TEMPLATES)
    return kind, rng.choice(prefixes), _fill_template(rng.choice(templates), rng)


def _generate_checksummed_value(rng: random.Random) -> tuple[str, str, str]:
    """Generate a card number or IBAN with valid check digits, which needs no context keyword."""
    if rng.random() < 0.5:
        payload = _fill_template(rng.choice(_CARD_FORMATS), rng)[:-1]
        card_number = next(
            payload + digit for digit in digits if _has_card_checksum(payload + digit)
        )
        return (
            "card",
            rng.choice((*_GENERIC_PREFIXES, "12 ", "room 4711 ")),
            card_number,
        )
    country = rng.choice(("DE", "FR", "ES", "NL"))
    account = _fill_template("<d14-23>", rng)
    check_digits = (
        98
        - int("".join(str(int(character, 36)) for character in f"{account}{country}00"))
        % 97
    )
    groups = re.findall(".{1,4}", f"{country}{check_digits:02}{account}")
    return (
        "iban",
        rng.choice(("", "IBAN ", "pay to ")),
        rng.choice(("", " ")).join(groups),
    )


def _has_card_checksum(value: str) -> bool:
    card_digits = re.sub("[ -]", "", value)
    if not (card_digits.isdigit() and 14 <= len(card_digits) <= 19):
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, template)
