"""Synthetic annotated snippets for training the span model when no annotated corpus is available.

All values are randomly generated. PII examples are mixed with hard negatives: non-PII values with a similar format.
"""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillmart.frames import literal_frame

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Characters to sample from for each placeholder in a format.
_ALPHABETS = {
    "#": string.digits,
    "%": "123456789",
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_DATE_PATTERNS = [
    "19##-0%-1#",
    "1#/0%/19##",
    "0%.0%.200#",
    "%/2#/19##",
    "20##-0%-2#",
    "1#/0%/20##",
]
_KEY_PATTERNS = ["~" * 18, "~" * 32, "~" * 40, "~" * 64, "*" * 24, "*" * 40]
_WORD_PATTERNS = [
    "?" * 6,
    "?" * 8,
    "?" * 11,
    "?" * 16,
    "?" * 23,
    "T" + "?" * 7,
    "????_?????",
    "/???/?????/???",
]

# Each entry is (PII kind or None for negative examples, value formats, context templates).
_PII_TEMPLATES = [
    (
        "email",
        [
            "?????.???? [at] example [dot] com",
            "???##(at)example.org",
            "?????? (at) example (dot) net",
        ],
        ["{}"],
    ),
    (
        "phone",
        [
            "(%##) 555-01##",
            "%##-555-01##",
            "%##.555.01##",
            "0% ## ## ## ##",
            "0%# #### ####",
        ],
        ["{}", "tel. {}"],
    ),
    (
        "phone",
        ["%##55501##", "555-01##", "0%##/######", "%## ### ###"],
        ["call {}", "Phone: {}", "my mobile is {}"],
    ),
    (
        "ip",
        [
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "2001:db8::~~~:~~~~",
            "fe80::~~~~:~~~~:~~~",
        ],
        ["{}", "from {}"],
    ),
    ("ssn", ["9##-##-####"], ["{}", "SSN {}"]),
    ("ssn", ["9########", "9## ## ####"], ["ssn {}", "social security number {}"]),
    (
        "iban",
        [
            "DE00" + "#" * 18,
            "GB00 TEST #### #### #### ##",
            "FR00" + " ####" * 5 + " ###",
        ],
        ["{}", "IBAN {}"],
    ),
    (
        "birthdate",
        _DATE_PATTERNS,
        ["born on {}", "DOB {}", "date of birth {}", "geboren am {}"],
    ),
    (
        "secret",
        [
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "xoxb-#########-" + "*" * 24,
        ],
        ["{}", "x={}"],
    ),
    (
        "secret",
        _KEY_PATTERNS,
        [
            "password={}",
            'token = "{}"',
            "api_key: {}",
            "Bearer {}",
            "CLIENT_SECRET='{}'",
        ],
    ),
    (
        "secret",
        ["??????##", "T?????#!", "*" * 10, "*" * 14, "?" * 9],
        ["password={}", 'pwd = "{}"'],
    ),
    (
        "secret",
        ["??????##", "T?????#!", "#" + "*" * 11],
        ["Password: {}", '"secret": "{}"'],
    ),
    (None, _DATE_PATTERNS, ["{}", "on {}", "released {}", "date: {}"]),
    (None, _KEY_PATTERNS, ["commit {}", "sha256: {}", 'checksum = "{}"', "id={}"]),
    (
        None,
        [
            "~" * 32,
            "~" * 40,
            "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
            "?????-???????-20##-??????",
        ],
        ["{}"],
    ),
    (None, ["?" * 20 + "#", "????????_??????_v#_?????"], ["{}", "name={}"]),
    (
        None,
        _WORD_PATTERNS,
        [
            "note: {}",
            "mode={}",
            'name = "{}"',
            "the key: {}",
            "a secret of it: {}",
            "https://{}",
        ],
    ),
    (
        None,
        ["#" * 6, "%########", "%#########", "%##-####", "####-####-##"],
        ["order {}", "invoice #{}", "ref: {}"],
    ),
    (
        None,
        ["%## ### ###", "%#.###.###", "%######", "%########", "19##-20##"],
        ["{}", "{} people", "${}", "n={}"],
    ),
    (None, ["1#:0#:3#", "%:1#:2#", "a::b::c"], ["{}", "at {}"]),
    (None, ["XK##" + "^" * 16, "PN## #### #### ####"], ["{}", "serial {}"]),
]


def _with_iban_checksum(iban: str) -> str:
    number = int(
        "".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " ")
    )
    return f"{iban[:2]}{98 - number % 97:02}{iban[4:]}"


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    def random_text() -> str:
        words = (
            "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
            for _ in range(rng.randint(0, 7))
        )
        return " ".join(words)

    kind, formats, contexts = rng.choice(_PII_TEMPLATES)
    value = "".join(
        rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
    )
    value = _with_iban_checksum(value) if kind == "iban" else value
    before, after = (
        f"{random_text()} {rng.choice(contexts)}{rng.choice(['', '', ',', '.'])} {random_text()}".split(
            "{}"
        )
    )
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
        if kind
        else []
    )
    return before + value + after, spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` snippets annotated with their PII ``spans``."""
    rng = Random(seed)
    return literal_frame(
        spark, (_generate_example(rng) for _ in range(count)), EXAMPLE_SCHEMA
    )
