"""Candidate PII span generation and extraction of format and context features.

Every pattern runs in time linear in the text length. Lookbehinds prevent retrying a match inside a character run that
has already failed, and possessive quantifiers avoid stack overflows in Java's regex engine.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.llm.expressions import (
    code_point_count,
    cut,
    extent,
    let,
    byte_count,
    prefix_scan,
)

_CONTEXT_BYTES = 40


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: octet.rlike("^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(12, 19), passes_luhn)


def _has_iban_checksum(value: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return (
            acc * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    remainder = F.aggregate(
        F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0), F.lit(0), update_remainder
    )
    return value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,40}$") & (remainder == 1)


class CandidateGenerator(NamedTuple):
    """A regex that generates candidate spans for one kind of PII.

    ``needs`` is a prefilter: text that does not match it is skipped. ``lead`` is a required prefix that is excluded
    from the span. If ``check`` is set, matches that pass are marked ``certain`` and the rest are dropped; otherwise
    the model classifies them.
    """

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    lead: str = ""


_DIGITS = "[0-9]"
_APART = r"(?<![\w+.-])"
_THEN_APART = r"(?![.-]?\w)"
_NUMBER_START = f"(?=[(0-9]){_APART}"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip",
        _DIGITS,
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
    ),
    CandidateGenerator("card", _DIGITS, "[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        _DIGITS,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"at[\])]",
        rf"{_APART}[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]{2}",
        rf"{_NUMBER_START}(?:\([0-9]{{2,5}}\)|[0-9]{{2,5}})(?:[ ./-]?[0-9]{{2,4}}){{2,4}}{_THEN_APART}",
    ),
    CandidateGenerator(
        "ip",
        "[=:]",
        r"(?<![\w:])[0-9a-fA-F]{1,4}+(?:::?[0-9a-fA-F]{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]{2}",
        rf"{_NUMBER_START}[0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}}{_THEN_APART}",
    ),
    CandidateGenerator(
        "iban",
        "[0-9]{2}",
        r"[A-Z]{2}(?<!\w{3})[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birthdate",
        "[0-9]{2}",
        rf"{_NUMBER_START}[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{2,4}}{_THEN_APART}",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"[\w+/!@#$%^&*-]{6,}+=*+", lead=r"""[=:][ \t]*+["']?"""
    ),
    CandidateGenerator(
        "secret", _DIGITS, r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+"
    ),
)
PII_KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Character classes whose counts and ratios are used as span features.
_CHAR_CLASS_PATTERNS = [
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    "[0-9a-f]",
    "[!@#$%^&*]",
    "[0-9][A-Za-z]|[A-Za-z][0-9]",
]
# Formats that distinguish between kinds of values.
_FORMAT_PATTERNS = [
    "^0",
    r"^\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$",
    "^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "^(19|20)[0-9]{2}[./-]|[./-](19|20)[0-9]{2}$",
    "^[0-9]{1,3}([ .][0-9]{3})++$",
    "^(AKIA|ASIA|AIza|gh[pousr]_|[sr]k[-_]|xox[abp]-)",
    "::|(:.*){4}",
    "/",
]
# Context keywords that precede each kind of PII. The last entry indicates non-PII values.
_CONTEXT_PATTERNS = [
    "password|passwd|pwd|passwort|passe|contraseña|passphrase|secret|token|key|apikey|bearer|credentials?",
    "phone|telephone|tel|tél|telefon|teléfono|téléphone|call|mobile|cell|fax|whatsapp",
    "ssn|social security|taxpayer",
    "iban|account|konto|compte|cuenta",
    "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento",
    "order|invoice|isbn|version|commit|checksum|sha1|sha256|md5|serial|tracking|total|price|id|ref|released",
]


def _find_matches(text: Column, index: int, generator: CandidateGenerator) -> Column:
    """Return a generator's ``matches``, the ``gaps`` before them, and the span ``values`` (null if invalid)."""
    pattern = generator.lead + generator.pattern

    def extract_value(match: Column) -> Column:
        candidate = (
            F.regexp_replace(match, f"^{generator.lead}", "")
            if generator.lead
            else match
        )
        return (
            F.when(generator.check(candidate), candidate)
            if generator.check
            else candidate
        )

    def build_match_struct(matches: Column) -> Column:
        fields = F.split(text, pattern).alias("gaps"), F.transform(
            matches, extract_value
        ).alias("values")
        return F.when(
            F.size(matches) > 0,
            F.struct(
                F.lit(index).alias("generator"), matches.alias("matches"), *fields
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_match_struct)


def _locate_spans(found: Column) -> Column:
    def build_span(value: Column, end: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.struct((end - extent(value)).alias("start"), end.alias("end"), generator),
        )

    generator = found.generator.alias("generator")
    offset_deltas = F.transform(
        found.matches, lambda match, i: extent(found.gaps[i]) + extent(match)
    )
    return F.zip_with(
        found["values"],
        prefix_scan(offset_deltas, lambda left, right: left + right),
        build_span,
    )


def _extract_features(
    value: Column, before: Column, after: Column, generator_index: Column
) -> Column:
    def count_matches(text: Column, patterns: list[str]) -> Column:
        return F.array(*(F.regexp_count(text, F.lit(pattern)) for pattern in patterns))

    def append_ratios(counts: Column) -> Column:
        return F.concat(
            counts, F.transform(counts, lambda count: count / F.length(value))
        )

    cues = [
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})" for keywords in _CONTEXT_PATTERNS
    ]
    return F.concat(
        F.transform(
            F.sequence(F.lit(0), F.lit(len(GENERATORS) - 1)),
            lambda i: (i == generator_index).cast("int"),
        ),
        F.array(
            F.length(value),
            F.size(F.array_distinct(F.split(value, ""))),
            _has_iban_checksum(value).cast("int"),
        ),
        let(count_matches(value, _CHAR_CLASS_PATTERNS), append_ratios),
        count_matches(value, _FORMAT_PATTERNS),
        count_matches(
            before,
            [
                *cues,
                *(cue + r"(?: is)?\W*$" for cue in cues),
                "[$€£#] ?$",
                """=[ "']*$""",
            ],
        ),
        count_matches(after, [r"(?i)^ ?(%|€|usd|eur|km|kg|bytes|people|units)"]),
    ).cast("array<double>")


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text. Spans may overlap.

    Offsets are zero-based and end-exclusive. Only spans that are not ``certain`` have ``features``.
    """
    prefilters = list(dict.fromkeys(generator.needs for generator in GENERATORS))

    def generate_candidates(prefilter_hits: Column) -> Column:
        searches = (
            F.when(
                prefilter_hits[prefilters.index(generator.needs)],
                _find_matches(text, i, generator),
            )
            for i, generator in enumerate(GENERATORS)
        )
        return F.array_compact(
            F.flatten(F.transform(F.array_compact(F.array(*searches)), _locate_spans))
        )

    def enrich_span(found: Column, encoded: Column) -> Column:
        start = byte_count(found.start)
        end = byte_count(found.end)
        boundaries = [
            F.greatest(start - _CONTEXT_BYTES, F.lit(0)),
            start,
            end,
            end + _CONTEXT_BYTES,
        ]
        segments = F.array(
            *(F.make_valid_utf8(cut(encoded, *boundaries[i : i + 2])) for i in range(3))
        )
        is_certain = F.lit([generator.check is not None for generator in GENERATORS])[
            found.generator
        ]
        features = let(
            segments,
            lambda parts: _extract_features(
                parts[1], parts[0], parts[2], found.generator
            ),
        )
        return F.struct(
            F.lit([generator.kind for generator in GENERATORS])[found.generator].alias(
                "kind"
            ),
            code_point_count(found.start).alias("start"),
            code_point_count(found.end).alias("end"),
            start.alias("byte_start"),
            end.alias("byte_end"),
            is_certain.alias("certain"),
            F.when(~is_certain, features).alias("features"),
        )

    candidates = let(F.array(*map(text.rlike, prefilters)), generate_candidates)
    return let(
        text.cast("binary"),
        lambda encoded: F.transform(
            candidates, lambda found: enrich_span(found, encoded)
        ),
    )
