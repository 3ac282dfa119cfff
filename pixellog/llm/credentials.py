"""Find secrets in texts: assigned values, access ids, long hex strings, and credentials that are hard to guess.

Three plain patterns find what has the form of a secret. The words around other
values (``Passwort:``, ``user:...@host``) may announce a credential too, but also
prose or a placeholder. Such a value counts only if it would take many guesses:
the cheapest way to compose it from common words, written language, dates,
repeats, keyboard walks and single signs decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixellog.session import ship_package

# Kinds of secrets; those that begin at one place are listed in this order.
ASSIGN, ACCESS, HEX, CREDENTIAL = KINDS = ("assign", "access", "hex", "credential")

# Letters match in either case within ASCII only.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_DIGITS = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED = 8

# Words that announce a credential, in English, German, French and Spanish.
ANNOUNCING = (
    "password passwd passphrase passcode pwd secret token apikey api_key api-key access_key private_key credential bearer "
    "passwort kennwort zugangscode mot de passe contraseña clave"
).replace("mot de passe", "passe").split()
CONTEXT = re.compile(
    "(?:" + "|".join(ANNOUNCING) + r""")["']?\s*(?::=|=>|[:=])\s*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""", re.IGNORECASE
)
IN_ADDRESS = re.compile(r"://[^\s:/@]*:([^\s/@]+)@")
CLOSING = ",;.)]}>"

# A value that takes 2^40 guesses or more is a secret.
SECRET_BITS = 40.0

# Common parts of passwords and placeholders, the most common first.
COMMON = (
    "password admin welcome login letmein secret master user root test guest default changeme example sample demo temp "
    "hello love dragon monkey football baseball sunshine princess shadow superman batman access token key pass private "
    "api public your here insert enter replace placeholder dummy none null true false string value todo localhost server "
    "database service system manager oracle mysql postgres internet computer summer winter spring autumn january february "
    "march april june july august september october november december monday friday sunday passwort hallo schatz sommer "
    "bonjour soleil amour motdepasse hola amor contraseña clave"
).split()
RANK_BITS = {word: math.log2(rank + 1) for rank, word in enumerate(COMMON, 1)}
WORD_SIZES = sorted({len(word) for word in COMMON})
DISGUISES = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ013457@$!", "abcdefghijklmnopqrstuvwxyzoieastasi")

# Letters of written language carry less than random ones. Common pairs count as one consonant.
LETTER_BITS, LEAST_WORD_BITS = 2.3, 12.0
LETTERS = re.compile(r"[^\W\d_]?[^\W\d_A-Z]{3,}|[A-Z]{4,}")
PAIRS = re.compile("sch|ch|ck|th|ph|pf|sh|ng|st")
UNREADABLE = re.compile("[^aeiouyäöüáéíóúàèùâêîôû]{5}")

DATES = [
    (re.compile(r"(?=((?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12]\d|3[01])))"), 16.0),
    (re.compile(r"(?=((?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d))"), 16.0),
    (re.compile(r"(?=((?:19|20)\d\d))"), 7.0),
]

# A repeat copies what stands up to eight signs before, for any length.
REPEAT_DISTANCE, REPEAT_BITS = 8, 6.0
WALK_BITS, STEP_BITS = 6.0, 1.0
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SIGN_KINDS = [(re.compile("[0-9]"), 10), (re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[^0-9A-Za-z]"), 33)]


def neighbouring_keys() -> set[str]:
    """Pairs of signs that are next to each other on a keyboard or in the alphabet, in both orders."""
    pairs = [a + b for row in (*KEY_ROWS, "abcdefghijklmnopqrstuvwxyz") for a, b in zip(row, row[1:])]
    for upper, lower in zip(KEY_ROWS, KEY_ROWS[1:]):
        pairs += [a + b for a, b in (*zip(upper, lower), *zip(upper[1:], lower))]
    return set(pairs) | {pair[::-1] for pair in pairs}


NEIGHBOURS = neighbouring_keys()


def spans_by_end(value: str) -> dict[int, list[tuple[int, float]]]:
    """Dates and readable words in ``value``: for each end, starts and costs."""
    found: dict[int, list[tuple[int, float]]] = {}
    for pattern, bits in DATES:
        for match in pattern.finditer(value):
            found.setdefault(match.end(1), []).append((match.start(1), bits))
    for match in LETTERS.finditer(value):
        if not UNREADABLE.search(PAIRS.sub("x", match[0].lower())):
            bits = max(LEAST_WORD_BITS, LETTER_BITS * len(match[0]))
            found.setdefault(match.end(), []).append((match.start(), bits))
    return found


@lru_cache(maxsize=10_000)
def guess_bits(value: str) -> float:
    """Logarithm (base 2) of the guesses that ``value`` takes, by its cheapest segmentation.

    ``best[i]`` is the least cost of the first ``i`` signs; every step looks at
    the segments that end there. Time grows with the length of the value.
    """
    single = math.log2(max(1, sum(size for kind, size in SIGN_KINDS if kind.search(value))))
    plain, spans = value.translate(DISGUISES), spans_by_end(value)
    best = [0.0] * (len(value) + 1)
    repeats, walk = [math.inf] * (REPEAT_DISTANCE + 1), math.inf
    for end in range(1, len(value) + 1):
        cost = best[end - 1] + single
        for distance in range(1, min(REPEAT_DISTANCE, end - 1) + 1):
            if value[end - 1] == value[end - 1 - distance]:
                repeats[distance] = min(repeats[distance], best[end - 1] + REPEAT_BITS)
                cost = min(cost, repeats[distance])
            else:
                repeats[distance] = math.inf
        if value[max(0, end - 2) : end].lower() in NEIGHBOURS:
            walk = min(walk, best[end - 2] + WALK_BITS) + STEP_BITS
            cost = min(cost, walk)
        else:
            walk = math.inf
        for size in WORD_SIZES:
            if size <= end and plain[end - size : end] in RANK_BITS:
                written = value[end - size : end]
                changed = 0 if written == plain[end - size : end] else 2
                cost = min(cost, best[end - size] + RANK_BITS[plain[end - size : end]] + 1 + changed)
        for start, bits in spans.get(end, ()):
            cost = min(cost, best[start] + bits)
        best[end] = cost
    return best[-1]


class Secret(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text; ``bits`` only for values in a credential's place."""

    kind: str
    start: int
    end: int
    bits: float | None


def secrets_in(text: str) -> list[Secret]:
    """All secrets of ``text``, by start and then by kind."""
    found = [Secret(ACCESS, *match.span(), None) for match in ACCESS_ID.finditer(text)]
    found += [Secret(HEX, *match.span(), None) for match in HEX_DIGITS.finditer(text)]
    lower = text.lower()
    # Most texts hold no announcing word, which a plain search tells fast.
    if any(word in lower for word in ANNOUNCING):
        for match in ASSIGNED.finditer(text):
            if len(match[2]) >= LEAST_ASSIGNED:
                found.append(Secret(ASSIGN, *match.span(), guess_bits(match[2])))
        found += announced(text, CONTEXT, found)
    if "://" in text:
        found += announced(text, IN_ADDRESS, found)
    return sorted(found, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end))


def announced(text: str, pattern: re.Pattern, known: list[Secret]) -> list[Secret]:
    """Values of ``pattern`` that are hard to guess and lie in no ``known`` secret."""
    known = sorted(known, key=lambda secret: secret.start)
    found, place, reach = [], 0, 0
    for match in pattern.finditer(text):
        start, end = match.span(match.lastindex)
        if match.lastindex == pattern.groups:
            end = start + len(text[start:end].rstrip(CLOSING))
        while place < len(known) and known[place].start <= start:
            reach = max(reach, known[place].end)
            place += 1
        if end > reach:
            bits = guess_bits(text[start:end])
            if bits >= SECRET_BITS:
                found.append(Secret(CREDENTIAL, start, end, bits))
    return found


SECRETS_TYPE = "array<struct<kind:string,start:long,end:long,bits:double>>"


def secrets(text: Column) -> Column:
    """The secrets of each whole text, as an array of ``kind, start, end, bits``; null counts as empty."""

    @F.pandas_udf(SECRETS_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[secret._asdict() for secret in secrets_in(text)] for text in batch], dtype=object)

    return find(F.coalesce(text, F.lit("")))


def with_secrets(documents: DataFrame, name: str = "secrets") -> DataFrame:
    """Add the secrets in ``text`` of every document as the array ``name``.

    Every row is kept, repeated ones too; all other columns pass unchanged, and
    one called ``name`` is replaced. Places count code points. Texts without
    secrets, empty and null texts have an empty array.
    """
    ship_package(documents.sparkSession)
    return documents.withColumn(name, secrets(F.col("text")))
