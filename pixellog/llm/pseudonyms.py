"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same form.

A value is checked first (the check digits of a card or account, an existing
date, a possible social security number) and then permuted by a Feistel network within the set
of valid values of its form. A permutation keeps different values apart, and
equal values get equal pseudonyms in every document, so links survive. Whoever
has the key can undo it; nobody else can.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# A name begins where no sign of a name comes before it, or where the last match ended, so that long words are
# read once. Only single signs repeat: repeated groups would fill the stack on a long name.
_NAME_SIGN = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_NAME_SIGN})|\G){_NAME_SIGN}++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{{2,}}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"
_PHONES = (
    r"(?:\+|00)[1-9](?:[ ./-]?\(?\d\)?){7,14}",  # with a country code
    r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"[2-9]\d{9}",
    r"0[1-9](?:[ .-]?\d\d){4}",
    r"\(?0[1-9]\d{1,3}\)?[ /-]{1,2}\d{3,4}[ -]?\d{3,5}",
    r"[6-9]\d\d(?:[ -]\d\d){3}",
)
PHONE = rf"(?<![\w.+-])(?:{'|'.join(_PHONES)})(?![\w-])"
# Country codes have one digit, two digits of these, or else three.
COUNTRY_CODE = r"^(?:00)?(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# A time may follow, as in 2024-05-31T08:00.
DATE = r"(?<![\w./-])(?:19|20)\d\d-\d\d-\d\d(?=T\d|(?![\w/-]))"
YEAR_FIRST_DATE = r"(?<![\w./-])(?:19|20)\d\d/\d\d/\d\d(?![\w/-])"
YEAR_LAST_DATE = r"(?<![\w./-])(?:\d{1,2}/\d{1,2}/|\d{1,2}-\d{1,2}-)(?:19|20)\d\d(?![\w/-])"
DOTTED_DATE = r"(?<![\w./-])\d\d\.\d\d\.(?:19|20)\d\d(?![\w/-])"
SECURITY_NUMBER = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
# Length of an international bank account number (IBAN) in each country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{names})\d\d(?:[ -]?[0-9A-Z]){{{size - 4}}}" for size, names in ACCOUNT_LENGTHS.items())
ACCOUNT = rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:{_ACCOUNTS})(?!\w)"
# Accounts come before cards and phones, which their digits may look like.
ANY = "|".join(
    (EMAIL, ACCOUNT, ADDRESS, DATE, YEAR_FIRST_DATE, YEAR_LAST_DATE, DOTTED_DATE, SECURITY_NUMBER, PHONE, CARD)
)

# The days from 1900-01-01 to 2100-05-01 are a product of two near-equal numbers.
FIRST_DAY, DAY_SIDES = "1900-01-01", (271, 270)


def random_number(key: str, kind: str, step: Column, half: Column) -> Column:
    """60 bits that depend on a secret key, the kind of value, the round and one half."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(value: Column, sides: tuple[int | Column, int | Column], key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to the product of ``sides`` minus 1."""
    rows, columns = (F.lit(side).cast("long") if isinstance(side, int) else side for side in sides)

    def turn(halves: Column, step: Column) -> Column:
        left, right = halves["left"], halves["right"]
        odd = step % 2 == 1
        new_left = F.when(odd, (left + random_number(key, kind, step, right) % rows) % rows).otherwise(left)
        new_right = F.when(odd, right).otherwise((right + random_number(key, kind, step, left) % columns) % columns)
        return F.struct(new_left.alias("left"), new_right.alias("right"))

    start = F.struct(F.floor(value / columns).cast("long").alias("left"), (value % columns).cast("long").alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda halves: halves["left"] * columns + halves["right"]
    )


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the digit strings of the same length, up to 18 digits."""
    size = F.length(digits)
    half = F.floor(size / 2)
    sides = (F.rpad(F.lit("1"), (size - half + 1).cast("int"), F.lit("0")), F.rpad(F.lit("1"), (half + 1).cast("int"), F.lit("0")))
    number = permuted(digits.cast("long"), tuple(side.cast("long") for side in sides), key, kind)
    return F.lpad(number.cast("string"), size, F.lit("0"))


def written_like(form: Column, new: Column, signs: str = "0-9") -> Column:
    """Put ``new`` in place of the digits, or other ``signs``, of ``form``, keeping all else."""
    return F.array_join(
        F.transform(
            F.split(form, ""),
            lambda sign, at: F.when(
                sign.rlike(f"[{signs}]"),
                F.substring(new, F.length(F.regexp_replace(F.substring(form, F.lit(1), at + 1), f"[^{signs}]", "")), F.lit(1)),
            ).otherwise(sign),
        ),
        "",
    )


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of the digits; every other digit counts double, from the last if ``doubled`` is 0."""
    signs = F.split(F.reverse(digits), "")

    def add(total: Column, at: Column) -> Column:
        digit = F.element_at(signs, at + 1).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == doubled, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def card_pseudonym(card: Column, key: str) -> Column:
    """Another valid card number; numbers with a wrong check digit stay."""
    digits = digits_of(card)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new_body = permuted_digits(body, key, "card")
    complete = F.aggregate(
        F.array(new_body), F.lit(""), lambda _, b: F.concat(b, ((10 - luhn_sum(b, 0) % 10) % 10).cast("string"))
    )
    return F.when(luhn_sum(digits, 1) % 10 == 0, written_like(card, complete)).otherwise(card)


def phone_pseudonym(phone: Column, key: str) -> Column:
    """Permute the national digits; the country code stays."""
    digits = digits_of(phone)
    country = F.when(phone.rlike(r"^(?:\+|00)"), F.length(F.regexp_extract(digits, COUNTRY_CODE, 0))).otherwise(0)
    national = permuted_digits(F.substring(digits, country + 1, F.length(digits)), key, "phone")
    return written_like(phone, F.concat(F.substring(digits, F.lit(1), country), national))


def address_pseudonym(address: Column, key: str) -> Column:
    number = F.aggregate(F.split(address, r"\."), F.lit(0).cast("long"), lambda n, octet: n * 256 + octet.cast("long"))
    new = permuted(number, (65536, 65536), key, "address")
    return F.array_join(
        F.transform(F.array(*(F.lit(bits) for bits in (24, 16, 8, 0))), lambda bits: F.floor(new / F.pow(F.lit(2.0), bits)).cast("long") % 256),
        ".",
    )


def date_pseudonym(date: Column, form: str, key: str) -> Column:
    """Another day from 1900 to 2100; days that do not exist stay."""
    day = F.try_to_timestamp(date, F.lit(form)).cast("date")
    first = F.lit(FIRST_DAY).cast("date")
    new = permuted(F.datediff(day, first).cast("long"), DAY_SIDES, key, "date")
    return F.coalesce(F.date_format(F.date_add(first, new.cast("int")), form), date)


def year_last_date_pseudonym(date: Column, key: str) -> Column:
    """Another day, written month first if ``date`` can be read so, else day first.

    A date that must be day first gets another such date, so that no two dates
    of different order are written alike.
    """
    slashed = F.translate(date, "-", "/")
    month_first, day_first = (F.try_to_timestamp(slashed, F.lit(form)).cast("date") for form in ("M/d/yyyy", "d/M/yyyy"))
    first = F.lit(FIRST_DAY).cast("date")

    def another(day: Column) -> Column:
        return permuted(day, DAY_SIDES, key, "date")

    def after(day: Column) -> Column:
        return F.date_add(first, day.cast("int"))

    # Two days in five are the 12th or earlier: 64 turns always get past them.
    late = F.aggregate(
        F.sequence(F.lit(1), F.lit(64)),
        another(F.datediff(day_first, first).cast("long")),
        lambda day, _: F.when(F.dayofmonth(after(day)) <= 12, another(day)).otherwise(day),
    )
    new = F.when(
        month_first.isNotNull(), F.date_format(after(another(F.datediff(month_first, first).cast("long"))), "MM/dd/yyyy")
    ).when(day_first.isNotNull(), F.date_format(after(late), "dd/MM/yyyy"))
    # Without leading zeros if the date had none.
    zeros = F.when(slashed.rlike("^../../"), F.lit("(?!)")).otherwise(F.lit(r"\b0"))
    sign = F.when(date.contains("-"), "-").otherwise("/")
    return F.coalesce(F.replace(F.regexp_replace(new, zeros, F.lit("")), F.lit("/"), sign), date)


def account_pseudonym(account: Column, key: str) -> Column:
    """Another account of the same country; numbers with wrong check digits stay."""
    signs = F.regexp_replace(account, "[^0-9A-Z]", "")
    country, check = F.substring(signs, 1, 2), F.substring(signs, 3, 2)

    def add(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) - 55
        return F.when(letter >= 10, rest * 100 + letter).otherwise(rest * 10 + letter + 7) % 97

    def check_digits(number: Column) -> Column:
        rest = F.aggregate(F.split(F.concat(number, country, F.lit("00")), ""), F.lit(0), add)
        return F.lpad((98 - rest).cast("string"), 2, "0")

    number = F.substring(signs, F.lit(5), F.length(signs))
    new = F.transform(
        F.array(permuted_text(number, key, "account")), lambda other: F.concat(country, check_digits(other), other)
    )[0]
    return F.when(check_digits(number) == check, written_like(account, new, "0-9A-Z")).otherwise(account)


def security_number_pseudonym(number: Column, key: str) -> Column:
    """Another possible number; areas 000, 666 and 900 up, group 00 and serial 0000 are not in use."""
    area, group, serial = (F.split(number, "-")[part].cast("long") for part in range(3))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    place = area - F.when(area > 666, 2).otherwise(1)
    new = permuted(place * 989901 + (group - 1) * 9999 + serial - 1, (898, 989901), key, "security number")

    def write(n: Column) -> Column:
        place = F.floor(n / 989901)
        rest = n % 989901
        return F.format_string(
            "%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1), F.floor(rest / 9999) + 1, rest % 9999 + 1
        )

    return F.when(valid, F.transform(F.array(new), write)[0]).otherwise(number)


def permuted_text(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation of letters and digits, each within its own kind."""
    half = F.floor(F.length(text) / 2).cast("int")

    def shifted(part: Column, other: Column, step: Column) -> Column:
        # 64 pairs of hexadecimal digits; longer parts use them again.
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), other), 512)

        def shift(sign: Column, at: Column) -> Column:
            by = F.conv(F.substring(stream, at % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            moved = [
                (pattern, F.char((F.ascii(sign) - first + by) % size + first))
                for pattern, first, size in (("[a-z]", 97, 26), ("[A-Z]", 65, 26), ("[0-9]", 48, 10))
            ]
            return F.when(sign.rlike(moved[0][0]), moved[0][1]).when(sign.rlike(moved[1][0]), moved[1][1]).when(
                sign.rlike(moved[2][0]), moved[2][1]
            ).otherwise(sign)

        return F.array_join(F.transform(F.split(part, ""), shift), "")

    def turn(halves: Column, step: Column) -> Column:
        left, right = halves["left"], halves["right"]
        odd = step % 2 == 1
        return F.struct(
            F.when(odd, shifted(left, right, step)).otherwise(left).alias("left"),
            F.when(odd, right).otherwise(shifted(right, left, step)).alias("right"),
        )

    start = F.struct(
        F.substring(text, F.lit(1), half).alias("left"), F.substring(text, half + 1, F.length(text)).alias("right")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda halves: F.concat(halves["left"], halves["right"]))


def email_pseudonym(email: Column, key: str) -> Column:
    """Permute what is before the @."""
    new = permuted_text(F.substring_index(email, "@", 1), key, "email")
    return F.concat(new, F.lit("@"), F.substring_index(email, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``ANY``."""

    def form(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(value.contains("@"), email_pseudonym(value, key))
        .when(form(ACCOUNT), account_pseudonym(value, key))
        .when(form(ADDRESS), address_pseudonym(value, key))
        .when(form(DATE), date_pseudonym(value, "yyyy-MM-dd", key))
        .when(form(YEAR_FIRST_DATE), date_pseudonym(value, "yyyy/MM/dd", key))
        .when(form(YEAR_LAST_DATE), year_last_date_pseudonym(value, key))
        .when(form(DOTTED_DATE), date_pseudonym(value, "dd.MM.yyyy", key))
        .when(form(SECURITY_NUMBER), security_number_pseudonym(value, key))
        .when(form(PHONE), phone_pseudonym(value, key))
        .otherwise(card_pseudonym(value, key))
    )


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal values in ``text``; all other columns stay.

    Covers e-mail addresses (the part before the @), IPv4 addresses, phone
    numbers with a country code, national ones as written in North America,
    Britain, France, Germany and Spain, payment cards, bank accounts (IBAN), US
    social security numbers and dates in digits with a year of four
    (``2024-05-31``, ``31.05.2024``, ``5/31/2024``). Nine digits in threes stay,
    since large numbers are written so. Values that fail their check stay as they
    are, and so does every other character. Null text stays null. Each text is
    handled whole and on its own, so repeated rows change alike.
    """
    text = F.col("text")
    between = F.split(text, ANY, -1)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    replaced = F.transform(found, lambda value: pseudonym(value, key))
    pieces = F.zip_with(between, replaced, lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    return documents.withColumn("text", F.when(text.rlike(ANY), F.array_join(pieces, "")).otherwise(text))
