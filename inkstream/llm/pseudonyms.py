"""Replace personal data in texts with keyed pseudonyms of the same format.

Each kind of number or date is a range of valid values: a value found in a text is turned into
its place in that range, permuted there by a Feistel network under a secret key,
and written back in the format it had.  So a pseudonym is valid as well, equal
values get equal pseudonyms in all documents, and only who has the key can
go back.  Mail addresses and credentials are permuted letter by letter,
digits staying digits and letters staying letters.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like; no pattern has a group that captures."""

    name: str
    pattern: str


#: What stands before a secret that is assigned to a name: ``password=``, ``api_key: "`` and the like.
ASSIGNMENT = r"""(?i:(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key)["']?\s?(?:=\s?["']?|:\s?["']?(?=[^\s"']*\d)))"""

#: In order of precedence where they begin at the same place.  A secret is matched with its name, which tells it from all else.
KINDS = (
    Kind("credential", ASSIGNMENT + r"""[^\s"']{8,}|\bAKIA[0-9A-Z]{16}\b"""),
    Kind("email", r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    Kind("date", r"(?<![\d.-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"),
    Kind("short date", r"(?<![\d./-])\d\d?(?:\.\d\d?\.|/\d\d?/)(?:1[89]|2[01])\d\d(?![\d/-]|\.\d)"),
    Kind("ip", r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"),
    Kind("phone", r"(?<![\d(])(?:\+1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)"),
    Kind("world phone", r"(?<![\w+])\+[2-9]\d(?:[ ./()-]{0,3}\d){6,12}(?!\d)"),
    Kind("social security", r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"),
    Kind("card", r"(?<![\w.-])(?:[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?![\w-])"),
    Kind("account", r"\b[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b"),
)
_ANY = "|".join(f"(?:{k.pattern})" for k in KINDS)


def _noise(key: str, *parts: Column | str) -> Column:
    """64 hexadecimal digits that only who has the key can tell from chance."""
    texts = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.sha2(F.concat_ws("|", F.lit(key), *texts), 256)


def permute(place: Column, left: int, right: int, key: str, kind: str) -> Column:
    """Permute 0 to left * right - 1: the two halves of a place take turns in moving the other."""

    def number(turn: Column, half: Column) -> Column:
        return F.conv(F.substring(_noise(key, kind, turn, half), 1, 14), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(i % 2 == 0, F.struct(((a + number(i, b)) % left).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + number(i, a)) % right).alias("b"))
        )

    start = F.struct(F.floor(place / right).cast("long").alias("a"), (place % right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * right + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(form: Column, digits: Column, kind: str = "[0-9]") -> Column:
    """``form`` with its digits, or characters of another ``kind``, replaced in order by those given."""
    signs = F.split(form, "")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(state: Column, sign: Column) -> Column:
        digit = sign.rlike(kind)
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substr(digits, state["next"], F.lit(1))).otherwise(sign)).alias("text"),
            (state["next"] + digit.cast("int")).alias("next"),
        )

    return F.aggregate(signs, start, put, lambda s: s["text"])


def _pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number's digits; valid numbers have a multiple of 10."""

    def add(total: Column, i: Column) -> Column:
        doubled = F.substr(digits, i, F.lit(1)).cast("int") * (1 + (F.length(digits) - i) % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def phone_pseudonym(found: Column, key: str) -> Column:
    """Area codes and exchanges run from 200 to 999, lines from 0000 to 9999."""
    number = F.right(_digits(found), F.lit(10))
    area, exchange, line = (F.substring(number, a, n).cast("long") for a, n in ((1, 3), (4, 3), (7, 4)))
    place = permute(((area - 200) * 800 + exchange - 200) * 10_000 + line, 80_000, 80_000, key, "phone")
    new = F.concat(
        _pad(F.floor(place / 8_000_000) + 200, 3), _pad(F.floor(place / 10_000) % 800 + 200, 3), _pad(place % 10_000, 4)
    )
    country = F.when(F.length(_digits(found)) > 10, "1").otherwise("")
    return _refill(found, F.concat(country, new))


def card_pseudonym(found: Column, key: str) -> Column:
    """What names the issuer stays, the last digit is the checksum; numbers with a wrong one aren't cards and stay."""
    digits = _digits(found)
    long = permute(F.substring(digits, 2, 14).cast("long"), 10_000_000, 10_000_000, key, "card")
    short = permute(F.substring(digits, 3, 12).cast("long"), 1_000_000, 1_000_000, key, "card")
    new = F.when(F.length(digits) == 16, F.concat(F.substring(digits, 1, 1), _pad(long, 14))).otherwise(
        F.concat(F.substring(digits, 1, 2), _pad(short, 12))
    )
    check = (10 - luhn_sum(F.concat(new, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, _refill(found, F.concat(new, check.cast("string")))).otherwise(found)


def ip_pseudonym(found: Column, key: str) -> Column:
    place = F.aggregate(F.split(found, "\\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    new = permute(place, 1 << 16, 1 << 16, key, "ip")
    return F.concat_ws(".", *((F.floor(new / (1 << shift)) % 256).cast("string") for shift in (24, 16, 8, 0)))


def _other_day(day: Column, key: str) -> Column:
    """Permute the 146,097 days of the years 1800 to 2199."""
    first = F.lit("1800-01-01").cast("date")
    return F.date_add(first, permute(F.date_diff(day, first).cast("long"), 189, 773, key, "date").cast("int"))


def date_pseudonym(found: Column, key: str) -> Column:
    """Days that no calendar has stay."""
    return F.coalesce(_other_day(F.try_to_date(found, "yyyy-MM-dd"), key).cast("string"), found)


def short_date_pseudonym(found: Column, key: str) -> Column:
    """Dates like 3.12.1984 and 03/12/1984, the day first, or the month if it can't be; zeros in front are kept or left out."""
    plain = F.translate(found, "/", ".")
    day_first, month_first = F.try_to_date(plain, "d.M.yyyy"), F.try_to_date(plain, "M.d.yyyy")
    padded = plain.rlike(r"^\d\d\.\d\d")

    def written(day: Column, wide: str, narrow: str) -> Column:
        new = _other_day(day, key)
        return F.when(padded, F.date_format(new, wide)).otherwise(F.date_format(new, narrow))

    new = F.coalesce(written(day_first, "dd.MM.yyyy", "d.M.yyyy"), written(month_first, "MM.dd.yyyy", "M.d.yyyy"))
    return F.coalesce(F.when(F.contains(found, F.lit("/")), F.translate(new, ".", "/")).otherwise(new), found)


def world_phone_pseudonym(found: Column, key: str) -> Column:
    """The first three digits, which name the country, and the one after them stay."""
    digits = _digits(found)
    rest = F.length(digits) - 4
    left = F.pow(F.lit(10), F.floor(rest / 2)).cast("long")
    right = F.pow(F.lit(10), F.ceil(rest / 2)).cast("long")
    place = permute(F.substr(digits, F.lit(5)).cast("long"), left, right, key, "world phone")
    return _refill(found, F.concat(F.left(digits, F.lit(4)), F.lpad(place.cast("string"), rest.cast("int"), F.lit("0"))))


def social_security_pseudonym(found: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 to 99, serial numbers from 0001 to 9999."""
    area, group, serial = (F.substring(found, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    area = area - 1 - (area > 666).cast("int")
    place = permute((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999, key, "social security")
    new = F.floor(place / (99 * 9999)) + 1
    return F.concat_ws("-", _pad(new + (new >= 666).cast("int"), 3), _pad(F.floor(place / 9999) % 99 + 1, 2), _pad(place % 9999 + 1, 4))


def account_check(account: Column) -> Column:
    """The remainder by 97 of an international account number without spaces; 1 for a valid one."""

    def add(rest: Column, sign: Column) -> Column:
        letter = sign.rlike("[A-Z]")
        return (rest * F.when(letter, 100).otherwise(10) + F.when(letter, F.ascii(sign) - 55).otherwise(F.ascii(sign) - 48)) % 97

    return F.aggregate(F.split(F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4))), ""), F.lit(0), add)


def account_pseudonym(found: Column, key: str) -> Column:
    """The country stays and the check digits are made anew; what has wrong ones is no account number and stays."""
    account = F.replace(found, F.lit(" "), F.lit(""))
    country, body = F.left(account, F.lit(2)), letter_pseudonym(F.substr(account, F.lit(5)), key, "account")
    check = _pad(98 - account_check(F.concat(country, F.lit("00"), body)), 2)
    return F.when(account_check(account) == 1, _refill(found, F.concat(country, check, body), "[0-9A-Z]")).otherwise(found)


def credential_pseudonym(found: Column, key: str) -> Column:
    """The name that a secret is assigned to stays; all of the secret is permuted."""
    name = F.regexp_extract(found, f"^{ASSIGNMENT}", 0)
    return F.concat(name, letter_pseudonym(F.substr(found, F.length(name) + 1), key, "credential"))


def letter_pseudonym(found: Column, key: str, kind: str) -> Column:
    """Move each digit, small and capital letter within its own range by noise from the text's other half."""

    def shifted(half: Column, noise: Column) -> Column:
        def shift(sign: Column, i: Column) -> Column:
            by = F.conv(F.substr(noise, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")
            code = F.ascii(sign)
            moved = [F.char(low + (code - low + by) % size) for low, size in ((48, 10), (97, 26), (65, 26))]
            return (
                F.when(sign.rlike("^[0-9]$"), moved[0]).when(sign.rlike("^[a-z]$"), moved[1])
                .when(sign.rlike("^[A-Z]$"), moved[2]).otherwise(sign)
            )

        return F.when(half == "", half).otherwise(F.array_join(F.transform(F.split(half, ""), shift), ""))

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.struct(b.alias("a"), shifted(a, _noise(key, kind, i, b)).alias("b"))

    half = F.floor(F.length(found) / 2).cast("int")
    start = F.struct(F.substr(found, F.lit(1), half).alias("a"), F.substr(found, half + 1, F.length(found)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def email_pseudonym(found: Column, key: str) -> Column:
    """The name before the @ is permuted; the host stays, as it names no person."""
    name = F.substring_index(found, "@", 1)
    return F.concat(letter_pseudonym(name, key, "email"), F.lit("@"), F.substring_index(found, "@", -1))


def _pseudonym(found: Column, kind: Column, key: str) -> Column:
    return (
        F.when(kind == "email", email_pseudonym(found, key))
        .when(kind == "credential", credential_pseudonym(found, key))
        .when(kind == "date", date_pseudonym(found, key))
        .when(kind == "short date", short_date_pseudonym(found, key))
        .when(kind == "ip", ip_pseudonym(found, key))
        .when(kind == "phone", phone_pseudonym(found, key))
        .when(kind == "world phone", world_phone_pseudonym(found, key))
        .when(kind == "social security", social_security_pseudonym(found, key))
        .when(kind == "account", account_pseudonym(found, key))
        .otherwise(card_pseudonym(found, key))
    )


def kind_of(found: Column) -> Column:
    """Which kind a match is.

    A secret is known by its name or as an access key, whatever it looks like; the shapes of all others differ.
    """
    return (
        F.when(found.rlike(f"^(?:{ASSIGNMENT}|AKIA[0-9A-Z]{{16}}$)"), "credential").when(F.contains(found, F.lit("@")), "email")
        .when(found.rlike(r"^\d{4}-\d\d-\d\d$"), "date").when(found.rlike(r"^\d\d?[./]\d\d?[./]\d{4}$"), "short date")
        .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip").when(found.rlike(r"^\d{3}-\d\d-\d{4}$"), "social security")
        .when(found.rlike("^[A-Z]"), "account").when(found.rlike(r"^\+[2-9]"), "world phone")
        .when(found.rlike(r"^\d{4}([ -]?\d{4}){3}$|^\d{4}[ -]?\d{6}[ -]?\d{5}$"), "card").otherwise("phone")
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced``, how many values were.

    Finds mail addresses, card and international account numbers with a right checksum, North American and
    international phone numbers, social security numbers, IPv4 addresses, dates in figures, access keys, and
    secrets of eight characters or more assigned to names such as ``password`` or ``token`` (after a colon, only
    those with a digit).  Everything around them stays as it is.  All rows and other
    columns are kept; a column named ``n_replaced`` is replaced.  Null and empty
    texts stay as they are.
    """
    rest = [c for c in documents.columns if c not in ("text", "n_replaced")]
    could_hold = F.col("text").rlike(r"[0-9@=]")
    found = F.when(could_hold, F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
    rows = documents.select(*rest, "text", found.alias("_found"))
    new = F.transform("_found", lambda x: _pseudonym(x, kind_of(x), key))
    rows = rows.select(*rest, "text", "_found", F.when(F.size("_found") > 0, new).alias("_new"))
    # One more gap than matches: the text's end.
    pieces = F.zip_with(F.split("text", _ANY, -1), "_new", lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    changed = F.size(F.filter(F.arrays_zip("_found", "_new"), lambda x: x["_found"] != x["_new"]))
    replaced = {
        "text": F.when(F.col("_new").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")),
        "n_replaced": F.when(F.col("_new").isNull(), 0).otherwise(changed),
    }
    return rows.select(
        *(replaced[c].alias(c) if c == "text" else F.col(c) for c in documents.columns if c != "n_replaced"),
        replaced["n_replaced"].alias("n_replaced"),
    )
