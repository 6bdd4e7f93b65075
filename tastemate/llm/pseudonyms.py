"""Format-preserving pseudonymization of personal identifiers, dates and emails, using only DataFrame functions.

A single regex extracts the candidates. Each is validated, parsed into an array of symbols, permuted by a keyed Feistel
network, and written back in its original format with recomputed check digits. The permutation depends only on the key
and the PII type, so equal values get the same pseudonym in every document, distinct values never collide, and no
mapping table is built or shuffled.

Pseudonymization is not anonymization: value frequencies are preserved, and anyone with the key can reverse it. The key
appears as a literal in the query plan, so plans and event logs must be treated as secrets too.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    expr,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    make_date,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    xxhash64,
    zip_with,
)

from tastemate.llm.documents import bind, with_struct_fields
from tastemate.operators.frames import alias_columns

FEISTEL_ROUNDS = 10

# Dates are permuted within a 200-year era, such as 1900-2099. Eras wrap around, so 9900-9999 pairs with 0000-0099.
ERA_YEARS, ERA_START, N_YEARS = 200, 100, 10_000

# Days are encoded as 100 * month + day and permuted within their class: days that are also valid month numbers, other
# non-leap days, and the leap day. This preserves the inferred day/month order of slash-separated dates.
LEAP_DAY = 229
_DAYS = [int(f"{date(2001, 1, 1) + timedelta(n):%m%d}") for n in range(365)]
DAY_CLASSES = (
    [day for day in _DAYS if day % 100 <= 12],
    [day for day in _DAYS if day % 100 > 12],
    [LEAP_DAY],
)

# Social security numbers have an area of 1 to 899 (excluding 666), a group of 1 to 99 and a serial of 1 to 9999.
SSN_RADICES = (898, 99, 9999)
SSN_UNUSED_AREA = 666

MIN_IBAN_LENGTH = 15

# Number of trailing phone digits to permute, so that pseudonyms match with and without a country code.
PHONE_DIGITS = 10

MONTHS = "January February March April May June July August September October November December".split()

# Maps (symbols, radices) to the permuted symbols.
Permute = Callable[[Column, Column], Column]


def feistel(key: str, symbols: Column, radices: Column) -> Column:
    """Apply a keyed permutation over the integer arrays with ``0 <= symbols[i] < radices[i]``.

    The Feistel halves are the even and odd positions. Each round shifts one half by a keyed hash of the other.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        other_half = F.filter(state, lambda _, i: (i + round_no) % 2 == 1)
        seed = sha2(
            concat_ws(
                "|",
                lit(key),
                round_no,
                radices.cast("string"),
                other_half.cast("string"),
            ),
            256,
        )

        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            shifted = (symbol + pmod(xxhash64(seed, i), radices[i])) % radices[i]
            return when((i + round_no) % 2 == 0, shifted.cast("int")).otherwise(symbol)

        return bind(
            seed,
            lambda seed: transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    return aggregate(
        sequence(lit(1), lit(FEISTEL_ROUNDS)), symbols.cast("array<int>"), apply_round
    )


def _numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _interleave(separators: Column, values: Column) -> Column:
    """Concatenate ``separators[0] + values[0] + separators[1] + ...``, given one more separator than values."""
    return concat_ws(
        "", zip_with(separators, values, lambda sep, value: concat_ws("", sep, value))
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    return _interleave(split(value, r"\d"), digits.cast("array<string>"))


def _permute_digits(permute: Permute, digits: Column, n_kept: Column | int) -> Column:
    suffix = F.slice(digits, n_kept + 1, size(digits))
    return concat(
        F.slice(digits, 1, n_kept), permute(suffix, array_repeat(lit(10), size(suffix)))
    )


def _luhn_check_digit(digits: Column) -> Column:
    weighted = transform(reverse(digits), lambda digit, i: digit * (2 - i % 2))
    return pmod(
        -aggregate(weighted, lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")),
        lit(10),
    )


def _pseudonymize_card(permute: Permute, value: Column) -> Column:
    """Pseudonymize a card number that passes the Luhn check, preserving the first digit (the card network)."""

    def replace(digits: Column) -> Column:
        body = F.slice(digits, 1, size(digits) - 1)
        new_digits = bind(
            _permute_digits(permute, body, 1),
            lambda new: array_append(new, _luhn_check_digit(new)),
        )
        return when(
            _luhn_check_digit(body) == element_at(digits, -1),
            _replace_digits(value, new_digits),
        )

    return bind(_numbers(value), replace)


def _iban_remainder(value: Column) -> Column:
    rotated = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit(r"\w"), 0
    )
    numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _trim_to_valid_iban(match: Column) -> Column:
    """Return the longest prefix of space-separated groups that is a valid IBAN, or the full match if none is."""
    group_counts = sequence(size(split(match, " ")), lit(1))
    prefixes = transform(
        group_counts, lambda n: call_function("substring_index", match, lit(" "), n)
    )
    valid = F.filter(
        prefixes,
        lambda value: (length(value) >= MIN_IBAN_LENGTH)
        & (_iban_remainder(value) == 1),
    )
    return coalesce(get(valid, 0), match)


def _pseudonymize_iban(permute: Permute, value: Column) -> Column:
    """Pseudonymize an IBAN that passes the mod-97 check, preserving the country code and all other letters."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return format_string("%s%02d%s", country, check_digits, account)

    new_account = _replace_digits(
        account,
        bind(_numbers(account), lambda digits: _permute_digits(permute, digits, 0)),
    )
    return when(_iban_remainder(value) == 1, bind(new_account, build_iban))


def _pseudonymize_ssn(permute: Permute, value: Column) -> Column:
    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] + 1 >= SSN_UNUSED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    def replace(parts: Column) -> Column:
        area = parts[0]
        is_valid = (
            (array_min(parts) > 0)
            & (area != SSN_UNUSED_AREA)
            & (area <= SSN_RADICES[0] + 1)
        )
        symbols = array(
            area - 1 - (area > SSN_UNUSED_AREA).cast("int"), parts[1] - 1, parts[2] - 1
        )
        return when(
            is_valid, bind(permute(symbols, lit(list(SSN_RADICES))), format_ssn)
        )

    return bind(_numbers(value, r"\d+"), replace)


def _pseudonymize_ipv4(permute: Permute, value: Column) -> Column:
    def replace(octets: Column) -> Column:
        permuted = permute(octets, lit([256] * 4)).cast("array<string>")
        return when(array_max(octets) < 256, array_join(permuted, "."))

    return bind(_numbers(value, r"\d+"), replace)


def _pseudonymize_phone(permute: Permute, value: Column) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, preserving the country code if it is delimited."""
    prefix_len = length(regexp_extract(value, r"^\+(\d{1,3}(?!\d)|\d)", 1))

    def replace(digits: Column) -> Column:
        permuted = bind(
            greatest(prefix_len, size(digits) - PHONE_DIGITS),
            partial(_permute_digits, permute, digits),
        )
        return when(size(digits).between(8, 15), _replace_digits(value, permuted))

    return bind(_numbers(value), replace)


def _pseudonymize_email(permute: Permute, value: Column) -> Column:
    """Pseudonymize only the local part, mapping letters to letters of the same case and digits to digits."""
    local_part = substring_index(value, "@", 1)
    alnum_pattern = "[A-Za-z0-9]"

    def replace(codes: Column) -> Column:
        bases = transform(
            codes,
            lambda code: array_max(
                F.filter(lit(list(b"0Aa")), lambda base: base <= code)
            ),
        )
        radices = transform(codes, lambda code: when(code < ord("A"), 10).otherwise(26))
        symbols = zip_with(codes, bases, lambda code, base: code - base)
        permuted = bind(radices, lambda radices: permute(symbols, radices))
        return zip_with(permuted, bases, lambda symbol, base: F.char(symbol + base))

    codes = transform(
        regexp_extract_all(local_part, lit(alnum_pattern), 0),
        lambda char: F.ascii(char),
    )
    new_local_part = _interleave(split(local_part, alnum_pattern), bind(codes, replace))
    return concat_ws("@", new_local_part, substring_index(value, "@", -1))


_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"

# Each entry holds the regex, the field indices of year, month and day, and the output format.
# Slash-separated dates are parsed month-first, falling back to day-first if that is invalid.
DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", (0, 1, 2), "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", (0, 1, 2), "yyyy/MM/dd"),
    (r"\d\d?\.\d\d?\.\d{4}", (2, 1, 0), "dd.MM.yyyy"),
    (r"\d\d?/\d\d?/\d{4}", (2, 0, 1), "MM/dd/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", (2, 1, 0), "dd/MM/yyyy"),
    (rf"\d\d? {_MONTH_PATTERN} \d{{4}}", (2, 1, 0), "d MMMM yyyy"),
    (rf"{_MONTH_PATTERN} \d\d?, \d{{4}}", (2, 0, 1), "MMMM d, yyyy"),
)


def _is_leap_year(year: Column) -> Column:
    return year % when(year % 100 == 0, 400).otherwise(4) == 0


def _pseudonymize_date(permute: Permute, value: Column) -> Column:
    """Pseudonymize a valid calendar date. A given date maps to the same replacement date in every format."""
    fields = transform(
        regexp_extract_all(value, lit(r"\w+"), 0),
        lambda field: coalesce(
            field.try_cast("int"), array_position(lit(MONTHS), field)
        ),
    )

    def parse_date(fields: Column) -> Column:
        attempts = []
        for pattern, field_indices, fmt in DATE_FORMATS:
            year, month, day = (fields[i].cast("int") for i in field_indices)
            is_calendar_date = try_to_date(
                format_string("%04d-%d-%d", year, month, day)
            ).isNotNull()
            is_valid = value.rlike(f"^{pattern}$") & is_calendar_date
            attempts.append(
                when(
                    is_valid,
                    struct(
                        *alias_columns(
                            year=year, day=100 * month + day, layout=lit(fmt)
                        )
                    ),
                )
            )
        return coalesce(*attempts)

    def replace(parsed: Column) -> Column:
        first_year = parsed.year - pmod(parsed.year - ERA_START, lit(ERA_YEARS))
        era = transform(
            sequence(first_year, first_year + ERA_YEARS - 1),
            lambda year: pmod(year, lit(N_YEARS)),
        )
        years = F.filter(
            era, lambda year: (parsed.day != LEAP_DAY) | _is_leap_year(year)
        )
        day_classes = array(
            *(expr(f"array({', '.join(map(str, days))})") for days in DAY_CLASSES)
        )
        days = F.filter(day_classes, lambda days: array_contains(days, parsed.day))[0]

        def permute_and_format(domains: Column) -> Column:
            indices = zip_with(
                domains,
                array(parsed.year, parsed.day),
                lambda arr, x: array_position(arr, x) - 1,
            )
            permuted = bind(
                transform(domains, lambda arr: size(arr)), partial(permute, indices)
            )
            new_parts = zip_with(domains, permuted, lambda arr, i: arr[i])
            new_date = bind(
                new_parts,
                lambda parts: make_date(
                    parts[0], floor(parts[1] / 100), parts[1] % 100
                ),
            )
            return call_function("date_format", new_date, parsed.layout)

        return when(parsed.isNotNull(), bind(array(years, days), permute_and_format))

    return bind(bind(fields, parse_date), replace)


class PiiType(NamedTuple):
    """Detection and replacement rules for one type of PII.

    Attributes:
        pattern: Regex that matches candidate values.
        replace: Returns the pseudonym, or null if the value is invalid.
        trim: Strips trailing text that was matched but is not part of the value.
    """

    pattern: str
    replace: Callable[[Permute, Column], Column]
    trim: Callable[[Column], Column] = lit


PII_TYPES = {
    "email": PiiType(
        r"[A-Za-z0-9_][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}\d)?)",
        _pseudonymize_iban,
        _trim_to_valid_iban,
    ),
    "card": PiiType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ipv4": PiiType(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4),
    "date": PiiType(
        "|".join(dict.fromkeys(pattern for pattern, _, _ in DATE_FORMATS)),
        _pseudonymize_date,
    ),
    "phone": PiiType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d",
        _pseudonymize_phone,
    ),
}

# A value must not be adjacent to a letter or digit, except that a time may follow a date. The negative lookahead
# rejects plain words early. Matches are zero-width, at the start of each candidate, so candidates can overlap.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?![a-z]*+[\s,])"
    f"(?=({'|'.join(pii_type.pattern for pii_type in PII_TYPES.values())})"
    r"(?:(?![A-Za-z0-9])|(?=T\d\d:)))"
)


def pseudonymize(docs_df: DataFrame, key: str) -> DataFrame:
    """Replace valid ``PII_TYPES`` values in ``text`` and list each ``kind`` and new ``value`` in ``pseudonyms``.

    Candidates may overlap, so an adjacent number cannot prevent a value from being detected. If valid candidates
    overlap, only the first is replaced. Invalid candidates and all other text are left unchanged. Null text stays null
    and has no pseudonyms. As with any permutation, a value may map to itself.

    Texts are never truncated, duplicate rows are preserved, and empty input returns no rows. Other columns pass through
    unchanged, including nulls, unless an output column of the same name overwrites them.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    text = col("text").cast("string")

    def evaluate_candidate(match: Column) -> Column:
        def add_type_branch(fallback: Column, name: str) -> Column:
            spec = PII_TYPES[name]
            permute = partial(feistel, sha256(f"{name}|{key}".encode()).hexdigest())

            def to_struct(raw: Column) -> Column:
                return struct(
                    *alias_columns(
                        kind=lit(name),
                        value=spec.replace(permute, raw),
                        length=length(raw),
                    )
                )

            return when(
                match.rlike(f"^(?:{spec.pattern})$"), bind(spec.trim(match), to_struct)
            ).otherwise(fallback)

        return reduce(add_type_branch, reversed(PII_TYPES), lit(None))

    def rewrite_text(candidates: Column) -> Column:
        # Prepend a space so that the split yields a leading segment even when a candidate starts at offset 0.
        rewritten = bind(
            split(concat(lit(" "), text), _CANDIDATE_PATTERN),
            partial(_apply_replacements, candidates),
        )
        unchanged = struct(*alias_columns(text=text, pseudonyms=array()))
        return when(
            exists(candidates["value"], lambda value: value.isNotNull()), rewritten
        ).otherwise(unchanged)

    return with_struct_fields(
        docs_df,
        bind(
            transform(
                regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 1), evaluate_candidate
            ),
            rewrite_text,
        ),
    )


def _apply_replacements(candidates: Column, stretches: Column) -> Column:
    """Build a ``text, pseudonyms`` struct from the evaluated candidates and the text split at their start offsets."""

    def resolve_overlap(overlap: Column, i: Column) -> Column:
        """Return the candidate's replacement, if selected, and the number of characters replaced from its start."""
        is_selected = (overlap == 0) & candidates[i]["value"].isNotNull()
        value = when(is_selected, candidates[i].dropFields("length"))
        return struct(
            *alias_columns(
                new=value,
                covered=when(is_selected, candidates[i]["length"]).otherwise(overlap),
            )
        )

    def append_overlap(acc: Column, i: Column) -> Column:
        """Append how far replacements extend into the next segment. A string is far cheaper to extend than an array."""
        overlap = resolve_overlap(substring_index(acc, ",", -1).cast("int"), i)[
            "covered"
        ] - length(stretches[i + 1])
        return concat_ws(",", acc, greatest(overlap, lit(0)))

    def build_result(edits: Column) -> Column:
        def rewrite_segment(edit: Column, i: Column) -> Column:
            return concat_ws(
                "", edit["new"]["value"], substr(stretches[i + 1], edit["covered"] + 1)
            )

        text = concat_ws(
            "", substr(stretches[0], lit(2)), transform(edits, rewrite_segment)
        )
        return struct(*alias_columns(text=text, pseudonyms=array_compact(edits["new"])))

    indices = sequence(lit(0), size(candidates) - 1)
    overlaps = F.slice(
        split(aggregate(indices, lit("0"), append_overlap), ",").cast("array<int>"),
        1,
        size(candidates),
    )
    return bind(transform(overlaps, resolve_overlap), build_result)
