"""PII formats: how each type of value is matched, validated, encoded and decoded."""

from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    char,
    concat,
    conv,
    date_add,
    datediff,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

_NON_ALPHANUMERIC_PATTERN = "[^0-9A-Za-z]"


def _normalize_alphanumeric(value: Column) -> Column:
    """Strip non-alphanumeric characters and lowercase the result."""
    return lower(regexp_replace(value, _NON_ALPHANUMERIC_PATTERN, ""))


def _split_characters(text: Column) -> Column:
    return split(text, "")


def _extract_int(digits: Column, start: int, length: int) -> Column:
    return substring(digits, start, length).cast("int")


def _symbol(value: Column, radix: Column | int) -> Column:
    return struct(value.cast("int").alias("value"), lit(radix).alias("radix"))


def _alphabet_start(character: Column) -> Column:
    return when(character <= "9", ord("0")).otherwise(ord("a"))


def _encode_symbols(normalized: Column) -> Column:
    def encode_character(character: Column) -> Column:
        radix = when(character <= "9", 10).otherwise(26)
        return _symbol(F.ascii(character) - _alphabet_start(character), radix)

    return transform(_split_characters(normalized), encode_character)


def _decode_symbols(normalized: Column, symbols: Column) -> Column:
    """Invert `_encode_symbols`, emitting digits where `normalized` has digits, else letters."""
    characters = zip_with(
        _split_characters(normalized),
        symbols,
        lambda original, symbol: char(_alphabet_start(original) + symbol),
    )
    return array_join(characters, "")


def _restore_formatting(value: Column, normalized: Column) -> Column:
    """Apply the separators and letter case of `value` to `normalized`."""

    def replace_character(original: Column, index: Column) -> Column:
        replacement = substring(
            normalized, F.length(_normalize_alphanumeric(left(value, index + 1))), 1
        )
        cased = when(original.between("A", "Z"), upper(replacement)).otherwise(
            replacement
        )
        return when(original.rlike(_NON_ALPHANUMERIC_PATTERN), original).otherwise(
            cased
        )

    return array_join(transform(_split_characters(value), replace_character), "")


class PiiFormat(ABC):
    """A PII type matched by `pattern`. Any symbols below their radixes must give a valid value."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return value.isNotNull()

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Encode the identifying part as (value, radix) pairs, independent of formatting."""

    @abstractmethod
    def written(self, value: Column, symbols: Column) -> Column:
        """Return `value` with its identifying part replaced by the decoded `symbols`."""


class Email(PiiFormat):
    """Email address. Preserves punctuation and the top-level domain."""

    kind = "email"
    pattern = r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"

    def _name(self, value: Column) -> Column:
        return _normalize_alphanumeric(regexp_replace(value, r"[^.]+$", ""))

    def symbols(self, value: Column) -> Column:
        return _encode_symbols(self._name(value))

    def is_valid(self, value: Column) -> Column:
        return F.length(self._name(value)) >= 2

    def written(self, value: Column, symbols: Column) -> Column:
        tld = lower(substring_index(value, ".", -1))
        return _restore_formatting(
            value, concat(_decode_symbols(self._name(value), symbols), tld)
        )


class PaymentCard(PiiFormat):
    """Luhn-validated card number. Preserves the first digit and recomputes the check digit."""

    kind = "card"
    pattern = r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}"

    def _with_check_digit(self, digits: Column) -> Column:
        def compute_luhn_term(digit: Column, index: Column) -> Column:
            weighted = digit.cast("int") * (2 - index % 2)
            return when(weighted > 9, weighted - 9).otherwise(weighted)

        terms = transform(_split_characters(reverse(digits)), compute_luhn_term)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(digits, pmod(-total, 10))

    def _account(self, value: Column) -> Column:
        return regexp_extract(_normalize_alphanumeric(value), "^.(.*).$", 1)

    def is_valid(self, value: Column) -> Column:
        payload = concat(substring(value, 1, 1), self._account(value))
        return self._with_check_digit(payload) == _normalize_alphanumeric(value)

    def symbols(self, value: Column) -> Column:
        return _encode_symbols(self._account(value))

    def written(self, value: Column, symbols: Column) -> Column:
        payload = concat(substring(value, 1, 1), array_join(symbols, ""))
        return _restore_formatting(value, self._with_check_digit(payload))


class Iban(PiiFormat):
    """IBAN with a valid mod-97 checksum. Preserves the country code and recomputes check digits."""

    kind = "iban"
    pattern = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)"

    def _completed(self, value: Column, account: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            return concat(remainder, conv(character, 36, 10)).cast("int") % 97

        country = lower(substring(value, 1, 2))
        rotated = _split_characters(concat(account, country, lit("00")))
        check_digits = 98 - aggregate(rotated, lit(0), update_remainder)
        return format_string("%s%02d%s", country, check_digits, account)

    def _account(self, value: Column) -> Column:
        return substr(_normalize_alphanumeric(value), lit(5))

    def is_valid(self, value: Column) -> Column:
        return self._completed(value, self._account(value)) == _normalize_alphanumeric(
            value
        )

    def symbols(self, value: Column) -> Column:
        return _encode_symbols(self._account(value))

    def written(self, value: Column, symbols: Column) -> Column:
        account = _decode_symbols(self._account(value), symbols)
        return _restore_formatting(value, self._completed(value, account))


class SocialSecurityNumber(PiiFormat):
    """US SSN. No group may be all zeros, and the area number must be below 900 and not 666."""

    kind = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"

    def symbols(self, value: Column) -> Column:
        area = _extract_int(value, 1, 3)
        return array(
            _symbol(area - 1 - (area > 666).cast("int"), 898),
            _symbol(_extract_int(value, 5, 2) - 1, 99),
            _symbol(_extract_int(value, 8, 4) - 1, 9999),
        )

    def written(self, value: Column, symbols: Column) -> Column:
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class NorthAmericanPhone(PiiFormat):
    """Grouped ten-digit phone number. A leading 1 does not affect the pseudonym.

    Area and exchange codes stay within their range: unassigned (below 200) or assigned (200-999).
    """

    kind = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"

    def _codes(self, value: Column) -> list[Column]:
        return [
            _extract_int(_normalize_alphanumeric(value), start, 3)
            for start in (-10, -7)
        ]

    def _lowest(self, code: Column) -> Column:
        return when(code < 200, 0).otherwise(200)

    def symbols(self, value: Column) -> Column:
        codes = (
            _symbol(code - self._lowest(code), when(code < 200, 200).otherwise(800))
            for code in self._codes(value)
        )
        return array(
            *codes, _symbol(_extract_int(_normalize_alphanumeric(value), -4, 4), 10_000)
        )

    def written(self, value: Column, symbols: Column) -> Column:
        prefix = regexp_replace(_normalize_alphanumeric(value), ".{10}$", "")
        codes = (
            self._lowest(code) + symbols[i] for i, code in enumerate(self._codes(value))
        )
        return _restore_formatting(
            value, format_string("%s%03d%03d%04d", prefix, *codes, symbols[2])
        )


class InternationalPhone(PiiFormat):
    """Phone number with a leading plus and 8 to 15 digits. Preserves the first two digits."""

    kind = "international_phone"
    pattern = r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}"

    def symbols(self, value: Column) -> Column:
        return _encode_symbols(substr(_normalize_alphanumeric(value), lit(3)))

    def written(self, value: Column, symbols: Column) -> Column:
        digits = concat(
            substring(_normalize_alphanumeric(value), 1, 2), array_join(symbols, "")
        )
        return _restore_formatting(value, digits)


class IpAddress(PiiFormat):
    """IPv4 address with octets up to 255. Preserves the number of digits in each octet."""

    kind = "ip"
    pattern = r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"

    def _octets(self, value: Column) -> Column:
        return split(value, r"\.").cast("array<int>")

    def _lowest_as_long(self, octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def is_valid(self, value: Column) -> Column:
        return array_max(self._octets(value)) <= 255

    def symbols(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            radix = when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
            return _symbol(octet - self._lowest_as_long(octet), radix)

        return transform(self._octets(value), encode_octet)

    def written(self, value: Column, symbols: Column) -> Column:
        octets = zip_with(
            self._octets(value),
            symbols,
            lambda octet, symbol: self._lowest_as_long(octet) + symbol,
        )
        return array_join(octets, ".")


class Date(PiiFormat):
    """Date from 1900 to 2099, formatted as year-month-day, month/day/year or day.month.year.

    A date maps to the same pseudonym in all three formats.
    """

    kind = "date"
    pattern = (
        r"(?:19|20)\d\d-\d\d-\d\d|\d\d?/\d\d?/(?:19|20)\d\d|\d\d?\.\d\d?\.(?:19|20)\d\d"
    )

    # The years 1900-2099 span exactly 17 * 4297 days.
    _FIRST_DAY = "1900-01-01"
    _N_PERIODS = 17
    _DAYS_PER_PERIOD = 4297

    def _day(self, value: Column) -> Column:
        normalized = regexp_replace(value, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
        return regexp_replace(normalized, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1").try_cast(
            "date"
        )

    def is_valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def symbols(self, value: Column) -> Column:
        day_offset = datediff(self._day(value), lit(self._FIRST_DAY))
        return array(
            _symbol(day_offset / self._DAYS_PER_PERIOD, self._N_PERIODS),
            _symbol(day_offset % self._DAYS_PER_PERIOD, self._DAYS_PER_PERIOD),
        )

    def written(self, value: Column, symbols: Column) -> Column:
        date = date_add(
            lit(self._FIRST_DAY), symbols[0] * self._DAYS_PER_PERIOD + symbols[1]
        )
        template = when(value.contains("/"), "$2/$3/$1").when(
            value.contains("."), "$3.$2.$1"
        )
        padded = regexp_replace(
            date.cast("string"), r"(\d+)-(\d+)-(\d+)", template.otherwise("$0")
        )
        return when(F.length(value) == 10, padded).otherwise(
            regexp_replace(padded, r"\b0", "")
        )


PII_FORMATS = (
    Email(),
    PaymentCard(),
    Iban(),
    SocialSecurityNumber(),
    NorthAmericanPhone(),
    InternationalPhone(),
    IpAddress(),
    Date(),
)
