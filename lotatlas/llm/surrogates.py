"""Column functions that derive a type- and format-preserving surrogate from an entity and a secret key."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotatlas.llm.pii_entities import ALPHABETS, NAME, NAME_POOLS, entity_type_field

# Attempts that preserve the entity's format. Each later attempt adds a character, in case the format is exhausted.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8
# Minimum octet value and number of possible values, indexed by digit count. Index 0 allows any octet.
_OCTET_MINIMUMS = [0, 0, 10, 100]
_OCTET_COUNTS = [256, 10, 90, 156]
_HEX_ALPHABETS = (("[a-f]", "abcdef"), *ALPHABETS)
# Format sizes are capped here to avoid overflow. This is more values than any corpus can use.
_MAX_FORMAT_SIZE = 1 << 50


def keyed_digest(key: str, message: Column) -> Column:
    """Return the hex HMAC-SHA-256 of `message`. Without the key, nobody can test which entity a surrogate replaces."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), num_choices).cast("int")


def _split_head_body_tail(kind: Column, value: Column) -> tuple[Column, Column, Column]:
    head = F.regexp_substr(
        value, F.concat(F.lit("^(?:"), entity_type_field(kind, "head"), F.lit(")"))
    )
    tail = F.regexp_substr(
        value, F.concat(F.lit("(?:"), entity_type_field(kind, "tail"), F.lit(")$"))
    )
    head = F.coalesce(head, F.lit(""))
    tail = F.coalesce(tail, F.lit(""))
    return (
        head,
        value.substr(
            F.length(head) + 1, F.length(value) - F.length(head) - F.length(tail)
        ),
        tail,
    )


def _is_hex(kind: Column, value: Column) -> Column:
    return kind.isin("secret", "ipv6") & value.rlike("^[0-9a-f:]+$")


def _alphabet_for(character: Column, alphabets: tuple[tuple[str, str], ...]) -> Column:
    return F.coalesce(
        *(
            F.when(character.rlike(pattern), alphabet)
            for pattern, alphabet in alphabets
        ),
        character,
    )


def _randomise_characters(
    kind: Column, value: Column, seed: Column, extra_length: int
) -> Column:
    """Replace each letter and digit of `value`, excluding its head and tail, with one of the same character class."""
    head, body, tail = _split_head_body_tail(kind, value)
    pad_character = F.coalesce(
        F.regexp_substr(body, F.lit(r"[\p{L}\p{N}]")), F.lit("0")
    )

    def randomise_body(alphabets: tuple[tuple[str, str], ...]) -> Column:
        def randomise_character(character: Column, position: Column) -> Column:
            alphabet = _alphabet_for(character, alphabets)
            return alphabet.substr(
                _seeded_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
            )

        return F.array_join(
            F.transform(
                _split_characters(
                    F.concat(body, F.repeat(pad_character, extra_length))
                ),
                randomise_character,
            ),
            "",
        )

    randomised = F.when(_is_hex(kind, value), randomise_body(_HEX_ALPHABETS)).otherwise(
        randomise_body(ALPHABETS)
    )
    return F.concat(head, randomised, tail)


def _with_luhn_digit(number: Column) -> Column:
    body = number.substr(F.lit(1), F.length(number) - 1)

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(_split_characters(F.reverse(body)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(body, F.pmod(-checksum, F.lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    country = iban.substr(1, 2)
    account = iban.substr(F.lit(5), F.length(iban))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        _split_characters(F.concat(account, country, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _with_check_digits(kind: Column, value: Column) -> Column:
    checksummed = F.when(kind == "card", _with_luhn_digit(value)).when(
        kind == "iban", _with_iban_digits(value)
    )
    return checksummed.otherwise(value)


def _generate_ipv4_address(
    value: Column, seed: Column, preserve_widths: bool
) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        width = F.length(original) if preserve_widths else F.lit(0)
        minimum = F.get(F.lit(_OCTET_MINIMUMS), width)
        num_choices = F.get(F.lit(_OCTET_COUNTS), width)
        return (minimum + _seeded_index(seed, position, num_choices)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def pick_name_from_pool(
    role: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Pick a real name in the same script for the `role` 'female', 'male' or 'family', or null if none matches.

    On repeated collisions, a given name becomes a compound of more and more names from its pool, preserving its gender.
    A family name keeps its length, and is left to `propose_surrogate` if it has a gendered ending or has collided twice.
    """

    def sample_name(script: str, pool_role: str, names: str) -> Column:
        pool, is_eligible = F.lit(names.lower().split()), (
            role == pool_role
        ) & value.rlike(rf"^\p{{Is{script}}}")
        if pool_role == "family":
            pool = F.filter(pool, lambda name: F.length(name) == F.length(value))
            is_eligible &= (
                F.lit(attempt < 2)
                & ~value.rlike(f"(?:{NAME.tail})$")
                & (F.size(pool) > 0)
            )
        parts = (
            F.get(pool, _seeded_index(seed, F.lit(position), F.size(pool)))
            for position in range(1 + attempt // 2)
        )
        return F.when(is_eligible, F.concat(*parts))

    return F.coalesce(
        *(sample_name(*pool_key, names) for pool_key, names in NAME_POOLS.items())
    )


def propose_surrogate(
    kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a candidate surrogate for an entity's `value` from `seed`. Cards and IBANs get valid check digits.

    When an IPv4 address's format is exhausted, octets of other widths are tried before characters are added.
    """
    extra_length = max(0, attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS)
    address = F.when(
        (kind == "ipv4") & F.lit(extra_length <= MAX_FORMAT_PRESERVING_ATTEMPTS),
        _generate_ipv4_address(value, seed, not extra_length),
    )
    return address.otherwise(
        _with_check_digits(kind, _randomise_characters(kind, value, seed, extra_length))
    )


def entity_format(kind: Column, value: Column) -> Column:
    """Return an entity's format: the strings allowed at each position of its surrogate. Check digits are set to 0."""
    head, body, tail = _split_head_body_tail(kind, value)
    head = F.when(kind == "iban", F.concat(head, F.lit("00"))).otherwise(head)
    tail = F.when(kind == "card", "0").otherwise(tail)
    check_digit_pattern = (
        F.when(kind == "iban", "^..").when(kind == "card", ".$").otherwise("^")
    )
    body_characters = _split_characters(
        F.regexp_replace(body, check_digit_pattern, F.lit(""))
    )

    def get_character_choices(alphabets: tuple[tuple[str, str], ...]) -> Column:
        return F.transform(
            body_characters,
            lambda character: _split_characters(_alphabet_for(character, alphabets)),
        )

    def get_octet_choices(original: Column, position: Column) -> Column:
        minimum, num_choices = (
            F.get(F.lit(table), F.length(original))
            for table in (_OCTET_MINIMUMS, _OCTET_COUNTS)
        )
        separator = F.when(position > 0, ".").otherwise("")
        return F.transform(
            F.sequence(minimum, minimum + num_choices - 1),
            lambda octet: F.concat(separator, octet.cast("string")),
        )

    body_choices = F.when(
        _is_hex(kind, value), get_character_choices(_HEX_ALPHABETS)
    ).otherwise(get_character_choices(ALPHABETS))
    format_spec = F.concat(F.array(F.array(head)), body_choices, F.array(F.array(tail)))
    return F.when(
        kind == "ipv4", F.transform(F.split(value, r"\."), get_octet_choices)
    ).otherwise(format_spec)


def format_size(format_spec: Column) -> Column:
    """Return the number of possible values of an `entity_format`, capped at `_MAX_FORMAT_SIZE`."""
    initial_size = F.lit(1).cast("bigint")
    return F.aggregate(
        format_spec,
        initial_size,
        lambda size, choices: F.least(size * F.size(choices), F.lit(_MAX_FORMAT_SIZE)),
    )


def nth_format_value(kind: Column, format_spec: Column, index: Column) -> Column:
    """Return the value of an `entity_format` at the zero-based `index`, which must be less than its `format_size`."""

    def make_state(output: Column, quotient: Column) -> Column:
        return F.struct(output.alias("written"), quotient.cast("bigint").alias("rest"))

    def append_choice(acc: Column, choices: Column) -> Column:
        choice = F.get(choices, (acc.rest % F.size(choices)).cast("int"))
        return make_state(
            F.concat(acc.written, choice), F.floor(acc.rest / F.size(choices))
        )

    return F.aggregate(
        format_spec,
        make_state(F.lit(""), index),
        append_choice,
        lambda acc: _with_check_digits(kind, acc.written),
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format `surrogate` with the letter case and layout characters of one `mention` of its entity."""

    def match_case(original: Column, letter: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(letter)).otherwise(letter)

    def make_state(output: Column, num_consumed: Column) -> Column:
        return F.struct(output.alias("written"), num_consumed.alias("used"))

    def append_character(acc: Column, original: Column) -> Column:
        cased = match_case(original, surrogate.substr(acc.used + 1, F.lit(1)))
        with_original = make_state(F.concat(acc.written, original), acc.used)
        with_replacement = make_state(F.concat(acc.written, cased), acc.used + 1)
        return F.when(
            entity_type_field(kind, "layout").contains(original), with_original
        ).otherwise(with_replacement)

    def append_remaining(acc: Column) -> Column:
        return F.concat(
            acc.written, surrogate.substr(acc.used + 1, F.length(surrogate))
        )

    return (
        F.when(
            kind == "name",
            F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
                F.initcap(surrogate)
            ),
        )
        .when(
            entity_type_field(kind, "layout") != "",
            F.aggregate(
                _split_characters(mention),
                make_state(F.lit(""), F.lit(0)),
                append_character,
                append_remaining,
            ),
        )
        .otherwise(
            F.array_join(
                F.zip_with(
                    _split_characters(mention), _split_characters(surrogate), match_case
                ),
                "",
            )
        )
    )
