"""PII entity definitions, plus the alphabets and name pools used to generate surrogates. Patterns use Java regex syntax."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class EntityType(NamedTuple):
    """A PII entity type.

    Mentions refer to the same entity if they are equal after lowercasing and removing the `layout` characters.
    Surrogates preserve the prefix matched by `head` and the suffix matched by `tail`.
    """

    name: str
    pattern: str
    layout: str = ""
    head: str = ""
    tail: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_KEY_PREFIX = "AKIA|gh[pousr]_|sk-|xox[abp]-"
# Exclude 40-digit commit hashes and values labelled as checksums.
_HEX_KEY = (
    r"(?=\p{XDigit}{32})(?=\p{XDigit}{0,31}\d)(?!\p{XDigit}{40}\b)"
    r"(?<!(?i:commit|checksum|digest|md5|sha|sha-?\d{1,3})[ :=]{1,3})\p{XDigit}++"
)
_HEXTET = r"\p{XDigit}{1,4}"
_HEXTETS = rf"{_HEXTET}(?::{_HEXTET}){{0,5}}"
_COMPRESSED_IPV6 = (
    rf"(?=[23fF]\p{{XDigit}}{{3}}:[\p{{XDigit}}:]*?\d){_HEXTETS}::{_HEXTETS}"
)
# Thai, kana, Han and Hangul, where a word may adjoin a number or an address without a space.
_UNSPACED_SCRIPTS = r"\u0E00-\u0E7F\u3040-\u9FFF\uAC00-\uD7AF"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
_SECRET_ASSIGNMENT_LOOKBEHIND = (
    r"""(?<=(?i:token|secret|key|password)["']?\s{0,3}[=:]\s{0,3}["']?)"""
)
_CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?+[\p{Ll}\p{M}]++(?:\p{Lu}[\p{Ll}\p{M}]++)*+"

# In order of precedence.
STRUCTURED_ENTITY_TYPES = (
    EntityType(
        "email",
        rf"(?<![._%+-])[{_WORD_CHAR}._%+-]++@[{_WORD_CHAR}-]++(?:\.[{_WORD_CHAR}-]++){{1,8}}",
        tail=r"\.[^.]+",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
        layout=" ",
        head="[a-z]{2}",
    ),
    EntityType(
        "card",
        r"\d{16}|[3-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        layout=" -",
        head=r"\d",
    ),
    EntityType("national_id", r"\d{3}-\d{2}-\d{4}"),
    EntityType("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityType("ipv6", rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_COMPRESSED_IPV6}"),
    EntityType(
        "phone",
        r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|0[1-9]\d{1,2}[ -]\d{3,4}[ -]\d{4}"
        r"|\+(?!1[ .(-]+\d{3}\D)\d{1,3}[ .-]?(?:\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        layout=" .-()",
        head=r"\+(?:[17]|\d\d)",
    ),
    EntityType(
        "secret",
        rf"(?=[\w/+-]{{16}})(?:(?:{_KEY_PREFIX})[\w-]{{16,}}+|{_HEX_KEY}|{_SECRET_ASSIGNMENT_LOOKBEHIND}[\w/+-]++)",
        head=_KEY_PREFIX.lower(),
    ),
)
# Prefilter: any text with a structured entity contains one of these characters or this key prefix.
_SIGNS, _SIGN_PREFIX = r"[@:=\d_-]", "AKIA"
# `tail` matches gendered family name suffixes.
NAME = EntityType(
    "name",
    rf"{_CAPITALISED_WORD}|\p{{Lu}}{{2,15}}+",
    tail="(?<=..)(?:ов|ова|ев|ева|ин|ина|ский|ская|ος|ης|ου|ski|ska|ová|son|dóttir)",
)
ENTITY_TYPES = (*STRUCTURED_ENTITY_TYPES, NAME)

# Honorifics, keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Ibu".split(),
    "male": "Mr Herr Monsieur Señor Sr Bapak".split(),
    None: "Dr Prof".split(),
}
# Words that are capitalised in headlines but are not part of a name.
_ARTICLES = "The|An|His|Her|Their|Its"
_FUNCTION_WORDS = (
    f"{_ARTICLES}|And|Or|But|Of|In|On|At|For|With|From|By|Is|Was|Has|Says|Said"
)

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Dewi Elena Elizabeth Emily Emma Fatima Hannah "
    "Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Siti Sophie Susan",
    (
        "Latin",
        "male",
    ): "Agus Ahmed Antonio Budi Carlos Charles Daniel David François George Hans Jacques James "
    "Javier John José Joseph Juan Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}

# Additional common names, used as surrogates for names that are not in `GIVEN_NAMES`.
NAME_POOLS = {
    (
        "Latin",
        "female",
    ): "Ada Agnes Alma Amalia Amira Astrid Ayu Beatriz Bianca Carla Celia Clara Dalia Diana Dora "
    "Edith Elsa Erika Eva Fiona Flora Frida Gloria Greta Helga Ida Inés Irene Iris Karin Leila Lena Lidia Lina Luisa "
    "Marta Mira Nadia Nina Nora Paula Petra Ratna Rita Rosa Selma Silvia Sonia Tania Vera",
    (
        "Latin",
        "male",
    ): "Adam Albert Aldo Anton Arif Arthur Boris Bruno Carl Cyril Dario Diego Edgar Emil Erik Felix "
    "Frank Gilbert Gustav Henri Hugo Igor Jonas Jorge Karim Kurt Lars Leon Lucas Marco Mario Martin Milan Nils Omar "
    "Oscar Otto Pablo Rafael Ramón Rudi Samuel Simon Sven Tariq Tobias Victor Walter Yusuf Zeno",
    (
        "Latin",
        "family",
    ): "Cox Fox Gil Ito Kim Roy Bell Cruz Diaz Hall Koch Lang Ruiz Ward Wolf Adams Baker Blanc "
    "Braun Clark Costa Evans Gomez Klein Novak Rossi Silva Becker Carter Dubois Garcia Keller Moreau Morgan Romero "
    "Turner Wijaya Bennett Collins Fischer Lambert Navarro Neumann Santoso Campbell Fontaine Hartmann Mitchell "
    "Rousseau Fernandez Schneider",
    (
        "Cyrillic",
        "female",
    ): "Алла Вера Галина Дарья Зоя Ксения Лариса Людмила Марина Нина Полина Тамара",
    (
        "Cyrillic",
        "male",
    ): "Антон Борис Вадим Виктор Глеб Денис Егор Игорь Максим Олег Роман Юрий",
    ("Greek", "female"): "Αγγελική Αθηνά Ειρήνη Ζωή Ιωάννα Χριστίνα",
    ("Greek", "male"): "Ανδρέας Αντώνιος Μιχαήλ Παύλος Πέτρος Στέφανος",
}

# (character class, replacement alphabet) pairs. Each character uses the first class it matches.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرسعفقكلمنهوي"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文林"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)

_OPENS = f"(?<!{_WORD_CHAR})"
_CLOSES = f"(?!{_WORD_CHAR})"
# A mention never starts after a lowercase letter, or with a short uncapitalised word followed by a space or comma.
# Rejecting these positions early is much cheaper than trying `_OPENS` and every entity pattern.
_NAME_START_GUARD = r"(?<!\p{Ll})(?!(?!\p{Lu})\p{L}{0,15}+\.?[\s,])"
_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_TITLE_PATTERN = f"(?:{'|'.join(_ALL_TITLES)})"


def _extract_name_words(text: Column) -> Column:
    """Extract the distinct name words in a text, i.e. consecutive capitalised words after a title or a given name.

    In headlines, a name ends at a function word or at a verb that is followed by an article.
    """
    given_names = "|".join(
        name for names in GIVEN_NAMES.values() for name in names.split()
    )
    # A full stop ends a name unless it belongs to a title or an initial. Possessive quantifiers avoid stack growth.
    abbreviations = rf"(?: {_TITLE_PATTERN}\.| (?:\p{{Lu}}\.)++)*+"
    word = rf"{abbreviations}[ -](?!(?:{_FUNCTION_WORDS}) ){_CAPITALISED_WORD}{_CLOSES}"
    uppercase_words = rf"(?:{abbreviations}[ -](?!(?i:{_FUNCTION_WORDS}) )\p{{Lu}}{{2,15}}+{_CLOSES}){{1,2}}"
    words = rf"{word}(?:{word}(?! (?:{_ARTICLES}) ))*+"
    titled_name = rf"{_TITLE_PATTERN}\.?(?= )(?:{words}|{uppercase_words})"
    names = rf"{titled_name}|(?:{given_names})(?:-{_CAPITALISED_WORD})*+(?= )(?:{words}|(?= \p{{Lu}}\.))"
    matches = F.regexp_extract_all(
        text, F.lit(rf"(?={_CAPITALISED_WORD}\.?[ -]\p{{Lu}}){_OPENS}(?:{names})"), 0
    )
    return F.array_except(
        F.regexp_extract_all(F.array_join(matches, " "), F.lit(NAME.pattern), 0),
        F.lit(_ALL_TITLES),
    )


def given_names_after_titles(text_col: str, gender: str) -> Column:
    """Extract given names, identified as words between a title of this `gender` and a family name."""
    title = rf"{_OPENS}(?:{'|'.join(TITLES[gender])})\.?(?: {_TITLE_PATTERN}\.)*+"
    return F.regexp_extract_all(
        text_col, F.lit(rf"(?=\p{{Lu}}){title} ({NAME.pattern})(?= \p{{Lu}})"), 1
    )


def mention_pattern(text: Column) -> Column:
    """Build a regex that matches all mentions in a text. A detected name word matches anywhere in that text."""
    structured_pattern = "|".join(
        entity_type.pattern for entity_type in STRUCTURED_ENTITY_TYPES
    )
    pattern_prefix = F.lit(f"{_NAME_START_GUARD}{_OPENS}(?:{structured_pattern}")
    return F.concat(
        F.concat_ws("|", pattern_prefix, _extract_name_words(text)),
        F.lit(f"){_CLOSES}"),
    )


def may_have_mentions(text: Column) -> Column:
    """Return a cheap prefilter for `mention_pattern` that has no false negatives."""
    return (
        text.rlike(_SIGNS)
        | text.contains(_SIGN_PREFIX)
        | (F.size(_extract_name_words(text)) > 0)
    )


def classify_mention(mention: Column) -> Column:
    """Return a mention's entity type name. Mentions detected only by a preceding assignment are classed as secrets."""
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{entity_type.pattern})$"), entity_type.name)
            for entity_type in ENTITY_TYPES
        ),
        F.lit("secret"),
    )


def entity_type_field(kind: Column, field: str) -> Column:
    """Look up `field` on the `EntityType` named by the `kind` column."""
    return F.create_map(
        *(
            F.lit(value)
            for entity_type in ENTITY_TYPES
            for value in (entity_type.name, getattr(entity_type, field))
        )
    )[kind]
