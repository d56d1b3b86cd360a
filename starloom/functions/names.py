"""Normalise personal names for matching across accents, scripts, nicknames and word order."""

import json
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    substr,
    transform,
    try_element_at,
    when,
)

from starloom.functions.columns import ColumnOrName, as_column

# Common transliterations of the Cyrillic and Greek alphabets, and of Latin letters that do not
# decompose into a base letter and a diacritic.
TRANSLITERATIONS = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "e",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "i",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "h",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ы": "y",
    "ь": "",
    "э": "e",
    "ю": "yu",
    "я": "ya",
    "ђ": "dj",
    "є": "ye",
    "і": "i",
    "ј": "j",
    "љ": "lj",
    "њ": "nj",
    "ћ": "c",
    "џ": "dz",
    "ґ": "g",
    "α": "a",
    "β": "v",
    "γ": "g",
    "δ": "d",
    "ε": "e",
    "ζ": "z",
    "η": "i",
    "θ": "th",
    "ι": "i",
    "κ": "k",
    "λ": "l",
    "μ": "m",
    "ν": "n",
    "ξ": "x",
    "ο": "o",
    "π": "p",
    "ρ": "r",
    "ς": "s",
    "σ": "s",
    "τ": "t",
    "υ": "y",
    "φ": "f",
    "χ": "ch",
    "ψ": "ps",
    "ω": "o",
    "ß": "ss",
    "æ": "ae",
    "ø": "o",
    "đ": "d",
    "ı": "i",
    "ł": "l",
    "œ": "oe",
}

# Scripts whose Unicode character names are phonetic: a kana is named after its syllable, and the
# name of an Armenian or Georgian letter starts with its sound.
_UNICODE_NAME_PATTERN = re.compile(
    r"(?:HIRAGANA|KATAKANA) LETTER (?:SMALL )?(\w+)"
    r"|(?:ARMENIAN SMALL|GEORGIAN) LETTER ([AEIOU]|[^AEIOU ]+)"
)


def transliterate_letter(letter: str) -> str | None:
    """Transliterate a lower-case letter to unaccented Latin, or return None if no rule applies."""
    if name_match := _UNICODE_NAME_PATTERN.match(unicodedata.name(letter, "")):
        return (name_match[1] or name_match[2]).lower()
    base = unicodedata.normalize("NFD", letter)[0]
    return TRANSLITERATIONS.get(
        letter, base if base.isascii() else TRANSLITERATIONS.get(base)
    )


_LETTER_TO_LATIN = {
    letter: spelling
    for letter in map(chr, range(0xC0, 0x3100))
    if letter.isalpha() and letter == letter.lower()
    if (spelling := transliterate_letter(letter)) is not None
}


def tokenise_name(name: ColumnOrName) -> Column:
    """Split a name into lower-case, unaccented Latin tokens, given name first.

    "Family, Given" is reordered, and nicknames in double quotes are removed. Letters without a
    known transliteration are preserved.
    """
    latin_map = from_json(lit(json.dumps(_LETTER_TO_LATIN)), "map<string, string>")

    def transliterate_chunk(chunk: Column) -> Column:
        return coalesce(
            when(F.ascii(chunk) > 127, try_element_at(latin_map, chunk)), chunk
        )

    # Handle the Greek digraph for "ou" first, as letter-by-letter transliteration would give "oy".
    text = regexp_replace(lower(name), "ο[υύ]", "ou")
    chunks = regexp_extract_all(text, lit(r"\p{ASCII}++|\P{ASCII}"), 0)
    text = array_join(transform(chunks, transliterate_chunk), "")
    text = regexp_replace(text, r"\"[^\"]*\"|['’\p{M}]", "")
    text = regexp_replace(text, r"\A([^,]*),([^,]*)\z", "$2 $1")
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def with_one_letter_dropped(text: ColumnOrName) -> Column:
    """Return an array of the text and all its single-character deletion variants.

    The arrays of two texts overlap if one character was inserted, deleted, substituted or moved.
    """
    text = as_column(text)
    return transform(
        sequence(lit(0), length(text)),
        lambda prefix_len: concat(left(text, prefix_len), substr(text, prefix_len + 2)),
    )
