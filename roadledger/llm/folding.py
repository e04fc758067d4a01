"""Text normalisation that reverses the obfuscation used to evade word lists."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs of Latin letters. The Latin l is included because it is
# indistinguishable from a capital I, and because the digit 1 can replace either.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВьβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙılLӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟσ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}

_LOOKALIKE_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | LEET_DIGITS
_SYMBOL_TRANSLATION_TABLE = str.maketrans(LEET_SYMBOLS)
# Treat a symbol as a letter only within a word, as in "id!ot", "$cum" and "a$$"; not in "idiot!".
_IN_WORD_SYMBOL_PATTERN = re.compile(
    r"[!$@](?:(?<=\w.)[!$@]?(?=\w)|(?<![\w!$@].)(?<!!)(?=\w)|(?<=\w\$)\$(?![!$@]))"
)


class _LazyFoldingTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        self[code] = "".join(
            map(_fold_character, unicodedata.normalize("NFKD", chr(code)))
        )
        return self[code]


def _fold_character(character: str) -> str:
    if character in _LOOKALIKE_TO_LETTER:
        return _LOOKALIKE_TO_LETTER[character]
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return ""
    if unicodedata.category(character)[0] not in "LMN":
        return " "
    return "".join(
        _LOOKALIKE_TO_LETTER.get(folded, folded) for folded in character.casefold()
    )


_FOLDING_TABLE = _LazyFoldingTable()


def normalise_words(text: str) -> list[str]:
    """Tokenise ``text``, folding case and homoglyphs and removing accents and invisible characters.

    The result is meant for matching, not display: "L0ser" and "loser" both become "ioser".
    """
    substituted = _IN_WORD_SYMBOL_PATTERN.sub(
        lambda match: match[0].translate(_SYMBOL_TRANSLATION_TABLE), text
    )
    return substituted.translate(_FOLDING_TABLE).split()
