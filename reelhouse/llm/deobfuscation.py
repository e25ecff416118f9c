"""Transducers that deobfuscate text and map output offsets back to the source."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

# Cyrillic and Greek letters, each followed by its Latin homoglyph.
_HOMOGLYPHS = dict(
    "аa еe іi јj оo рp сc ѕs уy хx ԁd һh АA ВB ЕE ІI ЈJ КK МM НH ОO РP СC ЅS ТT ХX "
    "αa ιi κk νv οo ρp υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX 。.".split()
)

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGITS_BY_NAME)})"

# Any character other than ASCII and the accented letters of Latin-1.
_NON_LATIN_CHAR = "[^\\x00-\\x7fÀ-ÿ]"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_BRACKETED_AT = f"{_OPEN}(?:at|@|arroba|arobase){_CLOSE}"
_BRACKETED_DOT = rf"{_OPEN}(?:dot|\.|punkt|point|punto){_CLOSE}"
_DOT = f"(?: ?{_BRACKETED_DOT} ?| dot )"
# A bare "at" is an ordinary word, so only match it before an obfuscated domain with a common TLD.
_LABEL, _ENDING = "[a-z0-9-]{1,63}", "(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)"
_BARE_AT = rf" (?:at|@) (?={_LABEL}(?:(?:\.|{_DOT}){_LABEL}){{0,4}}{_DOT}{_ENDING}\b)"

# RE2 syntax. A text with no match, no digits and no @ cannot contain an obfuscated identifier.
OBFUSCATION_HINT_PATTERN = rf"{_NON_LATIN_CHAR}|(?i:{_BRACKETED_AT}|{_BRACKETED_DOT}| dot |\b{_DIGIT_NAME_PATTERN}[ .()-]+{_DIGIT_NAME_PATTERN}\b)"


class Rewrite(NamedTuple):
    """Rewritten text. Edit i replaced input span `sources[i]` with `text[starts[i]:ends[i]]`."""

    text: str
    starts: list[int]
    ends: list[int]
    sources: list[tuple[int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map `text[start:end]`, which must be non-empty, back to its span in the input."""
        first = bisect_right(self.starts, start) - 1
        last = bisect_left(self.starts, end) - 1
        if first >= 0:
            offset = start - self.ends[first]
            start = (
                self.sources[first][0]
                if offset < 0
                else self.sources[first][1] + offset
            )
        if last >= 0:
            end = self.sources[last][1] + max(end - self.ends[last], 0)
        return start, end


class Transducer(NamedTuple):
    """Replaces each match of `pattern` with `output(match)` and records the edit offsets."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, text: str) -> Rewrite:
        starts, ends, sources, length_delta = [], [], [], 0

        def replace_match(match: re.Match) -> str:
            nonlocal length_delta
            replacement = self.output(match)
            if replacement != match[0]:
                starts.append(match.start() + length_delta)
                ends.append(starts[-1] + len(replacement))
                sources.append(match.span())
                length_delta += len(replacement) - len(match[0])
            return replacement

        return Rewrite(self.pattern.sub(replace_match, text), starts, ends, sources)


@lru_cache(maxsize=2**16)
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category == "Pd":
        return "-"
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else _HOMOGLYPHS.get(character, character)


TRANSDUCERS = (
    Transducer(
        re.compile(_NON_LATIN_CHAR), lambda match: _normalize_character(match[0])
    ),
    Transducer(
        re.compile(
            rf"\b(?:({_DIGIT_NAME_PATTERN})\b(?:[ -](?={_DIGIT_NAME_PATTERN}\b))?|plus ?(?=[0-9]|{_DIGIT_NAME_PATTERN}\b))",
            re.I,
        ),
        lambda match: (
            _DIGITS_BY_NAME.get(match[1].lower(), match[0]) if match[1] else "+"
        ),
    ),
    Transducer(
        re.compile(f"(?=[ \\[({{<])(?:( ?{_BRACKETED_AT} ?|{_BARE_AT})|{_DOT})", re.I),
        lambda match: "@" if match[1] else ".",
    ),
)


class DeobfuscatedText:
    """Text with homoglyphs, spelled-out digits, "at" and "dot" normalized by `TRANSDUCERS`."""

    def __init__(self, text: str):
        self._rewrites = []
        for transducer in TRANSDUCERS:
            self._rewrites.append(transducer(text))
            text = self._rewrites[-1].text
        self.text = text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map `text[start:end]` back to its span in the original text."""
        for rewrite in reversed(self._rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end
