"""Synthetic labelled texts for the default tagger. All are randomly generated, with no real PII.

They mix PII in many formats, most of which the regex patterns miss, with hard negatives that look
similar: dates, prices, versions, URLs and source code.
"""

import string
from random import Random

from farelake.llm.pii.patterns import Span
from farelake.llm.pii.tagger import Example

# Format placeholders: # is a digit, ~ a hex digit, ^ an uppercase letter, ? a letter or digit,
# W a word, N a number up to 255 and T a domain suffix.
_PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W#@W-W.T",
        "W+W@W.W.T",
        "W##@W.T",
        "W [at] W [dot] T",
        "W.W(at)W(dot)T",
        "W[at]W.T",
        "W.W (at) W.T",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        ":".join(["~~~~"] * 8),
        "~~~~:~~~::~~~~:~~",
    ),
    "card": (
        "#" * 16,
        "#" * 15,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "account": ("###-##-####", "^^" + "#" * 20, "^^## #### #### #### #### ##"),
    "secret": ("~" * 32, "~" * 40, "~" * 24, "?" * 32),
}
# The regex that must match somewhere within a span of each kind.
REQUIRED_PATTERNS = dict.fromkeys(_PII_FORMATS, "[0-9]") | {
    "email": r"(?i)@|[\[(]at[\])]"
}
_NON_PII_FORMATS = (
    "#",
    "##",
    "N",
    "####",
    "#####",
    "######",
    "19##",
    "20##",
    "#.#",
    "#.#",
    "#.##",
    "v#.#.#",
    "#.##.#",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "0#:##:##",
    "19##-20##",
    "$N.##",
    "€N",
    "##%",
    "N,###",
    "N,###,###",
    "(N)",
    "(20##)",
    "[##]",
    "N-N",
    "##th",
    "Nkg",
    "^#",
    "^^-^^",
    "^^^",
    "W#",
    "@W",
    "W.T",
    "www.W.T",
    "https://W.T/W/N",
    "W-W",
    "W_W",
    "W.W",
    "W/W",
    "W's",
    "+##",
    "-#",
    "# + #",
    "N N N",
    "=",
    "|",
    "-",
    "&",
    "@",
    "at",
    "dot",
    "W:",
    "W =",
    "—",
    "…",
    "🙂",
)
# Separators between words in file names and source code.
_TOKEN_JOINERS = (*"....__-/(,=+:[", ").", "(W)", "[W]")
_DOMAIN_SUFFIXES = ("com", "org", "net", "de", "fr", "es", "io", "edu", "co.uk", "info")
_LETTERS = "eeeeeaaaooiinnnttthhrrssdlucéèñü" + string.ascii_lowercase
_WORD_LENGTHS = (1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 6, 7, 8, 9, 10, 12, 15, 22)
_TRAILING_PUNCTUATION = ("",) * 16 + (",", ",", ".", ".", ".", ";", ":", "?", "!")
_BRACKETS = ('""', '""', "()", "<>", "''", "“”")
_WHITESPACE_SEPARATORS = (" ",) * 20 + ("\n", "\n", "\n\n", "  ", "\t", " ")


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate `count` short texts, each with its labelled PII spans."""
    rng = Random(seed)
    return [
        _generate_example(rng) if i % 10 else (_generate_prose(rng), [])
        for i in range(count)
    ]


def _generate_prose(rng: Random) -> str:
    """Generate a long PII-free run of words, some repeated, to resemble typical real text."""
    words = (
        _fill_format("W", rng) + rng.choice(_TRAILING_PUNCTUATION) + " "
        for _ in range(30)
    )
    cased_words = (word.capitalize() if rng.random() < 0.15 else word for word in words)
    return "".join(word * rng.choice((1,) * 15 + (12,)) for word in cased_words)


def _generate_example(rng: Random) -> Example:
    text = "\n" * rng.choice((0,) * 9 + (32,))
    spans = []
    use_uppercase = rng.random() < 0.1
    add_noise = rng.random() < 0.1
    for _ in range(rng.randint(6, 18)):
        kind, token = _generate_token(rng)
        opening, closing = rng.choice(_BRACKETS) if rng.random() < 0.06 else ("", "")
        if kind == "secret" and rng.random() < 0.5:
            opening, closing = '= "', '"'
        text += opening
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(token)))
        text += (
            (token.upper() if use_uppercase else token)
            + closing
            + rng.choice(_TRAILING_PUNCTUATION)
        )
        if add_noise:
            text += rng.choice(string.punctuation) * rng.randint(2, 4)
        text += rng.choice(_WHITESPACE_SEPARATORS)
    return text[:-1], spans


def _generate_token(rng: Random) -> tuple[str | None, str]:
    draw = rng.random()
    if draw < 0.09:
        kind = rng.choice(list(_PII_FORMATS))
        return kind, _fill_format(rng.choice(_PII_FORMATS[kind]), rng)
    if draw < 0.1:
        return None, rng.choice(_LETTERS + "-=*._") * rng.randint(4, 60)
    if draw < 0.15:
        parts = (
            rng.choice(_TOKEN_JOINERS) + rng.choice("WWWN")
            for _ in range(rng.randint(1, 4))
        )
        return None, _fill_format("W" + "".join(parts), rng)
    token = _fill_format(rng.choice(_NON_PII_FORMATS) if draw < 0.35 else "W", rng)
    return None, token.capitalize() if rng.random() < 0.15 else token


def _fill_format(template: str, rng: Random) -> str:
    choices = {
        "#": string.digits,
        "~": "0123456789abcdef",
        "^": string.ascii_uppercase,
        "?": string.ascii_letters + string.digits,
        "N": range(256),
        "T": _DOMAIN_SUFFIXES,
    }

    def expand_placeholder(char: str) -> str:
        if char == "W":
            return "".join(rng.choices(_LETTERS, k=rng.choice(_WORD_LENGTHS)))
        return str(rng.choice(choices[char])) if char in choices else char

    return "".join(map(expand_placeholder, template))
