"""Synthetic training data for the default model. All names, numbers and credentials are randomly generated."""

from __future__ import annotations

import re
import string
from random import Random

from tablemimic.llm.pii.patterns import Span, passes_luhn

# Template syntax: {a|b} is a random choice, {name} is a word list below or a method of _ExampleGenerator, and each of
# the symbols # % ~ ^ expands to one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_letters + string.digits,
    "^": string.ascii_uppercase,
}
_WORD_LISTS = {
    "month": "January|February|March|April|May|June|July|August|September|October|November|December",
    "street": "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court|Place",
    "ending": "com|org|net|edu|de|fr|es",
    "common": "the|of|and|to|in|is|for|that|with|was|at|on|by|from|number|my|der|die|und|de|la|le|et|el|que|en|y",
    "key": "token|secret|api_key|apikey|access_key|auth_token|client_secret|SECRET_KEY|password|key",
    "login": "password|Password|passwd|pwd",
    "at": "[at]|(at)|at",
    "dot": "[dot]|(dot)|dot",
    "whose": "my|My|whose",
    "place": "in|since|Copyright|Copyright (c)|page|chapter|Figure",
    "goods": "order|invoice|item|ISBN|ref",
    "unit": "st|th|px|kg",
    "noun": "key|token|password|name|phone",
    "title": "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra",
}
_DATE_TEMPLATES = [
    "19##-0#-1#",
    "1#/0#/19##",
    "2#.0#.19##",
    "{#|1#} {month} 19##",
    "{month} {#|2#}, 19##",
]
_HASH_TEMPLATES = ["%" * 31 + "#", "%" * 39 + "#", "%" * 63 + "#"]
_NUMBER_ROW_TEMPLATES = [
    "## ## ##",
    "# # # # #",
    "### ####",
    "#### #### ####",
    "##.# ##.#",
]
_CODE_PREFIXES = ["{word}{=|: | = }", "{word} {=|==} '", '{word}("', "'", "{`|@|/|[}"]
_PHONE_TEMPLATES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0#### ######",
]

# Each entry is (kind, prefix templates, entity templates). A kind of None marks a negative example.
_ENTITY_TEMPLATES = [
    (
        "secret",
        ['{key} = "', "{key}=", "{key}: ", "{key} = '", '"{key}": "', "Bearer "],
        [*_HASH_TEMPLATES, "#" + "~" * 23],
    ),
    (
        "secret",
        ["", '{key} = "'],
        ["{sk|pk}_{live|test}_#" + "~" * 23, "ghp_#" + "~" * 35, "sk-#" + "~" * 39],
    ),
    (
        "secret",
        ["{login}{: |=| = }", 'password = "'],
        ["{word}{#|##|####}", "{Word}##", "{word}"],
    ),
    (
        "person",
        ["{title}{.|} ", "{whose} name is ", "Name: "],
        ["{Word} {Word}", "{Word}", "{Word} {Word}-{Word}"],
    ),
    (
        "telephone",
        ["", "", "{call|phone|Tel|mobile|fax}{:|.|} ", "call me {at|on} "],
        _PHONE_TEMPLATES,
    ),
    (
        "telephone",
        ["{call|phone|Tel|mobile|fax}{:|.|} ", "phone number "],
        ["###-####", "##########", "### ### ####"],
    ),
    (
        "mailbox",
        ["", "{write to|email|contact} "],
        ["{word}{.{word}|} {at} {word} {dot} {ending}"],
    ),
    (
        "address",
        ["", "{lives at|Address:|ship to} "],
        ["{#|##|###|####} {Word}{| {Word}} {street}"],
    ),
    ("identity", ["", "{SSN|ssn|social security number}{:|} "], ["###-##-####"]),
    (
        "identity",
        ["{passport|Passport|SSN|ID card}{ number| no.|}{:|} "],
        ["#########", "^########", "^^######^"],
    ),
    (
        "birthdate",
        ["{born|born on|DOB:|DOB|date of birth:|Date of birth|birthday:} "],
        _DATE_TEMPLATES,
    ),
    (
        "account",
        ["", "", "{card|account|IBAN|pay to}{:|} "],
        ["{card}", "{card}", "{iban}"],
    ),
    ("device", ["", "{host|from|MAC} "], ["2001" + ":%%%%" * 7, "#%" + ":%%" * 5]),
]
_NEGATIVE_TEMPLATES = [
    (
        None,
        ["{version|Version|release|{Word} License, Version|^^ ^^-^^|^^^|{Word}} "],
        ["#", "#.#", "#.#.#", "#.##"],
    ),
    (None, ["", "{place} "], ["{19|20}##", "20##-20##", "#", "##", "###"]),
    (
        None,
        ["", "{Copyright|(c)|top|about} "],
        ["{#|##|###|20##} {Word}{| {Word}}", "{#|##|###} {word} {word}"],
    ),
    (
        None,
        ["", "{$|€|total |at }"],
        ["##.##", "#,###", "#,###,###", "##:##", "##:##:##", "#/#", "#-#", "#{unit}"],
    ),
    (None, ["", "{on|published|updated|Date:|until} "], _DATE_TEMPLATES),
    (
        None,
        [
            "{commit|checksum|sha256|md5|hash|revision}{ |: |=}",
            '{id|hash|digest} = "',
            "",
        ],
        [*_HASH_TEMPLATES, "%%%%%%#"],
    ),
    (
        None,
        ["", "{goods}{ number|}{:|} "],
        ["######", "#########", "##########", "^^-####", "{serial}"],
    ),
    (None, [""], ["{serial}", *_NUMBER_ROW_TEMPLATES, "9##.###.#.##", "{word}#"]),
    (
        None,
        ["{the|a|each} {noun} {common} ", "{word} = "],
        ["#", "##", "{word} #", "dot {word}"],
    ),
    (
        None,
        _CODE_PREFIXES,
        [
            "{word}{#|##}",
            "{Word}{#|##}{Word}",
            "{word}_{word}#",
            "{word}-#{word}",
            "###{word}",
        ],
    ),
    (
        None,
        _CODE_PREFIXES,
        [
            "%" * 7 + "#",
            "%" * 15 + "#",
            "#" * 10,
            "v#.#.#{word}#",
            "##:##:##",
            *_HASH_TEMPLATES,
        ],
    ),
    (None, ["", *_CODE_PREFIXES], ["{jumble}"]),
    (
        None,
        ["", "{Word} ", "("],
        ["{jumble}", "(at {common} {word})", "{19|20}## {Word} {Word}{| {Word}}"],
    ),
]
_PLACEHOLDER_PATTERN = re.compile(r"\{([^{}]*)\}")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short annotated texts, each with one or two entities or hard negatives among filler words."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator(Random):
    def example(self) -> tuple[str, list[Span]]:
        text, spans = self._filler(), []
        for _ in range(self.choice([1, 1, 1, 2])):
            kind, prefixes, templates = self.choice(
                _ENTITY_TEMPLATES if self.random() < 0.5 else _NEGATIVE_TEMPLATES
            )
            prefix = self._fill(self.choice(prefixes))
            entity = self._fill(self.choice(templates))
            text += prefix + entity
            if kind:
                spans.append(Span(kind, len(text) - len(entity), len(text)))
            text += (
                (prefix[-1] if prefix.endswith(("'", '"')) else "")
                + self._separator()
                + self._filler()
            )
        return text, spans

    def word(self) -> str:
        syllables = range(self.randint(1, 4))
        return "".join(
            self.choice("bcdfghklmnprstvz") + self.choice("aeiouaeioué")
            for _ in syllables
        )

    def card(self, valid: bool = True) -> str:
        digits = self._fill("#" * self.choice([13, 15, 16, 16, 16]))
        if passes_luhn(digits) != valid:
            return self.card(valid)
        return self.choice(["", "", " ", "-"]).join(re.findall(".{1,4}", digits))

    def serial(self) -> str:
        return self.card(valid=False)

    def iban(self) -> str:
        country, account = self._fill("{DE|FR|ES|GB}"), self._fill(
            "#" * self.choice([18, 20])
        )
        check_digits = (
            98 - int(f"{account}{int(country[0], 36)}{int(country[1], 36)}00") % 97
        )
        return self.choice(["", " "]).join(
            re.findall(".{1,4}", f"{country}{check_digits:02d}{account}")
        )

    def jumble(self) -> str:
        template = "{{word}|{Word}|{word}#|%#|#|##|###|####|######|##:##}{ | | |, |/|-|:|.|'|=| (|) }"
        return self._fill(template * self.randint(2, 6) + "#")

    def _filler(self) -> str:
        words = [
            self._fill("{{common}|{common}|{word}|{word}|{word}|{Word}|^^^}")
            for _ in range(self.randint(0, 4))
        ]
        return "".join(word + self._separator() for word in words)

    def _separator(self) -> str:
        punctuation = (
            self.choice(["", " "])
            + self.choice("!?*|&;)$%#") * self.randint(1, 3)
            + " "
        )
        return self.choices([" ", ", ", ". ", ".\n", punctuation], [14, 2, 2, 1, 2])[0]

    def _fill(self, template: str) -> str:
        while "{" in template:
            template = _PLACEHOLDER_PATTERN.sub(
                lambda match: self._value(match[1]), template
            )
        return "".join(
            self.choice(_ALPHABETS[char]) if char in _ALPHABETS else char
            for char in template
        )

    def _value(self, placeholder: str) -> str:
        if "|" in placeholder or placeholder in _WORD_LISTS:
            return self.choice(_WORD_LISTS.get(placeholder, placeholder).split("|"))
        return (
            self.word().title()
            if placeholder == "Word"
            else getattr(self, placeholder)()
        )
