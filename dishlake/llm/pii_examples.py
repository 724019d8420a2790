"""Generate labelled training examples for the tagger by inserting synthetic values into real text.

All values are randomly generated, so none is real PII. Hard negatives, values that only resemble
PII, are also inserted, without a label.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from dishlake.llm.pii_segments import (
    CUES,
    INTRODUCTIONS,
    STREET_SUFFIXES,
    STREET_WORDS,
    TITLES,
)

# A passage, and the kind, start and end of each entity in it.
Example = tuple[str, list[tuple[str, int, int]]]

# Slots are filled by ``_sample_slot_value``: # digit, ~ hex digit, ^ uppercase, <name> named slot.
_VALUE_TEMPLATES = {
    "email": (
        "<word>@<word>.<tld> | <word>.<word>@<word>.<tld> | <word>.##@<word>#.<word>.<tld>"
        " | <word>_<word>#@<word>.<tld> | <word> [at] <word> [dot] <tld> | <word>(at)<word>.<tld>"
        " | <word>.<word> (at) <word> (dot) <tld> | <word>[at]<word>[dot]<tld>"
        " | <word> @ <word>.<tld>"
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte> | ~~~~:~~~~:~~~~:~~~:~~~~:~~:~~~~:~~~~ | ~~~~:~~~::~~~~:~~~"
    ),
    "card": "################ | #### #### #### #### | ####-####-####-#### | 3### ###### #####",
    "phone": (
        "+# (###) ###-#### | +## ## #### #### | +## ### ####### | +########### | (###) ###-####"
        " | ###-###-#### | ###.###.#### | 0## #### #### | 0#### ###### | 0# ## ## ## ##"
    ),
    "national_id": "###-##-####",
    "bank_account": (
        "^^## #### #### #### #### ## | ^^## ^^^^ #### #### #### ## | ^^####################"
    ),
    "birth_date": "<date>",
    "address": (
        "<byte> <Word> <street> | #### <Word> <Word> <street> | <byte> <street> <Word>"
        " | <byte>, <street> <Word> <Word> | <Word><ending> <byte>"
    ),
    "person": "<Word> <Word> | <Word> <Word> | <Word> | <Word> <Word>-<Word>",
    None: (
        "<date> | <date> ##:##:## | 19##-20## | ###### | ######## | ########## | #############"
        " | #.###### | ######.## | # ### ### | 978-#-##-######-# | #.##.#### | ##.#.#####.####"
        " | 9##.9##.<byte>.<byte> | ## ## ### # ## | 19## 19## 20## | @<word> | <word> @ <word>"
        " | ~~~~######~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~ | ~~######-~~~~-####-~~~~-~~~~~~~~~~~~"
        " | ^^-####### | ##:##:##:## | #################### | ##.####/<word>.######"
    ),
}
# These kinds count as PII only when preceded by a cue word.
_KINDS_REQUIRING_CUE = ("birth_date", "person")
_WRAPPER_TEMPLATES = ["{}"] * 8 + [
    "{}.",
    "{},",
    "({})",
    '"{}"',
    "<{}>",
    "{};",
    "{}!!",
    "**{}**",
    "{} |",
]
_FALLBACK_PROSE = "Please see the notes below. We will reply in a few days, and thank you for writing."


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` passages of words from ``texts``, each with one or two synthetic values."""
    rng = random.Random(seed)
    word_lists = [words for words in map(str.split, [*texts, _FALLBACK_PROSE]) if words]
    kinds = [*_VALUE_TEMPLATES, "phone", None, None, None]

    def sample_filler(min_words: int) -> list[str]:
        words = rng.choice(word_lists)
        offset = rng.randrange(len(words))
        return words[offset : offset + rng.randint(min_words, 3)]

    for _ in range(count):
        parts, entities = sample_filler(0), []
        for remaining in reversed(range(rng.choice([1, 1, 1, 2]))):
            kind = rng.choice(kinds)
            template = rng.choice(_VALUE_TEMPLATES[kind].split(" | "))
            value = re.sub(
                r"<\w+>|[#~^]", lambda slot: _sample_slot_value(slot[0], rng), template
            )
            if kind in _KINDS_REQUIRING_CUE or rng.random() < 0.4:
                parts += _sample_cue(kind, rng)
            wrapper = rng.choice(
                ["{}", "{},", "{}."] if kind == "person" else _WRAPPER_TEMPLATES
            )
            start = sum(len(part) + 1 for part in parts) + wrapper.index("{")
            entities += [(kind, start, start + len(value))] if kind else []
            parts += [wrapper.format(value), *sample_filler(remaining)]
        yield " ".join(parts), entities


def _sample_cue(kind: str | None, rng: random.Random) -> list[str]:
    if kind == "person":
        return [
            rng.choice(
                [*INTRODUCTIONS, *TITLES, *(f"{title}." for title in TITLES[:5])]
            )
        ]
    words = CUES.get(kind or "reference", "").split()
    return (
        [rng.choice(words) + rng.choice(["", ":", " no.", " is", " on", " ="])]
        if words
        else []
    )


def _sample_slot_value(slot: str, rng: random.Random) -> str:
    match slot:
        case "<word>" | "<Word>":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
            return word.title() if slot == "<Word>" else word
        case "<byte>":
            return str(rng.randrange(rng.choice([10, 100, 256])))
        case "<date>":
            template = rng.choice(
                ["{0:02}/{1:02}/{2}", "{0}.{1}.{2}", "{2}-{1:02}-{0:02}"]
            )
            return template.format(
                rng.randint(1, 28), rng.randint(1, 12), rng.randint(1930, 2025)
            )
    choices = {
        "#": string.digits,
        "~": "0123456789abcdef",
        "^": string.ascii_uppercase,
        "<tld>": ("com", "org", "net", "example"),
        "<street>": STREET_WORDS,
        "<ending>": STREET_SUFFIXES,
    }
    return rng.choice(choices[slot])
