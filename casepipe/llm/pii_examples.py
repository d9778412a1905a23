"""Synthetic training examples for the PII detector, for use when no annotated data is available.

Synthetic PII and hard negatives are inserted between words sampled from the corpus. All values are randomly
generated rather than taken from real people.
"""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit, xxhash64

from casepipe.llm.corpus import sample_by_hash, text_or_empty
from casepipe.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
)
from casepipe.llm.pii_rules import Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# Template placeholders: # = digit, N = digit 2-9, A = uppercase letter, h = hex digit, x = letter or digit,
# B = integer 0-255, W = word from the corpus.
_ALPHABETS = {
    "#": string.digits,
    "N": string.digits[2:],
    "A": string.ascii_uppercase,
    "h": string.hexdigits[:16],
    "x": string.ascii_letters + string.digits,
    "B": [str(value) for value in range(256)],
}
_PII_TEMPLATES = {
    "email": (
        "W.W@W.com",
        "W.##@W#.W.org",
        "W [at] W [dot] com",
        "W(at)W.org",
        "W.W at W dot net",
        "W_W#@W.de",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "2hhh:hhhh:hhh:hhhh:hhhh:hh:hhhh:hhhh",
        "2hhh:hhh::hhhh:hhh",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "34#############",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+N# ## #### ####",
        "+N###########",
        "0# ## ## ## ##",
        "0N## #######",
    ),
    "national_id": ("N##-##-####", "1##-##-####", "N## ## ####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "IE00AAAA##############",
        "ES00 #### #### #### #### ####",
    ),
    "secret": (
        "h" * 32,
        "h" * 40,
        "x" * 31 + "#",
        "AAAA#AAA#AAAAA#AAAAA",
        "sk_#" + "x" * 23,
        "x" * 41 + "#==",
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "20##-0#-1# 1#:3#:0#",
    "1#.0#.19##",
    "19##-20##",
    "N ### ###",
    "N#.###.###",
    "N####.##",
    "#.######",
    "#.#.N###.##",
    "978-#-###-#####-#",
    "## ## ### # ##",
    "19## 19## 20## 20##",
    "########",
    "#########",
    "1#########",
    "1###############",
    "9############",
    "AA##AAAA####",
    "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
    "W/W/20##/W-W-W",
    "W_W_W_W#",
    "W@#.#.#",
    "W at W.W",
    "commit " + "h" * 40,
    "version #.#.#.#",
)
_SOURCE_TEXT_CHARS = 200


def generate_synthetic_examples(
    docs: DataFrame, count: int = 4_000, seed: int = 0
) -> list[Example]:
    """Generate `count` short annotated texts using words from at most `count` documents, sampled by text hash."""
    text_prefix = left(text_or_empty(), lit(_SOURCE_TEXT_CHARS))
    hashed_df = docs.select(
        xxhash64(text_or_empty()).alias("draw"), text_prefix.alias("carrier")
    )
    source_texts = [text for _, text in sample_by_hash(hashed_df, count).collect()]
    words = [
        word for text in source_texts for word in text.split() if word.isalpha()
    ] or ["word"]
    rng = random.Random(seed)
    return [_generate_example(rng, words) for _ in range(count)]


def _generate_example(rng: random.Random, words: list[str]) -> Example:
    text, spans = "", []
    for _ in range(rng.choice([1, 1, 2])):
        kind = rng.choice([*_PII_TEMPLATES, *[None] * 5])
        value = _value(rng, words, kind)
        text += "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(6)))
        if rng.random() < 0.5:
            text += rng.choice(
                CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS)
            ) + rng.choice([" ", ": ", " is ", "=", ' = "'])
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", ", ", ". ", '" ', "!\n"])
    return text + rng.choice(words), spans


def _value(rng: random.Random, words: list[str], kind: str | None) -> str:
    alphabets = _ALPHABETS | {"W": words}
    template = rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES))
    value = "".join(rng.choice(alphabets.get(char, char)) for char in template)
    if kind == "card":
        return next(
            card
            for digit in string.digits
            if passes_luhn(extract_digits(card := value[:-1] + digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
