"""A small labelled table to train the personal-data tagger on, for teams that have none yet.

Every value is made up here by a seeded generator; none belongs to a person or opens anything. Lines
of random filler hold one or two values, or look-alikes such as dates and version numbers. Union the
table with hand-labelled rows of your own corpus to teach the tagger more.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Format placeholders: 9 is a digit, 8 a number up to 255, f a hex digit, ? a letter or digit, ^ an
# uppercase letter or digit, w a lowercase word, W a capitalised word and U an uppercase word.
FORMATS = {
    "email": (
        "w@w.com",
        "w.w@w.org",
        "w.99@w9.w.net",
        "w99@w.w.de",
        "W_W@w-w.io",
        "w+w@w9.com",
    ),
    "ip": ("8.8.8.8",),
    "card": (
        "9" * 16,
        "9" * 16,
        "9" * 15,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+99 99 9999 9999",
        "+9-999-999-9999",
        "+99999999999",
    ),
    "national_id": ("999-99-9999",),
    "secret": (
        "f" * 32,
        "f" * 40,
        "f" * 64,
        "?" * 32,
        "sk-" + "?" * 24,
        "AKIA" + "^9^^" * 4,
    ),
    "name": ("W W", "W W", "W"),
}
# Context that may precede a value. Names can only be recognised by their prefix.
CONTEXT_PREFIXES = {
    "email": ("", "", "email: ", "write to "),
    "ip": ("", "", "host ", "IP: "),
    "card": ("", "", "card number ", "Visa: "),
    "phone": ("", "", "call ", "Tel: "),
    "national_id": ("", "SSN: ", "social security number "),
    "secret": ('token = "', "api_key=", "secret: ", "Bearer ", 'password = "', ""),
    "name": (
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Dear ",
        "Herr ",
        "Frau ",
        "Mme ",
        "my name is ",
    ),
}
HARD_NEGATIVES = (
    *(
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "9999999",
        "9.9",
        "99.99",
        "9.9.9",
        "v9.99.9",
        "(9999)",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99:99",
        "9999-9999",
        "9999 9999",
        "9,999",
        "w9",
        "w.w",
        "w-w",
    ),
    *(
        "W W",
        "W W W",
        "is W",
        "is W W",
        "the name",
        "the token",
        "version 9",
        "w = w",
        "w/w.w",
    ),
    *(
        "www",
        "@w",
        "wWW",
        "WWWWW",
        "wWWWWW",
        "w_w_w_w_w",
        "w-w-w-w-w",
        "w9_w",
        "(",
        "-",
        "+",
    ),
    *(
        "9999, 9999, 9999, 9999",
        "9999,9999,9999",
        'w = "w',
        'w "WW',
        "w=U",
        "w = 'w",
        'w "(',
    ),
)
# Words used in context prefixes that do not indicate PII on their own.
COMMON_WORDS = ("is", "is", "is", "to", "my", "name", "number", "call", "the", "a")
SEPARATORS = (
    *" " * 14,
    ", ",
    ", ",
    ". ",
    ". ",
    ". ",
    "! ",
    ": ",
    " | ",
    "!! ",
    "*** ",
    "### ",
    '" ',
)


def create_seed_examples(spark: SparkSession, lines: int = 4000) -> DataFrame:
    """Return deterministic rows of ``text`` and its ``spans`` (``kind``, ``start``, ``end``)."""
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_labelled_lines(lines, seed=0))
    )


def generate_labelled_lines(lines: int, seed: int) -> list[dict]:
    rng = Random(seed)
    return [_random_line(rng) for _ in range(lines)]


def _random_line(rng: Random) -> dict:
    text, spans = _random_filler(rng), []
    for _ in range(rng.randint(1, 2)):
        if rng.random() < 0.55:
            text += _fill_format(
                rng,
                rng.choice([rng.choice(HARD_NEGATIVES), _random_compound_format(rng)]),
            )
        else:
            kind = rng.choice([*FORMATS, "name"])
            text += rng.choice(CONTEXT_PREFIXES[kind])
            start = len(text)
            text = text + _fill_format(rng, rng.choice(FORMATS[kind]))
            spans.append({"kind": kind, "start": start, "end": len(text)})
        separator = rng.choice(SEPARATORS)
        text += separator + _random_filler(rng, opens_sentence=separator == ". ")
    return {"text": text.rstrip(), "spans": spans}


def _random_filler(rng: Random, opens_sentence: bool = True) -> str:
    text = ""
    for _ in range(rng.randint(0, 7)):
        apply_case = rng.choices([str.lower, str.capitalize, str.upper], [16, 2, 1])[0]
        word = apply_case(
            rng.choice(COMMON_WORDS) if rng.random() < 0.2 else _random_word(rng)
        )
        separator = rng.choice(SEPARATORS)
        text += (word[0].upper() + word[1:] if opens_sentence else word) + separator
        opens_sentence = separator == ". "
    return text


def _random_compound_format(rng: Random) -> str:
    """Return a random format for a non-PII token such as "(a)", "and/or" or "UTF-8"."""
    template = rng.choice("wWU")
    for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
        template += rng.choice("--/_.") + rng.choice("wwWU9")
    return rng.choice(["{}", "{}", "({}", "{})", "({})", "--{}", "//{}/"]).format(
        template
    )


def _random_word(rng: Random) -> str:
    length = rng.choice([1, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 7, 8, 10, 12, 15, 21, 30])
    return "".join(rng.choices(string.ascii_lowercase + "éö", k=length))


def _fill_format(rng: Random, template: str) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "8": lambda: str(rng.randrange(256)),
        "f": lambda: rng.choice("0123456789abcdef"),
        "?": lambda: rng.choice(string.ascii_letters + string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "w": lambda: _random_word(rng)[:10],
        "U": lambda: _random_word(rng)[:10].upper(),
        "W": lambda: (_random_word(rng) + _random_word(rng))[
            : rng.randint(3, 9)
        ].capitalize(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
