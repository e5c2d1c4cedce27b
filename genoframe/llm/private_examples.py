"""Made-up sentences with personal data and with text that merely looks like it, for training a detector.

What each piece is follows from how it was made, not from its look.  All names, addresses
and numbers are invented.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

EMAIL, IP, CARD, PHONE = range(4)
_WORDS = "call or write to the office at noon from here we sold each for about of that and then no more than a".split()
_ENDINGS = ["com", "org", "net", "de", "fr", "es", "info", "co"]


def check_digit(body: str) -> str:
    """The digit that makes a card number valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(body))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _digits(draw: random.Random, n: int, first: str = string.digits) -> str:
    return draw.choice(first) + "".join(draw.choices(string.digits, k=n - 1))


def _word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))


def _grouped(number: str, sign: str) -> str:
    return sign.join(number[i:i + 4] for i in range(0, len(number), 4))


def personal(draw: random.Random) -> tuple[int, str]:
    """Personal data in one of the ways that people write it."""
    kind = draw.choice((EMAIL, IP, CARD, PHONE, PHONE))
    if kind == EMAIL:
        at, dot = draw.choice((("@", "."), (" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "."), (" [at] ", ".")))
        name = draw.choice(("{}", "{}.{}", "{}_{}", "{}.{}")).format(_word(draw), draw.choice((_word(draw), str(draw.randrange(2000)))))
        host = dot.join([_word(draw) for _ in range(draw.randint(1, 2))] + [draw.choice(_ENDINGS)])
        return kind, name + at + host
    if kind == IP:
        return kind, ".".join(str(draw.randrange(256)) for _ in range(4))
    if kind == CARD:
        body = _digits(draw, 15, "3456")
        return kind, _grouped(body + check_digit(body), draw.choice(("", "", " ", "-")))
    area, exchange, line = _digits(draw, 3, "23456789"), _digits(draw, 3, "23456789"), _digits(draw, 4)
    ways = ["({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}{}{}", "1 {} {} {}", "1-{}-{}-{}", "+1 ({}) {}-{}", "+1 {} {} {}", "1{}{}{}"]
    return kind, draw.choice(ways).format(area, exchange, line)


def lookalike(draw: random.Random) -> str:
    """Numbers and phrases in the same shapes that are no personal data."""
    body = _digits(draw, 15)
    wrong = str((int(check_digit(body)) + draw.randint(1, 9)) % 10)
    octets = [draw.randrange(256) for _ in range(4)]
    octets[draw.randrange(4)] = draw.randrange(256, 1000)
    return draw.choice((
        lambda: _grouped(body + wrong, draw.choice(("", " ", "-"))),
        lambda: ".".join(map(str, octets)),
        lambda: "1" + _digits(draw, 9, "01567"),                                        # a time in seconds
        lambda: _digits(draw, 10, "01"), lambda: _digits(draw, 3, "23456789") + _digits(draw, 7, "01"),
        lambda: draw.choice(("id=", "#", "no_", "/")) + _digits(draw, 10),
        lambda: _word(draw)[:2] + _digits(draw, 10) + draw.choice(("", "f", "cd")),
        lambda: _digits(draw, 10) + draw.choice("abcdef_"),
        lambda: f"{draw.choice(_WORDS)} {draw.randrange(90)} {draw.choice(('(at)', '[at]'))} {draw.randrange(90)}.{draw.randrange(10, 99)}",
        lambda: f"{_word(draw)} (at) {draw.randrange(9)}.{draw.randrange(99)}"))()


def sentences(number: int, seed: int) -> Iterator[tuple[str, set[tuple[int, int, int]]]]:
    """``(text, spans)`` with the ``(kind, start, end)`` of all personal data in the text."""
    draw = random.Random(seed)
    for _ in range(number):
        text, spans = "", set()
        for _ in range(draw.randint(1, 4)):
            text += " ".join(draw.choices(_WORDS, k=draw.randint(0, 4)))
            # Sometimes nothing but a space parts two numbers, which spoils the strict patterns.
            text += draw.choice((" ", " ", " ", ": ", " \"", "\n", ", ")) if text else ""
            if draw.random() < 0.55:
                kind, piece = personal(draw)
                spans.add((kind, len(text), len(text) + len(piece)))
            else:
                piece = lookalike(draw)
            text += piece + draw.choice((" ", " ", " ", ", ", ". ", "\" ", "\n"))
        yield text, spans
