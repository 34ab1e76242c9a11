"""Private values that labelers find, on made-up texts."""

import random

from procurelake.llm import personal_data

HEX = "0123456789abcdef"
WORDS = "the harbour was quiet and nobody came before noon while ships waited outside for better weather".split()


def _hex(draw, n):
    return "".join(draw.choices(HEX, k=n))


def _digits(draw, n):
    return "".join(draw.choices("0123456789", k=n))


# Made-up values, each with the text that introduces it.
PRIVATE = {
    "password": lambda d: ("password: ", "hunter" + _digits(d, 2)),
    "quoted": lambda d: ('pwd = "', "blue+moon" + _digits(d, 1)),
    "uuid": lambda d: ("token ", "-".join(_hex(d, n) for n in (8, 4, 4, 4, 12))),
    "key": lambda d: ("secret key ", "sk-0" + _hex(d, 30)),
    "web token": lambda d: ("auth ", ".".join("e0" + _hex(d, 20) for _ in range(3))),
    "account": lambda d: ("IBAN ", "DE" + " ".join([_digits(d, 2), *(_digits(d, 4) for _ in range(4)), _digits(d, 2)])),
    "german phone": lambda d: ("phone ", "030 " + _digits(d, 7)),
    "french phone": lambda d: ("tel ", " ".join(["06", *(_digits(d, 2) for _ in range(4))])),
    "long letters first": lambda d: ("key = ", "a" * 70 + _hex(d, 10) + "7"),
    "name": lambda d: ("Frau ", d.choice(["Anna Muster", "Eva Beispiel", "Lena Probe"])),
}
HARMLESS = ["order 20240117", "on 01.02.2024 at noon", "item 123456789", "version 10-2-1", "page 100000001", "state-of-the-art",
            "model 202411117", "part 555555555", "invoice 100200300"]


def test_hits_and_false_alarms(spark):
    draw, rows, wanted = random.Random(2), [], {}
    prose = lambda: " ".join(draw.choices(WORDS, k=draw.randint(5, 20)))
    for i in range(600):
        text = prose() + " "
        if i % 2:
            kind = draw.choice([*PRIVATE])
            before, value = PRIVATE[kind](draw)
            text += before
            wanted[i] = kind, len(text), len(text) + len(value)
            text += value + ("\"" if kind == "quoted" else "")
        else:
            text += draw.choice(HARMLESS)
        rows.append((i, f"{text} {prose()}"))
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "private"] for r in found}
    missed = [kind for i, (kind, *span) in wanted.items() if tuple(span) not in spans[i]]
    alarms = [rows[i][1] for i in range(0, 600, 2) if spans[i]]
    assert len(missed) <= 0.02 * len(wanted), [(kind, rows[i][1], spans[i]) for i, (kind, *span) in wanted.items() if tuple(span) not in spans[i]][:5]
    assert len(alarms) <= 0.02 * 300, alarms[:5]
