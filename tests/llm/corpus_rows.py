"""Small made-up corpora for the tests: copies, shared lines, odd white space, nulls, empty and long texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(words))


def rows(texts: dict[int, str | None]) -> list[tuple]:
    return [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", len(t) if t is not None else None) for i, t in texts.items()]


def odd_texts() -> dict[int, str | None]:
    shared = "A line that several documents share, word for word"
    passage = prose(900, 60)
    texts = {i: prose(i, 20 + 7 * i) for i in range(12)}
    texts |= {
        20: None, 21: "", 22: " ", 23: "\n\n", 24: "one", 25: "one  two \t three\x0b\x0cfour \n \n five ",
        26: "É ß 你好 🙂 <|endoftext|> 12² ½  it's", 27: texts[3], 28: texts[3], 29: texts[5] + " changed",
        30: f"{prose(31, 30)}\n{shared}\n{passage}", 31: f"{shared.upper()}  \n{prose(32, 40)} {passage} tail",
        32: f"\t{shared}\n{passage}{passage}", 33: "ab " * 300, 34: prose(35, 30_000), 35: "x" * 5000,
        36: f"{shared}\nshort\nshort\n{shared}", 37: "short\r\nshort", 38: f"{prose(31, 30)}\n{passage[:-1]}",
    }
    return texts


def corpus(spark, texts: dict[int, str | None] | None = None):
    return spark.createDataFrame(rows(odd_texts() if texts is None else texts), SCHEMA)


def by_id(df, key: str = "doc_id") -> dict:
    found = {row[key]: row for row in df.collect()}
    assert len(found) == df.count()
    return found
