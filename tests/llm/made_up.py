"""Made-up documents with odd rows, and plain Python versions of what the operators compute."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, place string, score string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(seed: int = 4) -> list[tuple]:
    """Near copies, shared passages and lines, nulls, empty and long texts, repeated rows and ids."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("ta", "Mé", "ko", "ß", "li") for b in ("n", "ra", "so.", "É", "x'")]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", "\n"]) for _ in range(n))
    passage, line = text(45), "A line of more than forty code points, kept once é"
    rows = []
    for i in range(60):
        body = text(draw.choice([3, 19, 20, 60, 150]))
        if i % 4 == 0:
            body += " " + passage
        if i % 5 == 0:
            body += f"\n  {line.upper() if i % 2 else line}\t\n" + text(5)
        rows.append((i * 7 + 1, body))
    base = text(200).split(" ")
    for i in range(25):
        copy = list(base)
        for _ in range(i % 6):
            copy[draw.randrange(len(copy))] = "changed"
        rows.append((1000 - i, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n\t"), (2003, "one"), (2004, "One"), (2005, text(20000)), (-5, passage), rows[3], rows[3], (8, "another text with a used id")]
    return [(i, t, "x", None, "y") for i, t in rows]
