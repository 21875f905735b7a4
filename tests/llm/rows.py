"""Small document tables made up for the tests, and plain versions of words and shingles."""

import random
import re

LOWER = {c: c + 32 for c in range(65, 91)}
#: Rows that no operator may fail on: nulls, empty and blank texts, a repeated row, an id with two texts.
ODD = [(None, "no id at all"), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (903, "another text"), (904, "ß€😀 ▁x")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text):
    found = words(text)
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def prose(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(count)]


def table(spark, rows):
    """doc_id and text, and columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id bigint, text string, id int, key string")
