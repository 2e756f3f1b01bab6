"""Small documents that the tests of the text operators build."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that documents may carry besides their own, named like what the operators compute.
CLASHING = {"size": 1, "node": 2, "score": 3.5, "kept": True, "line": "x", "lines_dropped": 9, "copies": 7, "site": "y"}


def documents(spark, rows, **extra):
    """``rows`` of (doc_id, text, lang, source) as a table, with ``extra`` constant columns."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], SCHEMA)
    return df.withColumns({k: F.lit(v) for k, v in extra.items()}) if extra else df


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))
