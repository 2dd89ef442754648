"""Small corpora for tests: invented words, near copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node long, hash string"


def near_copies(seed, groups=6, copies=12, words=(8, 140)):
    """Groups of texts that differ from their first one in a few words each, in mixed order."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(400)]
    texts = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.randint(*words))
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            start = rng.choice([0, 0, 0, rng.randrange(len(own))])
            texts.append(rng.choice([" ", "\n", "  "]).join(own[start:]))
    rng.shuffle(texts)
    return texts


# Rows that break careless code: nulls, white space, repeated rows, a repeated id, short texts.
ODD_ROWS = [
    (900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "ONE"), (905, "two words"), (905, "two words"),
    (906, "two  Words"), (907, "a b c"), (None, "a b c"), (None, None), (908, "same id here"), (908, "other text here too"),
    (909, "no\u00a0break \u0085 \x1c x"), (910, "É é İ Σς ß 東京 \U0001f600"),
]


def documents(spark, rows):
    """The documents table with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "en", "s", 0, 7, "x") for i, t in rows], SCHEMA)
