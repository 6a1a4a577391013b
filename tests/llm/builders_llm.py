"""Small corpora built in the tests. All texts, addresses and tokens are made up for them."""

from __future__ import annotations

#: Columns that operators also use inside or return.
CLASHING = "id long, row string, text_ string, size long, key string, bits long, score double, label int, copies int, _text string, _key long, kept boolean, spans string"

LONG = "wort " * 60_000


def documents(spark, rows, extra: bool = True):
    """``(doc_id, text, lang, source)`` rows as a table of documents, with columns that clash with the operators' own."""
    schema = "doc_id long, text string, lang string, source string, n_chars long" + f", {CLASHING}" * extra
    width = len(CLASHING.split(",")) * extra
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), *[None] * width) for r in rows], schema)


#: Null, empty and blank texts, a very long one, repeated rows, null ids and null columns.
ODD = [
    (1, None, "en", "a"), (2, "", None, None), (3, " \t\n", "en", "a"), (4, LONG, "de", "b"), (5, "one two three", "xx", "b"), (5, "one two three", "xx", "b"),
    (None, "one two three", "en", None), (None, None, None, None), (6, "ein \U0001F600 ▁ é\x0b\x1cx", "fr", "c"), (7, "one two three", "en", "a"),
]
