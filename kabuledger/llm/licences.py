"""Licence scan: documents that are, as a whole, the text of a known licence.

Texts are brought to a canonical form in which copies of a licence agree
although they differ in case, punctuation, line breaks, clause numbers, copyright lines,
the holder's name or British and American spelling. The form's digest is then joined to the digests of
known licences, so the corpus is read once and no texts are compared.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A title above the text; lines that only state who holds the copyright, and the reservation that may follow them.
COPYRIGHT_LINE = r"(?m)\A\s*[^\n]{0,60}licen[cs]e[^\n]{0,20}\n[ \t]*\n|^[^\p{L}\p{N}\n(©]*(?:copyright|\(c\)|©)[^\n]*(?:\(c\)|©|\d{4}|[\[<{](?:yyyy|year))[^\n]*$|^\W*all rights reserved\W*$"

#: Numbers of clauses, wherever a line breaks; references to a clause at the end of a sentence go too.
CLAUSE_NUMBER = r"(?<![\p{L}\p{N}.])\d{1,2}[.)](?!\S)"

#: Places where a licence names its holder, in lower case without punctuation, and what stands for every name.
HOLDERS = {
    r"neither the name of (?:\S+ ){1,15}?nor the names of ": "neither the name of the copyright holder nor the names of ",
    r"software is provided by (?:\S+ ){1,15}?as is ": "software is provided by the copyright holders and contributors as is ",
    r"in no event shall (?:\S+ ){1,15}?be liable ": "in no event shall the copyright holder or contributors be liable ",
}

#: Spellings that count as equal, in lower case without punctuation. The rules for endings also
#: change other words, in known and scanned texts alike.
SPELLINGS = {
    "licence": "license", "isation": "ization", "ise ": "ize ", "ised ": "ized ", "ising ": "izing ", "our ": "or ", "ours ": "ors ",
    "centre": "center", "fulfil ": "fulfill ", "wilful": "willful", "judgement": "judgment", "acknowledgement": "acknowledgment",
    "programme": "program", "catalogue": "catalog", "whilst": "while", "sub license": "sublicense", "non commercial": "noncommercial",
    "per cent": "percent", "copyright owner": "copyright holder", "https ": "http ",
}


def canonical(text: Column) -> Column:
    """Lower-case words of the text with one space after each, without copyright lines and clause numbers, in one spelling."""
    words = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), CLAUSE_NUMBER, " "), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.trim(words), F.lit(" "))
    for one, other in SPELLINGS.items():
        words = F.replace(words, F.lit(one), F.lit(other))
    for named, unnamed in HOLDERS.items():
        words = F.regexp_replace(words, named, unnamed)
    return words


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of the licences that come with the library, named by SPDX identifier.

    A licence in several wordings has a file for each, with ``--`` and a word after the identifier.
    """
    texts = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return spark.createDataFrame([(p.stem.partition("--")[0], p.read_text("utf-8")) for p in texts], "licence string, text string")


def match_licences(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``digest`` (SHA-256 of the canonical text) and ``licence`` of every row.

    ``licence`` is null unless the whole text is that of one in ``known``; of known licences with
    the same canonical text the first by name counts. Null texts have neither; texts without
    words match nothing. Repeated rows are all kept.
    """
    digest = lambda df, column: F.sha2(canonical(df[column]), 256)
    table = known.where(F.length(F.trim(canonical(known["text"]))) > 0).select(digest(known, "text").alias("digest"), "licence")
    table = table.groupBy("digest").agg(F.min("licence").alias("licence"))
    scanned = docs.select(docs[doc_id].alias(doc_id), digest(docs, text).alias("digest"))
    return scanned.join(table, "digest", "left").select(doc_id, "digest", "licence")
