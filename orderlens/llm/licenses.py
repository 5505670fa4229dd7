"""Find licence texts and notices by the digest of their canonical form.

Case, punctuation, line breaks, titles such as "MIT License", copyright lines
and equivalent spellings do not matter: they are normalised before hashing.  A whole text, or one of its lines, is a
finding when its digest equals that of a known licence text.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.license_texts import END, NAMES, TEXTS, VERBS

# Spellings that mean the same, as pattern and canonical form, over lower-case words.
SPELLINGS = (
    (r"\blicence", "license"), (r"\bsub license", "sublicense"), (r"\bcopyright holders?\b", "copyright owner"),
    (r"\bnon commercial\b", "noncommercial"), (r"\bv(?:ersion)? ?(?=\d)", "version "),
    (r"\bgnu general public license\b", "gpl"), (r"\bgnu gpl\b", "gpl"), (r"\bcreative commons\b", "cc"),
    (r"\b\d (?=redistributions (?:of|in) |neither the name of )", ""),
    (r"\bneither the name of .{1,200}? nor the names? of ", "neither the name of the copyright owner nor the names of "),
)
# Lines that name an owner, not sentences on copyright that happen to break before that word.
COPYRIGHT = (r"^[^a-z0-9]*(?:copyright\b(?![.,-] ?[a-z]|\W+(?:holders?|owners?|ownership|notices?|laws?|licen[sc]es?|lines?|"
             r"permission|disclaimer|statement|interests?|treaty|doctrines|and|or|on|if|in|to|are|is|also|like)\b)"
             r"|\(c\)|©|all rights reserved)")
_KIND = "(?:new|revised|modified|simplified|or|zero|clause|[0-3]) "
TITLE = (rf"^(?:the )?(?:{_KIND})*(?:mit|expat|isc|0?bsd) (?:{_KIND})*license(?: mit| expat| isc| 0?bsd)?$"
         "|^(?:cc )?attribution (?:sharealike |noncommercial )?4 0 international$")


def canonical_line(line: Column) -> Column:
    """A line in canonical form; empty for copyright lines and titles."""
    low = F.lower(line)
    plain = _spelled(F.trim(F.regexp_replace(low, "[^a-z0-9]+", " ")))
    return F.when(low.rlike(COPYRIGHT), "").otherwise(F.regexp_replace(plain, TITLE, ""))


def _spelled(words: Column) -> Column:
    for pattern, same in SPELLINGS:
        words = F.regexp_replace(words, pattern, same)
    return words


def _units(texts: DataFrame, key: list[str]) -> DataFrame:
    """The whole text (``line`` 0) and its lines (from 1), each with the digest of its canonical form."""
    lines = F.transform(F.split("text", "\n"), canonical_line)
    # Again for spellings that a line break parts.
    whole = _spelled(F.array_join(F.filter("_lines", lambda x: x != ""), " "))
    return (texts.where("text is not null").select(*key, lines.alias("_lines"))
            .select(*key, F.posexplode(F.concat(F.array(whole), F.col("_lines"))).alias("line", "_unit"))
            .where("_unit != ''").select(*key, "line", F.sha2("_unit", 256).alias("digest")))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the built-in licence texts, and of short notices such as "Released under NAME".

    Texts with advice on their use after the terms are known with and without it.
    """
    full = [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
            for file in files("orderlens.llm").joinpath("license_files").iterdir() if file.name.endswith(".txt")]
    terms = [(name, text[:text.index(END) + more]) for name, text in full if END in text for more in (0, len(END))]
    notices = [(name, f"{verb} {said}") for name, all_said in NAMES.items() for said in all_said for verb in VERBS]
    return spark.createDataFrame([*TEXTS.items(), *full, *terms, *notices], "license string, text string")


def license_findings(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per finding: id, ``license`` and ``line`` (from 1; 0 when the whole text is the licence).

    ``known`` has columns ``license`` and ``text``.  A text of one line is
    found both as a whole and as a line.  Null and empty texts have no
    findings; repeated rows are scanned each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    digests = _units(known, ["license"]).where("line = 0").select("license", "digest").dropDuplicates(["digest"])
    return _units(texts, ["_id"]).join(digests, "digest").select(F.col("_id").alias(id_col), "license", "line")
