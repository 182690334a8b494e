"""Quality rules for documents, compiled from a table of thresholds into Spark expressions.

Each rule bounds one measure of a text.  The measures are plain column expressions, so a scan, one
chain of projections and no shuffle answer for a corpus of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.words import WORD

_WHITE = " \t\n\u000b\f\r"
#: Signs that prose hardly uses but markup, tables and listings do.
SYMBOLS = "#*$%&|<>"
#: Frequent words by language, in lower case.
STOP_WORDS = {
    "en": "the of and to in is that for it with as was by on be this are from at or an a",
    "fr": "le la les de des et un une en que qui dans pour sur est du il au par pas ou avec",
    "de": "der die das und den von zu mit sich auf für ist im dem nicht ein eine als",
    "es": "el los las y con su para es del al lo se no como más por",
}

#: Least and greatest value of each measure in a text worth keeping; None: no bound.
RULES = {
    "n_words": (50, None),
    "repeated_share": (None, 0.5),
    "mean_word_length": (2.0, 12.0),
    "symbol_ratio": (None, 0.1),
    "exclamation_ratio": (None, 0.1),
    "stop_word_ratio": (0.02, None),
    "repeated_line_share": (None, 0.5),
}


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add one struct column, _quality, with the counts that the rules use; a null text has no words."""
    # The arrays are columns of their own: a lambda would otherwise compute them anew for each element.
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.size("_words")
    docs = docs.withColumn("_words", F.array_remove(F.split(text, f"[{_WHITE}]+"), ""))
    docs = docs.withColumn("_hashes", F.transform("_words", lambda x: F.xxhash64(x)))
    window = lambda x, i: F.xxhash64(x, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    docs = docs.withColumn("_windows", F.when(size >= 3, F.transform(F.slice("_hashes", F.lit(1), size - 2), window)))
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("_sorted", k)["h"] == x["h"], F.lit(False))
    starts = F.filter(F.transform("_sorted", lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])),
                      lambda i: i.isNotNull())
    # Of sorted repeated windows, each adds the words since the one before it, three at most.
    docs = docs.withColumn("_starts", F.sort_array(starts))
    covered = F.aggregate(F.transform("_starts", lambda i, k: F.least(
        F.lit(3), i - F.coalesce(F.get("_starts", k - 1), F.lit(-3)))), F.lit(0), lambda a, b: a + b)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    docs = docs.withColumn("_lines", lines).withColumn("_joined", F.array_join("_words", ""))
    stop_words = [form(x) for x in " ".join(STOP_WORDS.values()).split() for form in (str.lower, str.capitalize, str.upper)]
    count = lambda c: c.cast("bigint")
    return docs.withColumn("_quality", F.struct(
        count(size).alias("n_words"),
        count(F.length("_joined")).alias("word_chars"),
        count(F.length("_joined") - F.length(F.translate("_joined", SYMBOLS, ""))).alias("n_symbols"),
        count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        count(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"),
        count(F.size("_lines")).alias("n_lines"),
        count(F.length("_joined") - F.length(F.replace("_joined", F.lit("!"), F.lit("")))).alias("n_exclamations"),
        count(F.size(F.filter("_words", lambda x: x.isin(stop_words)))).alias("n_stop_words"),
    )).drop("_words", "_hashes", "_windows", "_sorted", "_starts", "_lines", "_joined")


def ratios(q: str = "_quality") -> dict[str, Column]:
    """The measures that rules can bound, from the counts in column q."""
    words, lines = F.greatest(F.col(f"{q}.n_words"), F.lit(1)), F.greatest(F.col(f"{q}.n_lines"), F.lit(1))
    return {
        "n_words": F.col(f"{q}.n_words"),
        "repeated_share": F.col(f"{q}.n_repeat_words") / words,
        "mean_word_length": F.col(f"{q}.word_chars") / words,
        "symbol_ratio": F.col(f"{q}.n_symbols") / words,
        "exclamation_ratio": F.col(f"{q}.n_exclamations") / words,
        "stop_word_ratio": F.col(f"{q}.n_stop_words") / words,
        "repeated_line_share": F.col(f"{q}.n_dup_lines") / lines,
    }


def passes(rules: dict[str, tuple], q: str = "_quality", lang: Column | None = None) -> Column:
    """Whether the counts in column q keep all the rules.

    Texts whose lang names a language without a list of stop words need none.
    """
    verdict = F.lit(True)
    listed = F.lit(True) if lang is None else F.coalesce(F.lower(F.substring(lang, 1, 2)).isin(list(STOP_WORDS)), F.lit(True))
    for name, (least, most) in rules.items():
        value = ratios(q)[name]
        if name == "stop_word_ratio":
            value = F.when(listed, value).otherwise(F.lit(least))
        verdict = verdict & (F.lit(True) if least is None else value >= least)
        verdict = verdict & (F.lit(True) if most is None else value <= most)
    return verdict


def keep_good_documents(docs: DataFrame, rules: dict[str, tuple] = RULES, text_col: str = "text") -> DataFrame:
    """The documents that keep all the rules, with their columns as they were.

    Null, empty and very short texts have too few words and go.  Equal rows share their fate.  The language
    of a text is that of the column lang, if there is one.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), lang.alias("lang"))
    # A filter moves below projections and would measure a text anew for each word; it stops at a row number.
    measured = measure(rows).withColumn("number", F.monotonically_increasing_id())
    return measured.where(passes(rules, lang=F.col("lang")) & (F.col("number") >= 0)).select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts behind the rules, whether it is too short or repetitive, and the verdict."""
    docs = measure(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang"))
    base = {k: RULES[k] for k in ("n_words", "repeated_share")}
    counts = [F.col(f"_quality.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return docs.select("doc_id", *counts, (~passes(base)).alias("base_failed"), passes(RULES, lang=F.col("lang")).alias("kept"))
