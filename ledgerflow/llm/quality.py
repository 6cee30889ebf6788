"""Quality rules for documents, compiled from a threshold table into one Spark projection.

Everything is built-in column functions: no user function, no shuffle, one pass over the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read

GAP = r"[ \t-\r]"  # the space and the controls 9 to 13
REPEAT_WORDS = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words"]

# Very common words of these languages: English, German, French and Spanish.
LISTED = ("en", "de", "fr", "es")
STOP_WORDS = """
a and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
au dans de des du en est et la le les par pas pour que qui sur un une
con de del el en es la las lo los no para por que se su un una y
""".split()


@dataclass(frozen=True)
class Rule:
    """A ratio of two measures that must lie between ``least`` and ``most`` in texts of ``from_words`` or more.

    With ``langs``, it holds only for texts known to be in one of these languages.
    """

    name: str
    of: str
    to: str
    least: float | None = None
    most: float | None = None
    from_words: int = 1
    langs: tuple[str, ...] | None = None


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", least=2, most=15, from_words=20),
    Rule("symbols_to_words", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02, from_words=100, langs=LISTED),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5, from_words=20),
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """Words covered by windows of ``size`` words that occur twice or more in the text."""
    def hashes(codes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(codes) - size)
        return F.transform(places, lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(size))))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(places, i + 1) - p, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(windows: Column) -> Column:
        def places(order: Column) -> Column:
            again = F.filter(order, lambda w, i: F.coalesce(w.h == F.get(order, i - 1).h, F.lit(False))
                             | F.coalesce(w.h == F.get(order, i + 1).h, F.lit(False)))
            return F.sort_array(F.transform(again, lambda w: w.i))

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
                .otherwise(_with(_with(ordered, places), covered)))

    return (F.when(F.size(words) < size, F.lit(0))
            .otherwise(_with(_with(F.transform(words, lambda w: F.xxhash64(w)), hashes), repeated)))


def measures(text: Column) -> Column:
    """The measures of a text as one struct of long integers."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def of(words: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - F.regexp_count(text, F.lit(GAP)),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeat_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        }
        return F.struct(*(found[name].cast("long").alias(name) for name in MEASURES))

    return _with(F.array_remove(F.split(text, GAP + "+"), ""), of)


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def broken_rules(m: Column, lang: Column, rules: Iterable[Rule] = RULES) -> Column:
    """The names of the rules that a text in ``lang`` with measures ``m`` breaks, in the table's order."""
    broken = []
    for r in rules:
        ratio = m[r.of] / F.greatest(m[r.to], F.lit(1))
        wrong = F.lit(False)
        if r.least is not None:
            wrong = wrong | (ratio < r.least)
        if r.most is not None:
            wrong = wrong | (ratio > r.most)
        if r.langs is not None:
            wrong = wrong & F.lower(F.substring(lang, 1, 2)).isin(*r.langs)
        broken.append(F.when((m["n_words"] >= r.from_words) & wrong, F.lit(r.name)))
    return F.array_compact(F.array(*broken, F.lit(None).cast("string")))


def judged(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Adds ``quality``: a struct of the measures, base_failed, broken (rule names) and kept.

    A null, empty or blank text measures 0 throughout and is not kept. Every row is judged alone, so
    repeats and ties don't matter; all columns of ``docs`` stay, except an earlier ``quality``. Without a
    column ``lang``, or where it is null, rules for certain languages don't apply.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")

    def verdict(m: Column) -> Column:
        failed, broken = base_failed(m), broken_rules(m, lang, rules)
        return F.struct(*(m[name].alias(name) for name in MEASURES), failed.alias("base_failed"),
                        broken.alias("broken"), (~failed & (F.size(broken) == 0)).alias("kept"))

    return docs.withColumn("quality", _with(measures(F.col("text")), verdict))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    columns = [*MEASURES[:5], "base_failed", "kept", *MEASURES[5:], "broken"]
    return (judged(read(spark, source_dir, "documents").select("doc_id", "text", "lang"))
            .select("doc_id", *(F.col(f"quality.{c}").alias(c) for c in columns)))
