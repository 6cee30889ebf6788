"""Filtering web pages by their address: rules for hosts and paths, then a weighted vocabulary.

The vocabulary is searched with one Aho-Corasick automaton, so a long word list costs no more per
address than a short one. A term counts once, and only where no letter stands directly before or
after it; stems count inside longer words too. Escaped letters are read as what they stand for. A strict term rejects an address alone; soft terms reject it when several different ones
occur; forms of one word count as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.address_terms import SOFT, STEMS, STRICT, terms
from ledgerflow.llm.tables import read


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

STRICT_TERMS, SOFT_TERMS = terms(STRICT), terms(SOFT)
SOFT_HITS = 2


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; A-Z in lower case."""
    host = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(F.coalesce(at, F.lit(0)) > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def best_rule(host: Column, path: Column, rules: Iterable[Rule] = RULES) -> Column:
    """The longest fitting rule as a struct with ``rule`` and ``verdict``, or null."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(len(r.host)).alias("host_size"),
                               F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in rules]
    return F.array_max(F.array(*fitting))


def _ideas(found: Iterable[str]) -> int:
    """How many different words there are, where forms such as loan and loans are one."""
    kept: list[str] = []
    for term in sorted(found, key=len):
        if not any(term.startswith(k if len(k) < 5 else k[:-1]) for k in kept):
            kept.append(term)
    return len(kept)


def _hits(strict: Iterable[str], soft: Iterable[str], stems: Iterable[str]):
    inside = frozenset(stems)
    known = {**{t: False for t in soft}, **{t: True for t in (*strict, *inside)}}

    @F.pandas_udf("strict_hits int, soft_hits int")
    def count(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        search = ahocorasick.Automaton()
        for term, is_strict in known.items():
            search.add_word(term, (term, is_strict))
        search.make_automaton()
        for batch in urls:
            rows = []
            for url in batch.fillna("").map(unquote).str.lower():
                found = {hit for end, hit in search.iter(url)
                         if hit[0] in inside
                         or not url[end + 1:end + 2].isalpha() and not url[:end + 1 - len(hit[0])][-1:].isalpha()}
                n = sum(is_strict for _, is_strict in found)
                rows.append((n, _ideas(hit for hit, is_strict in found if not is_strict)))
            yield pd.DataFrame(rows, columns=["strict_hits", "soft_hits"])
    return count


def filtered(pages: DataFrame, rules: Iterable[Rule] = RULES, strict: Iterable[str] = STRICT_TERMS,
             soft: Iterable[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS, stems: Iterable[str] = STEMS) -> DataFrame:
    """Adds ``address``: a struct of host, path, rule, verdict, strict_hits and soft_hits.

    The longest fitting rule decides; without one, the vocabulary does. A null url or one without
    ``://`` has an empty host and path, so no rule fits it. Rows are judged one by one and all stay.
    """
    url = F.col("url").cast("string")
    host, path = host_of(url), path_of(url)
    parts = pages.drop("address").withColumn("address", F.struct(
        host.alias("host"), path.alias("path"), best_rule(host, path, rules).alias("best"),
        _hits(strict, soft, stems)(url).alias("hits")))
    a = F.col("address")
    bad = (a["hits"]["strict_hits"] > 0) | (a["hits"]["soft_hits"] >= soft_hits)
    return parts.withColumn("address", F.struct(
        a["host"].alias("host"), a["path"].alias("path"), a["best"]["rule"].alias("rule"),
        F.coalesce(a["best"]["verdict"], F.when(bad, "block").otherwise("allow")).alias("verdict"),
        a["hits"]["strict_hits"].alias("strict_hits"), a["hits"]["soft_hits"].alias("soft_hits")))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    return filtered(read(spark, source_dir, "pages").select("page_id", "url")).select("page_id", "address.*")
