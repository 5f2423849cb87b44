"""Secrets in texts, found through a trigram inverted index.

For each rule a Boolean trigram query is derived from its regular expression: the
trigrams that any match must contain, as alternatives of conjunctions. The index holds
postings for the trigrams that the rules ask for. Intersecting the postings of a document
gives the rules that can match there; only these are run on its text. Rules without
mandatory trigrams run on every text. Candidates are verified with the whole rule, so the
index never changes a result.

Spans are in code points, end exclusive; matches of a rule are leftmost and don't overlap.
Null and empty texts have none. Repeated rows get equal results. Only DataFrame functions run here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourwatch.llm.shared import stored, table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count when their group `value` has `least` characters or more.

    any_case: the rule has letters that match in either case, so trigrams are looked up in lower case.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    any_case: bool = False


#: In the order in which spans with equal starts are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hub", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("cloud", r"AIza[A-Za-z0-9_-]+", 0, 39),
)
BASE = ("assign", "access", "hex")


def _strings(node) -> list[str] | None:
    """All strings that a part of a parsed pattern can match, if they are few."""
    name, value = str(node[0]), node[1]
    if name == "LITERAL":
        return [chr(value)]
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value) and len(value) <= 8:
        return [chr(code) for _, code in value]
    if name == "SUBPATTERN":
        return _joined(value[3])
    if name == "BRANCH":
        found = [_joined(part) for part in value[1]]
        return None if None in found else [x for part in found for x in part]
    if name == "MAX_REPEAT" and value[1] <= 1:
        once = _joined(value[2])
        return None if once is None else [""] * (value[0] == 0) + once
    return None


def _joined(parts) -> list[str] | None:
    found = [_strings(part) for part in parts]
    return None if None in found else ["".join(x) for x in product(*found)]


def trigram_query(rule: Rule) -> list[list[str]]:
    """Alternatives of trigrams, all of which occur in any match; empty if nothing is mandatory.

    Runs of neighbouring parts with few possible strings are spelled out; the run whose
    shortest string is longest gives the query.
    """
    runs, run = [], []
    for part in [*re._parser.parse(rule.pattern), None]:
        strings = _strings(part) if part else None
        if strings is not None and len(runs) < 64:
            run = [a + b for a in run or [""] for b in strings]
        else:
            runs, run = [*runs, run], []
    best = max(runs, key=lambda strings: min(map(len, strings), default=0), default=[])
    if min(map(len, best), default=0) < 3:
        return []
    fold = str.lower if rule.any_case else str
    return [list(x) for x in sorted({tuple(sorted({fold(s)[i:i + 3] for i in range(len(s) - 2)})) for s in best})]


def _key() -> Column:
    """Key of a document in the index; documents that share one get each other's candidates, which is harmless."""
    return F.xxhash64("doc_id", F.length("text"))


def postings(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The inverted index over the trigrams that the rules ask for: (trigram, any_case, key)."""
    wanted = sorted({(gram, rule.any_case) for rule in rules for grams in trigram_query(rule) for gram in grams})
    found = [F.when(F.contains("folded" if fold else "text", F.lit(gram)), F.struct(F.lit(gram).alias("trigram"), F.lit(fold).alias("any_case")))
             for gram, fold in wanted]
    texts = docs.select(_key().alias("key"), "text", F.lower("text").alias("folded"))
    return texts.select("key", F.explode(F.array_compact(F.array(*found))).alias("entry")).select("entry.*", "key")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents in which a rule can match: (key, kinds), by intersecting postings."""
    wanted = sorted({(gram, rule.any_case) for rule in rules for grams in trigram_query(rule) for gram in grams})
    has = {entry: f"t{k}" for k, entry in enumerate(wanted)}
    flags = [F.bool_or((F.col("trigram") == gram) & (F.col("any_case") == fold)).alias(name) for (gram, fold), name in has.items()]
    kinds = []
    for rule in rules:
        query = F.lit(False)
        for grams in trigram_query(rule):
            every = F.lit(True)
            for gram in grams:
                every = every & F.col(has[gram, rule.any_case])
            query = query | every
        kinds.append(F.when(query, F.lit(rule.kind)))
    return index.groupBy("key").agg(*flags).select("key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, place: int) -> Column:
    """Array of (start, place, kind, end) of a rule's matches that are long enough.

    Splitting at the matches gives the lengths between them; running sums give the places.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)) if rule.value else found
    matched = F.transform(F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), values.alias("value")),
                          lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).alias("match"),
                                             F.coalesce(F.length(x["value"]), F.lit(0)).alias("value")))
    none = F.lit(None).cast("array<struct<start:int,place:int,kind:string,end:int>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array()).alias("out"))
    return F.aggregate(
        matched, start,
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + x["match"]).alias("at"),
            F.when((x["match"] > 0) & (x["value"] >= rule.least), F.concat(state["out"], F.array(F.struct(
                (state["at"] + x["gap"]).alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"),
                (state["at"] + x["gap"] + x["match"]).alias("end"))))).otherwise(state["out"]).alias("out")),
        lambda state: state["out"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans, an array of (start, place, kind, end) in order, for every row of docs (doc_id, text)."""
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    likely = stored(candidates(postings(texts, rules), rules), "secret-candidates")
    joined = texts.withColumn("key", _key()).join(likely, "key", "left")
    empty = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    each = []
    for place, rule in enumerate(rules):
        found = spans(F.col("text"), rule, place)
        if trigram_query(rule):
            found = F.when(F.array_contains("kinds", rule.kind), found)
        each.append(F.coalesce(found, empty))
    return joined.select("doc_id", F.array_sort(F.concat(*each)).alias("spans"))


def _digest(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kind(found: Column, *kinds: str) -> Column:
    return F.filter(found, lambda x: x["kind"].isin(*kinds))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: how many of each basic kind, a digest of these, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents"))
    base = _of_kind(F.col("spans"), *BASE)
    counts = [F.size(_of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_digest(base).cast("binary"), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))
