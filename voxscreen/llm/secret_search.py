"""Secrets in texts, found through a trigram index.

A text can only match a rule if it holds the rule's literal parts.  These are
taken from the rule's regular expression as a Boolean trigram query: one of
several sets of trigrams must be present.  Postings of the wanted trigrams are
stored as a table and intersected for each rule; only texts that remain are
searched with the expression.  Rules without a mandatory trigram search every
text.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import same_row, sized, store, texts


@dataclass(frozen=True)
class Rule:
    """`pattern` is valid in Java and Python.  Matches whose `group` is shorter
    than `at_least` characters are dropped; the search goes on after them."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", at_least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams, one of which any matching text holds in
    full.  An empty set among them means that nothing is mandatory."""
    texts = _literals(parser.parse(pattern))
    return {frozenset(part[i : i + 3] for part in text.lower().split("\0") for i in range(len(part) - 2)) for text in texts}


def _literals(parts) -> set[str]:
    """The literal texts a match may consist of; a zero byte stands for anything."""
    made = {""}
    for op, value in parts:
        if op is ops.LITERAL:
            options = {chr(value)}
        elif op is ops.SUBPATTERN:
            options = _literals(value[3])
        elif op is ops.BRANCH:
            options = set().union(*map(_literals, value[1]))
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            options = {"", *_literals(value[2])}
        elif op is ops.MAX_REPEAT and value[0] > 0:
            options = {f"{x}\0" for x in _literals(value[2])}
        else:
            options = {"\0"}
        made = {a + b for a in made for b in options}
        if len(made) > 64:  # too many ways to spell it out: only the end is unknown
            made = {f"{a[:a.find(chr(0)) + 1 or None]}\0" for a in made}
    return made


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as array<struct<start, rank, kind, end>>, in code
    points.  Their places follow from the lengths of the texts between them."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
                         F.split(text, rule.pattern, -1).alias("before"))
    placed = F.aggregate(
        F.filter(found, lambda m: m["all"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>").alias("out")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["before"]) + F.length(m["all"])).alias("at"),
            F.when(F.length(m["part"]) >= rule.at_least, F.concat(done["out"], F.array(F.struct(
                (done["at"] + F.length(m["before"])).alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"),
                (done["at"] + F.length(m["before"]) + F.length(m["all"])).alias("end"))))).otherwise(done["out"]).alias("out")))
    return F.when(F.regexp_like(text, pattern), placed["out"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: (id, spans), spans sorted by start and then by
    the order of the rules.  Null and empty texts have none.

    Matches of one rule don't overlap; those of different rules may.
    """
    rows = texts(docs, id_col, text_col)
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    scanned = [rule for rule, sets in queries.items() if frozenset() in sets or not sets]
    clauses = [(rule.kind, i, len(s), t) for rule, sets in queries.items() if rule not in scanned
               for i, s in enumerate(sorted(sets, key=sorted)) for t in sorted(s)]
    none = F.array().cast("array<string>")
    if clauses:
        low = F.lower("text")
        held = F.array_compact(F.array(*[F.when(low.contains(t), t) for t in sorted({c[3] for c in clauses})]))
        postings = store(rows.select("id", "fp", F.explode(held).alias("trigram")), "postings")
        query = F.broadcast(docs.sparkSession.createDataFrame(clauses, "kind string, clause int, wanted int, trigram string"))
        candidates = (postings.join(query, "trigram").groupBy("id", "fp", "kind", "clause", "wanted")
                      .agg(F.countDistinct("trigram").alias("n")).where("n = wanted")
                      .groupBy("id", "fp").agg(F.collect_set("kind").alias("kinds")))
        candidates = sized(store(candidates, "candidates"))
        rows = rows.join(candidates, same_row(rows, candidates), "left").select(rows["id"], "text", "kinds")
    else:
        rows = rows.withColumn("kinds", none)
    parts = []
    for order, rule in enumerate(rules):
        found = spans(F.col("text"), rule, order)
        parts.append(F.coalesce(found if rule in scanned else F.when(F.array_contains("kinds", rule.kind), found),
                                F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    return rows.select("id", F.sort_array(F.concat(*parts)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
