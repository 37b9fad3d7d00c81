"""URL filter: fixed host and path rules, then mined association rules."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsight.llm.text_blocks import map_batches

ALLOW, BLOCK = "allow", "block"
#: Item that marks a labelled bad page among its URL's tokens.
BAD = "label=bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting ``(host, path, verdict)`` rule as a struct ``rule, verdict``; else null."""
    choice = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        choice = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _words(place: str, text: Column) -> Column:
    return F.transform(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: _token(place, word))


def _token(kind: str, value: Column) -> Column:
    return F.when(value != "", F.concat(F.lit(f"{kind}="), value))


def url_tokens(url: Column) -> Column:
    """The scheme, the last two host labels, and every word of host, path and query, each marked with its place."""
    host = url_host(url)
    whole = F.array(_token("scheme", F.regexp_extract(url, r"^([A-Za-z]+):", 1)), _token("domain", F.substring_index(host, ".", -2)))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    return F.array_distinct(F.array_compact(F.concat(whole, _words("host", host), _words("path", url_path(url)), _words("query", query))))


def _frequent_tokens(labelled: DataFrame, least: float, confidence: float) -> tuple[list[str], list[str]]:
    """Tokens of at least ``least`` bad rows: those that are rules by themselves, and those left to combine.

    Of tokens that always come together only the longest is returned, as the
    others add nothing to it.  The tokens of a row number at most its words, so
    the result has at most the mean number of words, divided by the support.
    """
    each = labelled.select("url", "bad", F.explode("tokens").alias("token"))
    rows = F.sum(F.xxhash64("url").cast("decimal(20,0)")).alias("rows")
    found = each.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), rows).where(F.col("n_bad") >= least)
    found = found.groupBy("n", "n_bad", "rows").agg(F.max(F.struct(F.length("token"), "token")).alias("longest"))
    split = found.select("longest.token", (F.col("n_bad") >= confidence * F.col("n")).alias("alone")).collect()
    return sorted(r.token for r in split if r.alone), sorted(r.token for r in split if not r.alone)


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> list[frozenset[str]]:
    """Token combinations whose URLs are bad with at least ``confidence``.

    ``labelled`` has ``url`` and the boolean ``bad``; a null ``bad`` counts as
    false, rows without a URL don't count.  A combination must occur with bad
    URLs in a share ``support`` of the rows.  A rule that another one implies is
    left out, so tokens that are rules by themselves are not combined further.
    """
    rows = labelled.where("url is not null").select("url", F.coalesce("bad", F.lit(False)).alias("bad"), url_tokens(F.col("url")).alias("tokens"))
    n = rows.count()
    if not n:
        return []
    alone, others = _frequent_tokens(rows, support * n, confidence)
    rules = [frozenset([token]) for token in alone]
    own = F.array_intersect("tokens", F.lit(others)) if others else F.array().cast("array<string>")
    items = rows.select(F.when(F.col("bad"), F.array_append(own, F.lit(BAD))).otherwise(own).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select("antecedent").collect()
    for rule in sorted({frozenset(r.antecedent) for r in found}, key=lambda r: (len(r), sorted(r))):
        if not any(other <= rule for other in rules):
            rules.append(rule)
    return rules


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], mined: list[frozenset[str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fixed rule decides.  Other URLs are blocked when they hold all
    tokens of a mined rule, which an inverted index from each rule's first
    token finds; the rest are allowed.  A null URL, or one without ``://``, has
    an empty host and path and is judged the same way.
    """
    index: dict[str, list[frozenset[str]]] = defaultdict(list)
    for rule in mined:
        index[min(rule)].append(rule)
    index = dict(index)

    def rows(batch: pa.RecordBatch) -> dict:
        verdicts = []
        for tokens in batch.column("tokens").to_pylist():
            own = set(tokens or ())
            hit = any(rule <= own for token in own for rule in index.get(token, ()))
            verdicts.append(BLOCK if hit else ALLOW)
        kept = {c: batch.column(c) for c in ("page_id", "host", "path", "rule", "fixed")}
        return kept | {"mined": verdicts}

    url = F.col("url")
    fixed = longest_rule(F.col("host"), F.col("path"), rules)
    split = pages.select(F.col("page_id").cast("long"), url_host(url).alias("host"), url_path(url).alias("path"), url_tokens(url).alias("tokens"))
    split = split.withColumn("fixed", fixed).select("page_id", "host", "path", "tokens", "fixed.rule", F.col("fixed.verdict").alias("fixed"))
    judged = map_batches(split, rows, "page_id long, host string, path string, rule string, fixed string, mined string")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("fixed", "mined").alias("verdict"))
