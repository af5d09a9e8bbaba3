"""Secrets in texts, found with an inverted index of character trigrams.

Most secret patterns contain fixed words. From each pattern follows a Boolean
query: sets of trigrams of which one set must occur in a text completely
(`trigram_query`). The index lists, for every trigram that some query needs,
the texts that contain it. Intersecting these lists gives the candidates, and
only they are searched with the pattern. Patterns without mandatory trigrams
are searched in all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, run_folder, stored

parse_pattern = re._parser.parse  # the standard library's own pattern parser


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a match counts if its `group` has `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


KEY_LABEL = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?+-----"
# A private key goes up to its END line. If that is missing, it goes over its header fields and the base64 lines that follow.
KEY_TO_END = f"(?:[^-]++|-(?!----))*+-----END {KEY_LABEL}"
LINE_BREAK = r"[ \t\r]*(?:\n|(?:\\r)?\\n)\s*+"
KEY_LINES = (rf"(?:{LINE_BREAK}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID): [^\r\n\\]*+)*+"
             rf"(?:{LINE_BREAK}[A-Za-z0-9+/=]++(?=[ \t]*(?:[\r\n\\]|$))|\s++[A-Za-z0-9+/=]{{40,}}+)*+")

RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
    SecretRule("private_key", f"-----BEGIN {KEY_LABEL}(?:{KEY_TO_END}|{KEY_LINES})?+"),
    SecretRule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("login_url", r"://[^\s:@/]{1,64}:[^\s:@/]{4,64}@"),
)
# Characters of a class, and alternatives of a pattern, that a query tells apart.
SPELLED_OUT, MOST_ALTERNATIVES = 5, 64
SPANS = "array<struct<start:int,end:int>>"
REDACTED = "[SECRET]"

Alternative = tuple[frozenset[str], str]


def _follow(found: set[Alternative], items) -> set[Alternative]:
    """Extend each alternative (trigrams so far, last two fixed characters) by the items of a parsed pattern."""
    broken = lambda: {(trigrams, "") for trigrams, _ in found}
    for kind, value in items:
        kind = str(kind)
        if kind == "LITERAL":
            texts = {(t, last + chr(value).lower()) for t, last in found}
            found = {(t | {text} if len(text) == 3 else t, text[-2:]) for t, text in texts}
        elif kind == "SUBPATTERN":
            found = _follow(found, value[-1])
        elif kind == "BRANCH":
            found = reduce(set.union, (_follow(found, branch) for branch in value[1]))
        elif kind == "IN" and len(value) <= SPELLED_OUT and all(str(k) == "LITERAL" for k, _ in value):
            found = reduce(set.union, (_follow(found, [item]) for item in value))
        elif kind == "MAX_REPEAT" and tuple(value[:2]) == (0, 1):
            found = found | _follow(found, value[2])
        elif kind == "MAX_REPEAT" and value[0]:
            found = _follow(found, value[2])
            found = broken()
        else:
            found = broken()
        if len(found) > MOST_ALTERNATIVES:
            found = {(frozenset.intersection(*(t for t, _ in found)), "")}
    return found


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match contains completely. Empty if nothing is mandatory."""
    sets = {trigrams for trigrams, _ in _follow({(frozenset(), "")}, parse_pattern(pattern))}
    return set() if frozenset() in sets else sets


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index (trigram, key): which texts contain which of the trigrams, letter case aside."""
    lowered = docs.select("key", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("key", F.explode(held).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...], folder: str) -> DataFrame:
    """For each `key` of `docs` (key, text) that can match: the kinds of the rules whose trigram query holds."""
    clauses = [(f"{rule.kind}/{n}", rule.kind, t, len(clause)) for rule in rules
               for n, clause in enumerate(sorted(map(sorted, trigram_query(rule.pattern)))) for t in clause]
    wanted = docs.sparkSession.createDataFrame(clauses, "clause string, kind string, trigram string, size int")
    index = stored(postings(docs, sorted({c[2] for c in clauses})), folder, "postings")
    # The clauses' number depends on the rules alone.
    whole = (index.join(F.broadcast(wanted), "trigram").groupBy("key", "clause", "kind", "size")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.col("size")))
    return whole.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: SecretRule) -> Column:
    """Start and end, in characters, of the matches of a rule, from left to right."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), checked.alias("checked"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("at"), F.when(F.length(x["checked"]) >= rule.least, F.concat(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, nothing, step, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add `secrets` to `docs` (doc_id, text, ...): the spans (start, rule, end, kind) of all rules.

    Characters count from 0 and `end` is exclusive. Spans are sorted by start,
    then by the order of the rules, and may overlap across kinds. A missing text
    has none. Rows are kept as they are, repeated ones too, with all their
    columns; a column named `secrets` is replaced.
    """
    folder = run_folder(docs.sparkSession, "secrets")
    kept = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.struct(*kept).alias("row"))
    found = candidates(rows.select("key", "text"), rules, folder)
    text = F.coalesce("text", F.lit(""))

    def labelled(n: int, rule: SecretRule) -> Column:
        possible = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        spans = F.when(possible, _spans(text, rule)).otherwise(F.array().cast(SPANS))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("rule"), s["end"].alias("end"),
                                                     F.lit(rule.kind).alias("kind")))

    secrets = F.array_sort(F.concat(*[labelled(n, rule) for n, rule in enumerate(rules)]))
    return rows.join(found, "key", "left").select("row.*", secrets.alias("secrets"))


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """`docs` with every secret in `text` replaced by a mark; all other text stays."""
    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        before = F.substr("text", state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, F.concat(state["out"], before, F.lit(REDACTED)))
                        .otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secrets", start, step, lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1, F.length("text"))))
    scanned = scan_secrets(docs, rules)
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document.

    `base_sha256` identifies the spans of the three basic kinds, `spans` lists those of all kinds.
    """
    basic = [r.kind for r in RULES[:3]]
    found = scan_secrets(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(basic))
    return found.select("doc_id", *map(count, basic), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
